"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

The input directory is never modified. Queries that run a job use a new lake under the cluster's shared directory and
return the job's stored output. The ``*_sql`` modules provide equivalent DuckDB SQL as a reference for the tests.
"""
