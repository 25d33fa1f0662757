"""Data sources and sinks: input tables, the remote archive, the lake and databases."""
