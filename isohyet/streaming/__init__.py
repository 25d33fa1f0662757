"""Structured Streaming jobs.

Weather data may arrive a year late and must still be processed, so the jobs use no watermarks. Without them a state
store would grow unbounded. Each job therefore keeps its state in date-partitioned tables, and a micro-batch reads and
rewrites only the affected dates.
"""
