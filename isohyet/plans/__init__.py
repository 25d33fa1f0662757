"""Batch jobs that move data through a lake. Each is safe to rerun, even after an interruption at any point."""
