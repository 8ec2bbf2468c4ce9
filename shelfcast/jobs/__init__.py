"""Batch jobs that write tables, models and reports to caller-supplied paths."""
