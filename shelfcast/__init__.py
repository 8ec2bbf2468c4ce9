"""Predict top-selling retail items from their first weeks of sales, using Spark."""

__version__ = "0.1.0"
