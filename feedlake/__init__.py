"""Spark jobs that turn snapshot feeds and CSV files into a Parquet lake, warehouse and reports."""

__version__ = "0.1.0"
