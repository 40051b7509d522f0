"""Salary ingestion, warehousing, reporting and prediction on Apache Spark."""

__version__ = "0.1.0"
