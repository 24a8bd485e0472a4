"""Data quality, loading and analysis of university records on Apache Spark."""

__version__ = "0.1.0"
