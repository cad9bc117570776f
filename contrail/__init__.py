"""contrail: ingest landed flight-list CSV objects into a Parquet history and keep
a summary snapshot of it, using Spark DataFrame, SQL and Structured Streaming."""

__version__ = "0.1.0"
