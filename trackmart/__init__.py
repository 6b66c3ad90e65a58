"""Music track catalog analytics on Spark: ingestion, warehouse models, data quality checks, streaming and ML."""

__version__ = "0.1.0"
