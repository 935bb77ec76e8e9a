"""ticklake: price-tick ingestion, storage and analytics as Spark DataFrame and streaming jobs."""

__version__ = "0.1.0"
