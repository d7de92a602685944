"""Video engagement analytics on Spark: ingestion, validation, storage, metrics,
live state and monitoring as DataFrame and Structured Streaming jobs."""

__version__ = "0.1.0"
