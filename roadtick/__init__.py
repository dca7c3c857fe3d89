"""Road-traffic telemetry on Apache Spark: replay, ingestion, storage maintenance and analysis."""

__version__ = "0.1.0"
