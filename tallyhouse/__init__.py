"""Bank statement ingestion, validation and audit filing on Spark."""

__version__ = "0.2.0"
