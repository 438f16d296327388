"""Student housing on Spark: validated feed ingestion, a star-schema warehouse and downstream analytics."""

__version__ = "0.1.0"
