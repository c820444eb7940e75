"""A Spark star-schema warehouse and streaming telemetry for chat service usage data."""

__version__ = "0.1.0"
