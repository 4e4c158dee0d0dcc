"""Market risk and margin analytics for commodity books, on Spark."""

__version__ = "0.1.0"
