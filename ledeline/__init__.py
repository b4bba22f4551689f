"""Batch and streaming analytics for news headlines, on Apache Spark."""

__version__ = "0.1.0"
