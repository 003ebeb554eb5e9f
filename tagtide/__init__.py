"""Hashtag and sentiment analytics for feeds of short social posts, on Apache Spark."""

__version__ = "0.1.0"
