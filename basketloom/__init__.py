"""Recommendations, basket features, news mining and order streams on Apache Spark."""

__version__ = "0.1.0"
