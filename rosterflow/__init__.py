"""Fetch, publish, ingest and audit a feed of user profiles with PySpark."""

__version__ = "0.1.0"
