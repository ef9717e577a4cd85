"""Data sources and sinks: HTTP services, topics and tables."""
