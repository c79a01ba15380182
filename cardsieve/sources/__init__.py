"""Data sources and sinks: tables, topics, batch logs and keyed tables."""
