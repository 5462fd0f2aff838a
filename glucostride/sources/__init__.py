"""Data sources and sinks: input tables, object stores, topics and output tables."""
