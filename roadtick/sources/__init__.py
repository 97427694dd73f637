"""Data sources and sinks: input tables, stores, topics and scratch space."""
