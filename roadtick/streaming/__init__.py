"""Structured Streaming jobs: publishing, ingestion, and live tables updated from the topic."""
