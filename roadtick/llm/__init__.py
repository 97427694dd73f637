"""Preparing text corpora for language models: extraction, filtering, deduplication and tokenization."""
