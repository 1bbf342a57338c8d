"""Structured Streaming jobs: continuous ingest and views kept current while polls land."""
