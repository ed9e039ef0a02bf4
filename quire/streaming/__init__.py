"""Structured Streaming jobs: exactly-once ingestion, keyed merges into stored
tables, and per-key scripted dialogues with state kept in the checkpoint."""
