"""Structured Streaming jobs: decode payload records, drop duplicates with
state kept in checkpoints, clean, and append each topic to its own table."""
