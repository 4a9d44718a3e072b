"""Continuous trip ingestion and the incrementally maintained daily summary."""
