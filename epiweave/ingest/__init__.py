"""Ingest downloaded data into stored tables and keep them up to date. Every step is idempotent."""
