"""Data quality checks that identify feed issues and their impact on the extracts."""
