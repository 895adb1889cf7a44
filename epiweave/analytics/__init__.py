"""Descriptive analyses beyond the extracts: trends, peaks, rankings and relationships between feeds."""
