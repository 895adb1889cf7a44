"""Sinks with atomic commits, so that an interrupted job never leaves a partially written result."""
