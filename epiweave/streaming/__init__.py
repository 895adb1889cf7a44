"""Structured Streaming jobs whose results do not depend on arrival order or batch boundaries.

Surveillance rows can arrive months late and must still be included, which rules out watermarks. State can
therefore grow as large as the feed, so jobs keep it in Parquet rather than in the state store. Each micro-batch
writes only its delta, and reads at most the stored dates that its own rows cover.
"""
