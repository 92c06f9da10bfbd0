"""Structured Streaming jobs: decoding, reporting, upserts and running counts."""
