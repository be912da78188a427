"""Structured Streaming jobs: feed landing and upserts, continuous quoting."""
