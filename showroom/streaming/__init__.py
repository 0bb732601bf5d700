"""Structured Streaming jobs: incremental bronze ingest and continuously
maintained metric and behaviour tables."""
