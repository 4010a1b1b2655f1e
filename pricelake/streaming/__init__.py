"""Structured Streaming jobs: raw loads and landed payloads processed as they arrive."""
