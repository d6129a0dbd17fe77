"""Structured Streaming jobs: raw landing and the per-minute card mart."""
