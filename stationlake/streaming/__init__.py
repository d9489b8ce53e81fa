"""Structured Streaming jobs over the bucket listing."""
