"""Structured Streaming jobs: capture, deduplication, windows and publishing."""
