"""Structured Streaming jobs: scoring, verdict counts and deduplication of landed mail."""
