"""Structured Streaming jobs: landing the topic in staging and keeping marts current."""
