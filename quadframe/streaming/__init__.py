"""Structured Streaming jobs that keep a saved store up to date."""
