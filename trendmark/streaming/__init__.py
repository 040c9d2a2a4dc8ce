"""Structured Streaming jobs that keep the store, daily series and progress current."""
