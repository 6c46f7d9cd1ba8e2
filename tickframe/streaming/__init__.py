"""Structured Streaming jobs that update stored results as data arrives."""
