"""Structured Streaming jobs that incrementally update their results as data arrives."""
