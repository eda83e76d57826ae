"""Structured Streaming jobs that incrementally update vector stores, ground truth and monitoring tables."""
