"""Expressions over vectors, text and file names, and the NumPy helpers that tasks use."""
