"""Streaming jobs that clean, load and report on files as they arrive."""
