"""Structured Streaming queries and the jobs that run them on a directory of incoming files."""
