"""Structured Streaming versions of the jobs and their sinks."""
