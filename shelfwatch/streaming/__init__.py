"""Incremental versions of the nightly jobs, on Structured Streaming."""
