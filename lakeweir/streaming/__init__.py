"""Structured Streaming jobs: message topic processing and streaming versions of the batch jobs."""
