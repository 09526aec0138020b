"""Structured Streaming jobs that keep the model current as rows arrive."""
