"""Structured Streaming maintenance of observations as landed records arrive."""
