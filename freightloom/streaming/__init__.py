"""Structured Streaming jobs that consume the message topic."""
