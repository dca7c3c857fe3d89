"""Structured Streaming jobs that consume the position message topic."""
