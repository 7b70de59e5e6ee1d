"""Structured Streaming jobs over arriving requests and commands."""
