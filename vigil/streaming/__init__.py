"""Continuous scoring of the live collector feed with Structured Streaming."""
