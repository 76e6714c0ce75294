"""Structured Streaming jobs that incrementally update tables from files in an inbox directory."""
