"""Structured Streaming jobs over landing folders of report files."""
