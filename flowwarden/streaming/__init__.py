"""Structured Streaming jobs. Each resumes from its output folder, and returns the table it maintains."""
