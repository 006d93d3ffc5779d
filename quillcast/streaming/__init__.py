"""Structured Streaming versions of the landing, correction and scoring jobs."""
