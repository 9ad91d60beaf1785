"""Structured Streaming jobs. Each starts a query that resumes where it stopped."""
