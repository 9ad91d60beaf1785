"""Idempotent batch jobs that read, transform and commit data to the warehouse."""
