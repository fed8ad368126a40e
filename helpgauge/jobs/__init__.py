"""Idempotent batch jobs that maintain stored tables."""
