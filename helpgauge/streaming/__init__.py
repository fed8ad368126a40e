"""Incremental jobs. Each processes new data, stops, and resumes from its own checkpoint."""
