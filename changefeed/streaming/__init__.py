"""Structured Streaming jobs. Each can run indefinitely or process a backlog, and resumes from its checkpoint."""
