"""Batch jobs that publish files or tables. Output is published atomically, and jobs are safe to rerun."""
