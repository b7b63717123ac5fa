"""Counts of valid events by window, wiki and other dimensions, and how they change over time."""
