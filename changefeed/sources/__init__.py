"""Data sources and sinks: feed captures, message logs, lookups, tables and snapshots."""
