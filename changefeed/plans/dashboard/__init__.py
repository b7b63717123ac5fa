"""Dashboard metrics, computed from the history tables or their CSV snapshots."""
