"""Parse captured feed text into normalized messages and audit the capture."""
