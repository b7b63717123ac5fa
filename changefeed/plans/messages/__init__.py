"""Decode, validate and enrich logged messages, and audit the message log."""
