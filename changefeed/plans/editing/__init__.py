"""Editing activity analysis: editors, pages and cross-wiki networks."""
