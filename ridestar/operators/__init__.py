"""Reusable DataFrame operators: deduplication, joins, sequencing, upserts, history."""
