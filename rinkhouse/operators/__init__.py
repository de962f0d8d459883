"""Reusable DataFrame operators: ordered de-duplication, merges, constraints, joins."""
