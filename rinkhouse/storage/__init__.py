"""Stored tables: versioned writes, layout and schema evolution."""
