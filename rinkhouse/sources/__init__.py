"""Landing tables and request planning."""
