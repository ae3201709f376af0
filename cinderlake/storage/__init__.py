"""Table storage layout, writes, catalog registration and maintenance."""
