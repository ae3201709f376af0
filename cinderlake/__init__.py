"""Incremental bronze, silver and gold tables of fire records, and the reports served from them."""
