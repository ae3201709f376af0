"""Readers for raw files, stored tables and input datasets."""
