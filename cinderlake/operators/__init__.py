"""Domain-agnostic DataFrame operators used to build jobs and reports."""
