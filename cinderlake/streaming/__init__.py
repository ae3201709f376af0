"""Structured Streaming sinks and jobs that process all available input and then stop."""
