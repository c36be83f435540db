"""Structured Streaming jobs that maintain tables from the log read as a stream."""
