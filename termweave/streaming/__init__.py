"""Structured Streaming jobs that keep tables up to date as input rows arrive."""
