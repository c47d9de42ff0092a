"""Readers for the review tables and delimited exports, and the sinks jobs write."""
