"""Queries for the individual steps of a key-based merge."""
