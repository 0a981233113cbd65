"""Parsing and profiling of delivered CSV files."""
