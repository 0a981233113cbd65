"""Execution of the configured loads."""
