"""Recorded schemas, catalog scans and schema drift detection."""
