"""Reports and forecasts from the audit log."""
