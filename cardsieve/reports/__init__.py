"""Reports for rule tuning, flag investigation and feed monitoring."""
