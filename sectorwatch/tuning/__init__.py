"""Alert rule tuning: compare rule variants and evaluate alerts against field inspection results."""
