"""Worklist diagnostics: anomalies that the alert rule misses and root-cause analysis of alerts."""
