"""Data quality checks for malformed, duplicate, missing or misnamed data in the input reports."""
