"""Data quality audits of raw and standardized data: rule violations, gaps in rule coverage and drift over time."""
