"""Data quality gates, failure diagnostics and quarantine of invalid rows."""
