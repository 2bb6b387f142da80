"""Measure definitions, measure evaluation with grouping and filters, and datasets for the report pages."""
