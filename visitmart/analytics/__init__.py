"""Patient journey analysis, care team grouping and approximate aggregations."""
