"""Change history: SCD Type 2 profiles, point-in-time claims and snapshot diffs."""
