"""Data ingestion: paginated APIs, JSON files, CSV exports, the raw data lake and the landing tables."""
