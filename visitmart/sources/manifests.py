"""Queries over the manifest audit table. Reruns append entries, and the latest entry takes precedence."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from visitmart.functions.dates import day_literal
from visitmart.functions.rates import ratio
from visitmart.operators.frames import deduplicate_by_key

# A snapshot fails the volume check if its row count is less than half or more than twice the previous one.
MIN_GROWTH_FACTOR = 0.5
MAX_GROWTH_FACTOR = 2.0

_ENTITY_KEY = ("source", "entity")
_RECENCY_COLUMNS = ("ingested_at_utc", "row_count", "sha256")


def growth_factor_expr(row_count: str, previous_row_count: str) -> str:
    """Build a SQL expression for the current-to-previous row count ratio, or 1 if the previous count is 0."""
    return f"IF({previous_row_count} = 0, 1D, {ratio(row_count, previous_row_count)})"


def is_growth_within_bounds(growth_factor: str) -> str:
    return f"{growth_factor} BETWEEN {MIN_GROWTH_FACTOR}D AND {MAX_GROWTH_FACTOR}D"


def get_latest_entries(manifests: DataFrame, day: date) -> DataFrame:
    """Return each entity's latest manifest entry for a date."""
    entries = manifests.filter(f"ingest_date = {day_literal(day)}")
    return deduplicate_by_key(
        entries.select(*_ENTITY_KEY, "row_count", "sha256", "ingested_at_utc"),
        _ENTITY_KEY,
        _RECENCY_COLUMNS,
    )


def get_previous_entries(manifests: DataFrame, day: date) -> DataFrame:
    """Return each entity's latest manifest entry before a date, not necessarily from the previous day."""
    entries = manifests.filter(f"ingest_date < {day_literal(day)}")
    columns = (*_ENTITY_KEY, "ingest_date", "row_count", "sha256", "ingested_at_utc")
    return deduplicate_by_key(
        entries.select(*columns), _ENTITY_KEY, ("ingest_date", *_RECENCY_COLUMNS)
    )


def compute_volume_drift(manifests: DataFrame) -> DataFrame:
    """Compare each snapshot's row count with that of the entity's previous snapshot."""
    entries = manifests.select(
        *_ENTITY_KEY, "ingest_date", "ingested_at_utc", "row_count"
    )
    daily_entries = deduplicate_by_key(
        entries, (*_ENTITY_KEY, "ingest_date"), ("ingested_at_utc", "row_count")
    )
    window_clause = "OVER (PARTITION BY source, entity ORDER BY ingest_date)"
    with_previous = daily_entries.selectExpr(
        "* EXCEPT (ingested_at_utc)",
        f"lag(ingest_date) {window_clause} AS previous_date",
        f"lag(row_count) {window_clause} AS previous_row_count",
    )
    return with_previous.selectExpr(
        "*", f"{growth_factor_expr('row_count', 'previous_row_count')} AS ratio"
    ).selectExpr(
        "*",
        f"CASE WHEN {is_growth_within_bounds('ratio')} THEN 'pass' WHEN ratio IS NOT NULL THEN 'fail' END AS status",
    )
