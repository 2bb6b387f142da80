"""Operators on versioned rows.

A version is valid from ``effective_from`` (inclusive) to ``effective_to`` (exclusive), which is null
if it is open-ended. Rows are reduced to one per key and day before any window function runs, so each
window partition is bounded by the number of days, however many rows a key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from visitmart.operators.frames import deduplicate_by_key, summarize
from visitmart.operators.skew import HotKeySampler, RangeSalt, lookup_join

# Sentinels for open-ended versions: facts treat them as ending on 9999-12-31, lookups as unbounded.
MAX_DATE = "DATE'9999-12-31'"
INFINITY_DATE = "DATE'+999999-12-31'"


def point_in_time_join(
    events_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    date_col: str,
    how: str = "inner",
    *,
    open_end: str = MAX_DATE,
    disjoint: bool = False,
    source: DataFrame | HotKeySampler | None = None,
    version_sources: Sequence[HotKeySampler] = (),
    sized_as: DataFrame | None = None,
) -> DataFrame:
    """Join each event to every version of its key that is valid on the event date.

    Hot keys are salted by date, so each event is compared with few versions even if the history is long.
    Set ``disjoint`` for non-overlapping versions, as from ``compute_version_coverage``, to salt broadcast joins too.
    """
    end_expr = f"coalesce(effective_to, {open_end})"
    # Without coalesce, Spark would add a not-null filter to each scan and parse the dates twice.
    is_effective = (
        f"coalesce(effective_from <= {date_col} AND {date_col} < {end_expr}, false)"
    )
    date_salt = RangeSalt(
        f"unix_date({date_col})",
        "unix_date(effective_from)",
        f"unix_date({end_expr}) - 1",
        disjoint,
    )
    return lookup_join(
        events_df,
        versions_df,
        key,
        how,
        condition=is_effective,
        scatter=date_salt,
        source=source,
        lookup_sources=version_sources,
        sized_as=sized_as,
    )


def compute_version_coverage(
    versions_df: DataFrame, key: str, attributes: Sequence[str] = ()
) -> DataFrame:
    """Split each key's timeline into disjoint intervals and count the versions valid in each.

    Returns the key, the interval as ``effective_from`` and ``effective_to``, ``version_count`` and,
    where that is 1, the version's start and attributes in the struct ``only_version``. An event
    matches at most one interval, which avoids the join fan-out caused by overlapping versions.
    """
    end_expr = f"coalesce(effective_to, {INFINITY_DATE})"
    version_struct = (
        f"struct({', '.join([f'{end_expr} AS last', 'effective_from', *attributes])})"
    )
    boundaries_df = versions_df.filter(
        f"{key} IS NOT NULL AND effective_from < {end_expr}"
    ).selectExpr(
        key,
        f"stack(2, effective_from, 1, {version_struct}, effective_to, -1, NULL) AS (day, step, opened)",
    )
    daily_df = summarize(
        boundaries_df.filter("day IS NOT NULL"),
        [key, "day"],
        "sum(step) AS step",
        "max(opened) AS opened",
    )
    window = f"OVER (PARTITION BY {key} ORDER BY day)"
    return daily_df.selectExpr(
        key,
        "day AS effective_from",
        f"lead(day) {window} AS effective_to",
        f"sum(step) {window} AS version_count",
        # If only one version is valid, it has the latest end date of those started so far.
        f"CASE WHEN sum(step) {window} = 1 THEN max(opened) {window} END AS only_version",
    )


def find_gaps_and_overlaps(versions_df: DataFrame, key: str) -> DataFrame:
    """Return the maximal date ranges in which a key has a gap between versions or overlapping versions."""
    intervals_df = compute_version_coverage(versions_df, key).selectExpr(
        key,
        "effective_from AS from_date",
        "CASE WHEN version_count > 1 THEN 'overlap'"
        " WHEN version_count = 0 AND effective_to IS NOT NULL THEN 'gap' END AS kind",
    )
    merged_df = _collapse_unchanged_states(intervals_df, key, "from_date", ["kind"])
    return merged_df.filter("kind IS NOT NULL").selectExpr(
        key, "from_date", "run_end AS to_date", "kind"
    )


def build_scd2_history(
    states_df: DataFrame,
    key: str,
    date_col: str,
    attributes: Sequence[str],
    precedence: Sequence[str],
) -> DataFrame:
    """Build SCD Type 2 history without gaps or overlaps from dated states.

    States are deduplicated per key and date, keeping the greatest by the precedence columns. A new
    version starts only when an attribute changes. States with a null key or date are ignored.
    """
    daily_df = deduplicate_by_key(
        states_df.filter(f"{key} IS NOT NULL AND {date_col} IS NOT NULL"),
        [key, date_col],
        precedence,
    )
    return _collapse_unchanged_states(daily_df, key, date_col, attributes).selectExpr(
        key,
        *attributes,
        f"{date_col} AS effective_from",
        "run_end AS effective_to",
        "run_end IS NULL AS is_current",
    )


def _collapse_unchanged_states(
    daily_df: DataFrame, key: str, date_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Keep the rows where the attributes change, each with the date of the next change."""
    window = f"OVER (PARTITION BY {key} ORDER BY {date_col})"
    state = f"struct({', '.join(attributes)})"
    changes_df = daily_df.selectExpr(
        "*", f"{state} <=> lag({state}) {window} AS unchanged"
    ).filter("NOT unchanged")
    return changes_df.selectExpr("*", f"lead({date_col}) {window} AS run_end")
