"""Detect schema drift by comparing the fields in raw records with each entity's declared fields."""

from __future__ import annotations

from pyspark.sql import DataFrame

from visitmart.entities import ENTITIES
from visitmart.functions.text import parse_json, case_by_value, quoted_list
from visitmart.operators.frames import summarize, union_all
from visitmart.storage.scratch import materialize

_SNAPSHOT_KEY = ("ingest_date", "entity")


def profile_fields(records_df: DataFrame) -> DataFrame:
    """Count the records in which each field is populated, null or missing, per date and entity.

    If a record has duplicate JSON keys, the last value is used.
    """
    members_expr = f"coalesce(map_entries({parse_json('record', 'map<string, string>')}), array()) AS members"
    last_per_key_expr = "filter(reverse(members), (member, place) -> array_position(reverse(members.key), member.key) = place + 1)"
    deduplicated_expr = f"IF(size(array_distinct(members.key)) = size(members), members, {last_per_key_expr})"
    # Emit one extra entry with a null field name per record, so the same pass also counts the records.
    entry_expr = f"inline(concat({deduplicated_expr}, array(NULL))) AS (field, value)"
    entries_df = records_df.selectExpr(*_SNAPSHOT_KEY, members_expr).selectExpr(
        *_SNAPSHOT_KEY, entry_expr
    )
    counts_df = materialize(
        summarize(
            entries_df,
            [*_SNAPSHOT_KEY, "field"],
            "count(value) AS filled",
            "count(*) AS present",
        )
    )

    totals_df = counts_df.filter("field IS NULL").selectExpr(
        *_SNAPSHOT_KEY, "present AS records"
    )
    declared_fields = case_by_value(
        "entity",
        {entity.name: f"array({quoted_list(entity.fields)})" for entity in ENTITIES},
    )
    declared_df = totals_df.selectExpr(
        *_SNAPSHOT_KEY, f"explode({declared_fields}) AS field", "true AS declared"
    )
    field_stats_df = summarize(
        union_all([counts_df.filter("field IS NOT NULL"), declared_df]),
        [*_SNAPSHOT_KEY, "field"],
        "bool_or(declared) IS TRUE AS declared",
        "coalesce(sum(filled), 0) AS with_value",
        "coalesce(sum(present - filled), 0) AS with_null",
    )
    return field_stats_df.join(totals_df, list(_SNAPSHOT_KEY)).selectExpr(
        "* EXCEPT (records)", "records - with_value - with_null AS missing"
    )
