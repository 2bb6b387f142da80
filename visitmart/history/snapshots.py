"""Derive inserts, updates and deletes from consecutive full snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from visitmart.entities import Entity, FieldKind
from visitmart.functions.dates import day_literal
from visitmart.functions.text import parse_json, case_by_value, quoted_list
from visitmart.operators.frames import deduplicate_by_key


def diff_snapshots(
    records: DataFrame, dates: Sequence[date], entities: Sequence[Entity]
) -> DataFrame:
    """Diff each snapshot against the previous one, matching records by id and comparing their raw columns.

    Duplicate ids within a snapshot resolve to the last record ingested. A record's versions are then compared
    in a single window, bounded by the number of dates, so every snapshot is read and parsed only once.
    """
    snapshot_dates = (
        f"CAST(array({', '.join(map(day_literal, sorted(dates)))}) AS array<date>)"
    )
    schema = ", ".join(
        f"{field} string"
        for field in sorted({field for entity in entities for field in entity.fields})
    )
    parsed = records.selectExpr(
        "* EXCEPT (record, record_id)", f"inline(array({parse_json('record', schema)}))"
    )
    versions = parsed.selectExpr(
        "entity",
        f"{case_by_value('entity', {entity.name: entity.id for entity in entities})} AS record_id",
        f"int(array_position({snapshot_dates}, ingest_date)) - 1 AS snapshot",
        "shard_id",
        "position",
        f"{case_by_value('entity', {entity.name: _comparable_values(entity) for entity in entities})} AS now",
    ).filter("record_id IS NOT NULL AND snapshot >= 0")
    latest = deduplicate_by_key(
        versions, ["entity", "record_id", "snapshot"], ["shard_id", "position"]
    )

    record_window = "OVER (PARTITION BY entity, record_id ORDER BY snapshot)"
    compared = latest.selectExpr(
        "*",
        f"IF(lag(snapshot) {record_window} = snapshot - 1, lag(now) {record_window}, NULL) AS before",
        f"lead(snapshot) {record_window} <=> snapshot + 1 AS stays",
    )
    column_names = case_by_value(
        "entity",
        {
            entity.name: f"array({quoted_list(sorted(entity.fields))})"
            for entity in entities
        },
    )
    changed_columns = f"array_join(filter({column_names}, (name, n) -> NOT now[n] <=> before[n]), ',')"
    events = compared.selectExpr(
        "entity",
        "record_id",
        "stack(2,"
        " snapshot, CASE WHEN before IS NULL THEN 'inserted' WHEN before <> now THEN 'updated' END,"
        f" IF(before <> now, {changed_columns}, NULL),"
        " snapshot + 1, IF(stays, NULL, 'deleted'), NULL) AS (seen_in, change, changed_columns)",
    )
    return events.filter(
        f"change IS NOT NULL AND seen_in BETWEEN 1 AND {len(dates) - 1}"
    ).selectExpr(
        f"get({snapshot_dates}, seen_in) AS ingest_date",
        "entity",
        "record_id",
        "change",
        "changed_columns",
    )


def _comparable_values(entity: Entity) -> str:
    """Build a SQL array of the fields in name order, as strings normalized to compare by value: 5 equals 5.0."""
    cast_templates = {
        FieldKind.MONEY: "try_cast({} AS double) + 0D",
        FieldKind.INTEGER: "try_cast({} AS decimal(38, 18))",
    }
    values = (
        (
            f"coalesce(string({cast_templates[kind].format(field)}), {field})"
            if kind in cast_templates
            else field
        )
        for field, kind in sorted(entity.fields.items())
    )
    return f"array({', '.join(values)})"
