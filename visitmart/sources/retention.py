"""Purge the records of long-inactive patients from every snapshot in the raw lake.

The library never deletes stored data itself. Purged files are moved to a holding directory outside
the lake, which its owner is responsible for deleting::

    HOLDING/purge=ID/plan.json   written after the new snapshots are staged, before the lake is modified
    HOLDING/purge=ID/removed/    the old snapshots and manifests, plus leftover files from earlier runs
    HOLDING/purge=ID/done        completion marker; the directory is now safe to delete

A purge that fails before writing its plan leaves the lake unchanged. If it fails later, the next run resumes it.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame

from visitmart.entities import (
    CLAIMS,
    ENCOUNTERS,
    ENTITIES,
    PATIENTS,
    PROFILE_HISTORY,
    REFERRALS,
    Entity,
)
from visitmart.functions.casts import as_day
from visitmart.functions.dates import day_literal
from visitmart.functions.text import parse_json
from visitmart.operators.frames import create_small_df, summarize, union_all
from visitmart.session import run_concurrently
from visitmart.sources.lake import RawLake, manifest_key, object_key
from visitmart.storage.location import Location
from visitmart.storage.scratch import materialize

# Entities that contain patient records, mapped to the date fields that count as patient activity.
ACTIVITY_FIELDS = {
    PATIENTS: ("created_at",),
    PROFILE_HISTORY: (),
    ENCOUNTERS: ("start_ts",),
    REFERRALS: ("referral_date",),
    CLAIMS: ("submitted_at", "paid_at"),
}

_METRIC_COLUMNS = ("deleted_rows", "kept_rows", "deleted_patients")


def purge_inactive_patients(
    lake: RawLake,
    cutoff_date: date,
    holding: str,
    on_step: Callable[[str], None] = lambda key: None,
) -> DataFrame:
    """Purge patients whose latest activity across all snapshots is before the cutoff date.

    Patients with no recorded activity are retained. Retained records are preserved byte for byte, and
    unaffected snapshots are not rewritten. ``on_step`` is called with each planned key moved out of the lake.
    Returns the counts of deleted rows, kept rows and deleted patients per date and entity.
    """
    spark = lake.spark
    holding_dir = Location(lake.spark, holding)
    if f"{holding_dir.absolute}/".startswith(f"{lake.root.absolute}/"):
        raise ValueError("the holding folder must lie outside the lake")
    for previous_dir in (holding_dir / name for name in holding_dir.names()):
        if (previous_dir / "plan.json").exists() and not (
            previous_dir / "done"
        ).exists():
            _commit_purge(lake, previous_dir, on_step)

    dates = lake.dates()
    activity_df = materialize(_summarize_patient_activity(lake, dates))
    last_active_df = summarize(
        activity_df, ["patient_id"], "max(last_active) AS last_active"
    )
    inactive_df = materialize(
        last_active_df.filter(f"last_active < {day_literal(cutoff_date)}").select(
            "patient_id"
        )
    )
    agg_exprs = "sum(records) AS deleted_rows", "count(*) AS deleted_patients"
    deleted_counts_df = materialize(
        summarize(
            activity_df.join(inactive_df, "patient_id", "semi"),
            ["ingest_date", "entity"],
            *agg_exprs,
        )
    )

    purge_dir = holding_dir / f"purge={uuid4().hex}"
    _prepare_purge(
        lake,
        purge_dir,
        inactive_df,
        [(row.entity, row.ingest_date) for row in deleted_counts_df.collect()],
    )
    _commit_purge(lake, purge_dir, on_step)

    snapshots = [(day, entity.name) for day in dates for entity in ENTITIES]
    retained_dfs = (
        lake.read_text(entity, dates).selectExpr(
            "ingest_date", "entity", "1L AS kept_rows"
        )
        for entity in ENTITIES
    )
    metrics_df = union_all(
        [
            create_small_df(spark, snapshots, "ingest_date date, entity string"),
            deleted_counts_df,
            *retained_dfs,
        ]
    )
    return summarize(
        metrics_df,
        ["ingest_date", "entity"],
        *(f"coalesce(sum({name}), 0) AS {name}" for name in _METRIC_COLUMNS),
    )


def _with_fields(records_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    parsed_expr = parse_json("record", ", ".join(f"{field} string" for field in fields))
    return records_df.selectExpr("*", f"inline(array({parsed_expr}))")


def _summarize_patient_activity(lake: RawLake, dates: Sequence[date]) -> DataFrame:
    """Return the ``records`` count and ``last_active`` date per ingest date, entity and patient."""

    def read_entity_activity(entity: Entity, fields: Sequence[str]) -> DataFrame:
        last_active_expr = f"array_max(array({', '.join(['date(NULL)', *map(as_day, fields)])})) AS last_active"
        records_df = _with_fields(
            lake.read_text(entity, dates), ["patient_id", *fields]
        )
        return records_df.selectExpr(
            "ingest_date", "entity", "patient_id", last_active_expr
        )

    activity_df = union_all(
        read_entity_activity(*item) for item in ACTIVITY_FIELDS.items()
    ).filter("patient_id IS NOT NULL")
    agg_exprs = "count(*) AS records", "max(last_active) AS last_active"
    return summarize(activity_df, ["ingest_date", "entity", "patient_id"], *agg_exprs)


def _prepare_purge(
    lake: RawLake,
    purge_dir: Location,
    inactive_df: DataFrame,
    affected_snapshots: Sequence[tuple[str, date]],
) -> None:
    """Write the new snapshots and manifests to a staging lake, then write the plan that lists them."""
    staging_lake = RawLake(lake.spark, (purge_dir / "renewed").uri)
    dates_by_entity = {
        entity: days
        for entity in ENTITIES
        if (days := [day for name, day in affected_snapshots if name == entity.name])
    }

    def write_retained_records(entity: Entity) -> None:
        records_df = _with_fields(
            lake.read_text(entity, dates_by_entity[entity]), ["patient_id"]
        )
        staging_lake.write_text(
            entity,
            records_df.join(inactive_df, "patient_id", "anti"),
            dates_by_entity[entity],
        )

    run_concurrently(lake.spark, write_retained_records, dates_by_entity)
    stats_by_key = staging_lake.measure(
        object_key(entity, day)
        for entity, days in dates_by_entity.items()
        for day in days
    )
    changed_dates = sorted({day for _, day in affected_snapshots})
    for day in changed_dates:
        staging_lake.write_manifest(
            day,
            [
                entry | stats_by_key.get(entry["object_key"], {})
                for entry in lake.manifest(day)
            ],
        )
    plan = {
        "lake": lake.root.absolute,
        "keys": [*stats_by_key, *map(manifest_key, changed_dates)],
    }
    (purge_dir / "plan.json").commit_text(json.dumps(plan))


def _commit_purge(
    lake: RawLake, purge_dir: Location, on_step: Callable[[str], None]
) -> None:
    """Swap the planned files into the lake. Files no longer in staging were already swapped and are skipped."""
    plan = (purge_dir / "plan.json").read_json()
    if plan["lake"] != lake.root.absolute:
        raise ValueError(
            f"{purge_dir} holds an unfinished purge of another lake, {plan['lake']}"
        )
    for key in (key for key in plan["keys"] if (purge_dir / "renewed" / key).exists()):
        if (lake.root / key).exists():
            (lake.root / key).move_to(purge_dir / "removed" / key)
            on_step(key)
        (purge_dir / "renewed" / key).move_to(lake.root / key)
    for key in lake.leftovers():
        (lake.root / key).move_to(purge_dir / "removed" / "leftovers" / uuid4().hex)
    (purge_dir / "done").commit_text("")
