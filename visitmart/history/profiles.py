"""SCD Type 2 history of patient profiles. All inputs must already be typed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitmart.functions.dates import to_date_sql
from visitmart.functions.keys import version_key
from visitmart.operators.frames import summarize, union_all
from visitmart.operators.skew import lookup_join
from visitmart.operators.temporal import (
    INFINITY_DATE,
    compute_version_coverage,
    point_in_time_join,
    build_scd2_history,
)
from visitmart.storage.keyed import KeyedTable
from visitmart.storage.tables import TableStore
from visitmart.warehouse.dimensions import PROFILE_ATTRIBUTES

# Same-day ties go to the latest change event. History rows have no change_id, so any event takes precedence.
_TIE_BREAK_COLUMNS = ("change_id", "payer_id", "city", "state", "preferred_language")


def build_scd2_versions(changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 history from full-profile change events, regardless of arrival order."""
    states = changes.selectExpr("patient_id", "change_date", *_TIE_BREAK_COLUMNS)
    return build_scd2_history(
        states, "patient_id", "change_date", PROFILE_ATTRIBUTES, _TIE_BREAK_COLUMNS
    )


def rebuild_scd2_versions(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Rebuild the full history of each patient with a change event, so backdated events are ordered correctly."""
    existing_history = _history_of_changed_patients(history, changes)
    return build_scd2_versions(
        union_all(
            [
                changes,
                existing_history.withColumnRenamed("effective_from", "change_date"),
            ]
        )
    )


class ProfileHistoryTable:
    """A profile history table. A merge reads and rewrites only the files containing affected patients."""

    _TABLE = "patient_profile_history"

    def __init__(self, spark: SparkSession, root: str):
        self._store = TableStore(spark, root)
        self._table = KeyedTable(self._store, self._TABLE, "patient_id")

    def replace(self, history: DataFrame) -> None:
        """Overwrite the table with typed history rows, leaving any data quality issues as they are."""
        self._store.publish([self._table.write(history)])

    def merge(self, changes: DataFrame) -> None:
        """Merge change events into the history. The operation is idempotent."""
        affected_files = self._table.files_named_by(changes)
        self._store.publish(
            [
                self._table.upsert(
                    rebuild_scd2_versions(self._store.scan(affected_files), changes),
                    affected_files,
                )
            ]
        )

    def read(self) -> DataFrame:
        return self._store.read(self._TABLE)


def profile_at_encounter(
    encounters: DataFrame, history: DataFrame, strict: bool = False
) -> DataFrame:
    """Join each encounter row to the profile version valid on its date, flagging missing or multiple matches.

    In strict mode, any outcome other than 'ok' fails the job.
    """
    intervals = compute_version_coverage(history, "patient_id", ["payer_id"]).filter(
        "version_count > 0"
    )
    matched = point_in_time_join(
        _select_encounter_dates(encounters),
        intervals,
        "patient_id",
        "encounter_date",
        "left",
        open_end=INFINITY_DATE,
        disjoint=True,
        source=encounters,
    )
    if strict:
        error_message = "concat('encounter ', coalesce(encounter_id, 'without id'), ' has no single profile version')"
        matched = matched.filter(
            f"assert_true(version_count <=> 1, {error_message}) IS NULL"
        )
    return matched.selectExpr(
        "encounter_id",
        "patient_id",
        "encounter_date",
        "coalesce(version_count, 0) AS match_count",
        "CASE WHEN version_count = 1 THEN 'ok' WHEN version_count > 1 THEN 'several' ELSE 'none' END AS outcome",
        "only_version.effective_from",
        "only_version.payer_id AS profile_payer_id",
    )


def find_rekeyed_encounters(
    encounters: DataFrame, history: DataFrame, changes: DataFrame
) -> DataFrame:
    """Find encounters whose patient key changes when the change events are merged into the history.

    Where versions overlap, the one with the latest start date is used. The intervals in which the key changes
    are computed from the history alone, so encounters are joined once, and only to those intervals.
    """
    histories = {
        False: _history_of_changed_patients(history, changes),
        True: rebuild_scd2_versions(history, changes),
    }
    versions = union_all(
        df.selectExpr(
            "patient_id",
            f"{merged} AS merged",
            "effective_from AS first",
            "effective_to",
        )
        for merged, df in histories.items()
    )
    # Keep one version per history and start date, so the number of dates bounds each patient's collected list.
    deduplicated = summarize(
        versions.filter("first IS NOT NULL"),
        ["patient_id", "merged", "first"],
        f"max(coalesce(effective_to, {INFINITY_DATE})) AS last",
    )
    timelines = summarize(
        deduplicated,
        ["patient_id"],
        "collect_list(struct(merged, first, last)) AS versions",
    ).selectExpr("*", "array_sort(array_union(versions.first, versions.last)) AS cuts")

    def version_start_sql(merged: bool) -> str:
        active_versions = f"filter(versions, v -> v.merged = {merged} AND v.first <= cut AND cut < v.last)"
        return f"array_max({active_versions}.first)"

    interval_sql = (
        "struct(cut AS effective_from, get(cuts, n + 1) AS effective_to,"
        f" {version_start_sql(merged=False)} AS old_start, {version_start_sql(merged=True)} AS new_start)"
    )
    intervals = timelines.selectExpr(
        "patient_id", f"inline(transform(cuts, (cut, n) -> {interval_sql}))"
    )
    rekeyed = point_in_time_join(
        _select_encounter_dates(encounters).filter("encounter_id IS NOT NULL"),
        intervals.filter("NOT old_start <=> new_start"),
        "patient_id",
        "encounter_date",
        disjoint=True,
        source=encounters,
    )
    return (
        rekeyed.drop("effective_from", "effective_to")
        .distinct()
        .selectExpr(
            "encounter_id",
            "patient_id",
            "encounter_date",
            f"{version_key('patient_id', 'old_start')} AS old_patient_key",
            f"{version_key('patient_id', 'new_start')} AS new_patient_key",
        )
    )


def _select_encounter_dates(encounters: DataFrame) -> DataFrame:
    return encounters.selectExpr(
        "encounter_id", "patient_id", f"{to_date_sql('start_ts')} AS encounter_date"
    )


def _history_of_changed_patients(history: DataFrame, changes: DataFrame) -> DataFrame:
    changed_patients = (
        changes.filter("change_date IS NOT NULL").select("patient_id").distinct()
    )
    return lookup_join(history, changed_patients, "patient_id", "semi")
