"""Stateful aggregations for claim totals and unbilled visits, so micro-batch cost scales only with batch size."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from visitmart.entities import CLAIMS, ENCOUNTERS
from visitmart.functions.dates import period_number
from visitmart.functions.keys import ROW_HASH
from visitmart.functions.money import convert_columns_to_currency
from visitmart.operators.frames import summarize, union_all
from visitmart.storage.tables import StoredTable
from visitmart.streaming.runner import StreamJob
from visitmart.warehouse.facts import roll_up_claims
from visitmart.warehouse.staging import stage

BILLING_WINDOW = "7 DAY"


class ClaimsByEncounter(StreamJob):
    """Aggregates a stream of landed claims by encounter, deduplicating redelivered rows."""

    output_mode = "update"
    _TABLE = "int_claims_by_encounter"

    def __init__(self, spark: SparkSession, root: str, claims: DataFrame):
        super().__init__(spark, root)
        self._claims = claims

    def changes(self) -> DataFrame:
        # Deduplicate on a 32-byte row hash instead of all ten columns to keep the state store small.
        hashed_df = stage(CLAIMS, self._claims).selectExpr("*", f"{ROW_HASH} AS digest")
        return roll_up_claims(hashed_df.dropDuplicates(["digest"]))

    def apply(self, batch_df: DataFrame) -> list[StoredTable]:
        # Claims with a null encounter_id aggregate into one row, which needs a non-null upsert key.
        keyed_df = convert_columns_to_currency(batch_df).selectExpr(
            "*", "coalesce('=' || encounter_id, '') AS row_key"
        )
        return [
            self.store.on_top(self.store.write(self._TABLE, keyed_df, key="row_key"))
        ]

    def read(self) -> DataFrame:
        return self.store.read(self._TABLE).drop("row_key")


class UnbilledEncounters(StreamJob):
    """Tracks completed visits with no claim within seven days of their start, from two landed streams.

    Event times are bucketed into seven-day periods, so a visit's billing window ends in the next period.
    A visit is billed on time if the latest claim in its period is at or after its start, or the earliest
    claim in the next period is at or before its deadline. Only those two claim timestamps are kept in
    state per encounter and period, which avoids a stream-stream join.
    """

    output_mode = "update"
    _TABLE = "unbilled_encounters"

    def __init__(
        self, spark: SparkSession, root: str, encounters: DataFrame, claims: DataFrame
    ):
        super().__init__(spark, root)
        self._encounters = encounters
        self._claims = claims

    def changes(self) -> DataFrame:
        completed_df = stage(ENCOUNTERS, self._encounters).filter(
            "encounter_status = 'completed'"
        )
        visits_df = completed_df.selectExpr(
            "encounter_id", f"{_billing_period('start_ts')} AS period", "start_ts"
        )
        claims_df = stage(CLAIMS, self._claims).selectExpr(
            "*", f"{_billing_period('submitted_at')} AS filed_in"
        )
        claim_periods_df = claims_df.selectExpr(
            "encounter_id",
            "stack(2, filed_in, submitted_at, NULL, filed_in - 1, NULL, submitted_at) AS (period, in_period, in_next)",
        )
        return summarize(
            union_all([visits_df, claim_periods_df]).filter(
                "encounter_id IS NOT NULL AND period IS NOT NULL"
            ),
            ["encounter_id", "period"],
            "collect_set(start_ts) AS starts",
            "max(in_period) AS last_in_period",
            "min(in_next) AS first_in_next",
        )

    def apply(self, batch_df: DataFrame) -> list[StoredTable]:
        billed_condition = f"last_in_period >= start OR first_in_next <= start + INTERVAL {BILLING_WINDOW}"
        # A row with an empty unbilled array acts as a tombstone, retracting previously reported visits.
        unbilled_df = batch_df.filter("size(starts) > 0").selectExpr(
            "concat(period, ':', encounter_id) AS row_key",
            "encounter_id",
            f"filter(starts, start -> ({billed_condition}) IS NOT TRUE) AS unbilled",
        )
        return [
            self.store.on_top(self.store.write(self._TABLE, unbilled_df, key="row_key"))
        ]

    def read(self) -> DataFrame:
        """Return all visits with no on-time claim so far, whether or not their ``deadline`` has passed."""
        visits_df = self.store.read(self._TABLE).selectExpr(
            "encounter_id", "explode(unbilled) AS start_ts"
        )
        return visits_df.selectExpr(
            "*", f"start_ts + INTERVAL {BILLING_WINDOW} AS deadline"
        )

    def overdue(self, now: datetime) -> DataFrame:
        """Return the unbilled visits whose deadline is before the wall-clock time ``now``."""
        return self.read().filter(f"deadline < TIMESTAMP_NTZ'{now.isoformat()}'")


def _billing_period(timestamp_column: str) -> str:
    return period_number(timestamp_column, BILLING_WINDOW)
