"""Incrementally update the payer mart with late-arriving claims between full builds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from visitmart.functions.casts import as_day
from visitmart.functions.dates import day_literal, month_start
from visitmart.functions.money import (
    convert_columns_to_cents,
    convert_columns_to_currency,
)
from visitmart.operators.frames import Tables, summarize, sums, union_all
from visitmart.operators.skew import lookup_join
from visitmart.session import run_concurrently
from visitmart.storage.scratch import materialize
from visitmart.storage.tables import StoredTable, TableStore
from visitmart.warehouse.marts import AMOUNT_COLUMNS, DENIAL_RATE, payer_totals
from visitmart.warehouse.star import Star

_MART = "mart_payer_financials_monthly"
_LATE_CLAIMS = "late_claims"
_GRAIN = ("month_start", "payer_key", "payer_name", "payer_type")
_TOTAL_COLUMNS = ("encounter_count", *AMOUNT_COLUMNS, "denied", "submitted")
_CLAIM_METRICS = "struct(billed_amount, allowed_amount, reimbursement_amount, outstanding_amount, denial_rate)"


class IncrementalPayerMart:
    """The payer mart for a landed snapshot plus late-arriving claims, partitioned by month.

    Only the encounters referenced by a batch are recomputed. Their previous contribution to the mart
    is subtracted, their new one is added, and only the affected month partitions are rewritten.
    """

    def __init__(self, spark: SparkSession, root: str, landed: Tables):
        self._store = TableStore(spark, root)
        self._star = Star(landed)

    def build(self) -> None:
        """Build and publish the mart from the snapshot alone, discarding any late-arriving claims."""
        mart_df = _format_payer_mart(payer_totals(self._star)).selectExpr(
            "*", f"{_CLAIM_METRICS} AS as_first_built"
        )
        empty_claims = StoredTable(
            _LATE_CLAIMS, self._star.landed["claims"].schema.toDDL(), {}
        )
        self._store.publish(
            [self._store.write_partitions(_MART, mart_df, "month_start"), empty_claims],
            batches=[],
        )

    def apply(self, batch_id: str, claims_df: DataFrame) -> list[date]:
        """Apply a batch of landed claims and return the months that were rewritten.

        This is idempotent: the claims and updated partitions are published together with the batch ID,
        so a redelivered batch is applied only once, even after a restart.
        """
        version = self._store.current()
        if batch_id in version.notes["batches"]:
            return []
        batch_table = self._store.write(_LATE_CLAIMS, claims_df)
        batch_df = self._store.scan(batch_table)
        encounters_df, prior_claims_df = self._named_by(batch_df)
        month_rows = (
            encounters_df.selectExpr(f"{month_start(as_day('start_ts'))} AS month")
            .distinct()
            .collect()
        )

        mart = version.tables[_MART]
        if months := sorted(row.month for row in month_rows if row.month):
            stored_df = self._store.scan(mart).filter(
                f"month_start IN ({', '.join(map(day_literal, months))})"
            )
            combined_df = union_all(
                [
                    convert_columns_to_cents(stored_df),
                    self._difference(encounters_df, prior_claims_df, batch_df),
                ]
            )
            totals_df = summarize(
                combined_df,
                _GRAIN,
                *sums(_TOTAL_COLUMNS),
                "max(as_first_built) AS as_first_built",
            )
            mart = mart.with_partitions(
                self._store.write_partitions(
                    _MART, _format_payer_mart(totals_df), "month_start"
                )
            )
        self._store.publish(
            [mart, self._store.on_top(batch_table)],
            batches=[*version.notes["batches"], batch_id],
        )
        return months

    def read(self) -> DataFrame:
        """Return the mart, with ``restated`` flagging rows whose metrics differ from the initial build."""
        return self._store.read(_MART).selectExpr(
            "month_start",
            "* EXCEPT (month_start, denied, submitted, as_first_built)",
            f"NOT {_CLAIM_METRICS} <=> as_first_built AS restated",
        )

    def _named_by(self, batch_df: DataFrame) -> list[DataFrame]:
        """Return the encounters referenced by a batch, and their prior claims."""
        encounter_ids_df = batch_df.select("encounter_id").distinct()
        claims_df = union_all(
            [self._star.landed["claims"], self._store.read(_LATE_CLAIMS)]
        )
        return run_concurrently(
            self._store.spark,
            lambda df: materialize(
                lookup_join(df, encounter_ids_df, "encounter_id", "semi")
            ),
            [self._star.landed["encounters"], claims_df],
        )

    def _difference(
        self, encounters_df: DataFrame, prior_claims_df: DataFrame, batch_df: DataFrame
    ) -> DataFrame:
        before_df, after_df = (
            payer_totals(
                self._star.with_landed(encounters=encounters_df, claims=claims_df)
            )
            for claims_df in (prior_claims_df, union_all([prior_claims_df, batch_df]))
        )
        return union_all(
            [
                after_df,
                before_df.selectExpr(
                    *_GRAIN, *(f"-{name} AS {name}" for name in _TOTAL_COLUMNS)
                ),
            ]
        )


def _format_payer_mart(totals_df: DataFrame) -> DataFrame:
    return convert_columns_to_currency(totals_df.selectExpr("*", DENIAL_RATE))
