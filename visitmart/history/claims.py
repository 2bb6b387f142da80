"""Point-in-time views of claims, and a claims table maintained by incremental upserts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from visitmart.entities import CLAIMS
from visitmart.functions.dates import day_literal, to_date_sql, month_start
from visitmart.functions.money import convert_columns_to_currency
from visitmart.operators.frames import deduplicate_by_key, summarize, sums
from visitmart.sources.page_log import parse_records
from visitmart.storage.keyed import KeyedTable
from visitmart.storage.scratch import materialize, materialize_with_metric
from visitmart.storage.tables import TableStore
from visitmart.warehouse.staging import stage


def claims_as_of(claims: DataFrame, day: date) -> DataFrame:
    """Return typed claims as of the end of ``day``, excluding later submissions and reverting later payments."""
    unpaid_values = {
        "paid_at": "NULL",
        "reimbursement_amount_cents": "0",
        "claim_status": "'pending'",
    }
    paid_later = f"{to_date_sql('paid_at')} > {day_literal(day)}"
    return claims.filter(
        f"{to_date_sql('submitted_at')} <= {day_literal(day)}"
    ).selectExpr(
        *(
            (
                f"IF({paid_later}, {unpaid_values[name]}, {name}) AS {name}"
                if name in unpaid_values
                else name
            )
            for name in claims.columns
        )
    )


def month_end_receivables(claims: DataFrame) -> DataFrame:
    """Compute each payer's month-end totals, consistent with ``claims_as_of``, through the last submission month.

    A claim changes the totals at most twice: on submission and on settlement, which occurs at payment
    or immediately if there is no payment. Running sums of these deltas avoid one scan per month.
    """
    submitted_month, paid_month = (
        month_start(to_date_sql(column)) for column in ("submitted_at", "paid_at")
    )
    allowed = "coalesce(allowed_amount_cents, 0)"
    reimbursed = "coalesce(reimbursement_amount_cents, 0)"
    cohorts = summarize(
        claims,
        ["payer_id", f"{submitted_month} AS submitted", f"{paid_month} AS paid"],
        "count(*) AS claims",
        "count_if(claim_status = 'pending') AS still_pending",
        f"sum({reimbursed}) AS reimbursed",
        f"sum(greatest({allowed}, 0)) AS owed_before",
        f"sum(greatest({allowed} - {reimbursed}, 0)) AS owed_after",
    )
    cohorts, last_month = materialize_with_metric(cohorts, "max(unix_date(submitted))")
    last_month_sql = f"date_from_unix_date({last_month or 0})"

    measures = (
        "submitted_claims",
        "pending_claims",
        "reimbursement_amount_cents",
        "outstanding_amount_cents",
    )
    deltas = cohorts.filter("submitted IS NOT NULL").selectExpr(
        "payer_id",
        "stack(2, submitted, claims, claims, 0L, owed_before,"
        " greatest(submitted, paid), 0L, still_pending - claims, reimbursed, owed_after - owed_before)"
        f" AS (month, {', '.join(measures)})",
    )
    monthly_deltas = summarize(
        deltas.filter(f"month <= {last_month_sql}"),
        ["payer_id", "month"],
        *sums(measures),
    )
    payer_window = "OVER (PARTITION BY payer_id ORDER BY month)"
    balances = monthly_deltas.selectExpr(
        "payer_id",
        "month",
        f"int(months_between(coalesce(lead(month) {payer_window}, add_months({last_month_sql}, 1)), month)) AS months_held",
        *(f"sum({measure}) {payer_window} AS {measure}" for measure in measures),
    )
    forward_filled = balances.selectExpr(
        "*", "explode(sequence(0, months_held - 1)) AS later"
    )
    return convert_columns_to_currency(
        forward_filled.selectExpr(
            "last_day(add_months(month, later)) AS month_end", "payer_id", *measures
        )
    )


class ClaimsTable:
    """A claims table that tracks each ingested row's source position, so only a newer record can overwrite it."""

    _TABLE = "claims"

    def __init__(self, spark: SparkSession, root: str):
        self._store = TableStore(spark, root)
        self._table = KeyedTable(self._store, self._TABLE, "claim_id")

    def replace(self, claims: DataFrame) -> None:
        """Overwrite the table with typed claims."""
        initial_claims = claims.selectExpr(
            "*",
            "date(NULL) AS ingest_date",
            "bigint(NULL) AS shard_id",
            "bigint(NULL) AS position",
        )
        self._store.publish(
            [self._table.write(convert_columns_to_currency(initial_claims))]
        )

    def upsert(self, records: DataFrame) -> None:
        """Upsert raw claim records from any ingest dates. Idempotent and independent of batch order."""
        order_columns = ("ingest_date", "shard_id", "position")
        staged = stage(
            CLAIMS, parse_records(records.select(*order_columns, "record"), CLAIMS)
        )
        latest = materialize(
            deduplicate_by_key(staged, ["claim_id"], order_columns).filter(
                "claim_id IS NOT NULL"
            )
        )
        affected_files = self._table.files_named_by(latest)
        existing = self._store.scan(affected_files).filter("ingest_date IS NOT NULL")
        order_key = f"struct({', '.join(order_columns)})"
        updates = latest.join(
            existing.selectExpr("claim_id", f"{order_key} AS applied"),
            "claim_id",
            "left",
        ).filter(f"applied IS NULL OR {order_key} > applied")
        self._store.publish(
            [
                self._table.upsert(
                    convert_columns_to_currency(updates.drop("applied")), affected_files
                )
            ]
        )

    def read(self) -> DataFrame:
        """Read all claims. ``ingest_date`` comes from the upserted record and is null for rows never upserted."""
        return self._store.read(self._TABLE).drop("shard_id", "position")
