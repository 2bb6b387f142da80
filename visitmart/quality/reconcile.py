"""Reconcile a report's imported data against the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from visitmart.functions.dates import month_start
from visitmart.functions.money import (
    convert_columns_to_cents,
    convert_columns_to_currency,
)
from visitmart.operators.frames import summarize, union_all, with_subtotals


def reconcile_totals(report_df: DataFrame, warehouse_df: DataFrame) -> DataFrame:
    """Compare two copies of the encounter fact by row count and reimbursement, to the cent.

    Return one row per clinic and month present on either side, plus a grand total row.
    """
    sides = {"report": report_df, "warehouse": warehouse_df}
    aggregated_df = union_all(
        summarize(
            convert_columns_to_cents(fact_df),
            [f"{month_start('encounter_date_key')} AS month_start", "clinic_key"],
            f"count(*) AS {side}_encounters",
            f"sum(reimbursement_amount_cents) AS {side}_reimbursement_cents",
        )
        for side, fact_df in sides.items()
    )
    metric_cols = (
        f"{side}_{name}"
        for name in ("encounters", "reimbursement_cents")
        for side in sides
    )
    sum_exprs = (f"coalesce(sum({name}), 0) AS {name}" for name in metric_cols)
    totals_df = with_subtotals(
        aggregated_df, {"clinic_month": ["month_start", "clinic_key"]}, *sum_exprs
    )
    match_condition = "report_encounters = warehouse_encounters AND report_reimbursement = warehouse_reimbursement"
    return convert_columns_to_currency(totals_df).selectExpr(
        "*", f"{match_condition} AS agrees"
    )
