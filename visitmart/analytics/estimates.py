"""Distinct counts, quantiles and heavy hitters, from sketches and histograms that stay small at scale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from visitmart.functions.dates import to_date_sql, month_start
from visitmart.functions.text import quoted, quoted_list
from visitmart.operators.frames import summarize, with_subtotals

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
PAYMENT_LAG_PERCENTILES = (50, 90, 99)
HEAVY_HITTER_MIN_SHARE = 0.01


def estimate_patients_served(encounters_df: DataFrame) -> DataFrame:
    """Count completed visits and estimate distinct patients per clinic and month, per clinic, per month and in total.

    Rollups merge the clinic-month HyperLogLog sketches, which deduplicates patients without a second scan.
    """
    completed_df = encounters_df.filter(
        "encounter_status = 'completed' AND patient_id IS NOT NULL AND clinic_id IS NOT NULL"
    )
    sketches_df = summarize(
        completed_df,
        ["clinic_id", f"{month_start(to_date_sql('start_ts'))} AS month_start"],
        "count(*) AS visits",
        f"hll_sketch_agg(xxhash64(patient_id), {_HLL_LG_CONFIG_K}) AS sketch",
    )
    return with_subtotals(
        sketches_df.filter("month_start IS NOT NULL"),
        {
            "clinic_month": ["clinic_id", "month_start"],
            "clinic": ["clinic_id"],
            "month": ["month_start"],
        },
        "coalesce(sum(visits), 0) AS visits",
        "hll_sketch_estimate(hll_union_agg(sketch)) AS patients",
    )


def compute_payment_lag_percentiles(
    claims_df: DataFrame, percentiles: Sequence[int] = PAYMENT_LAG_PERCENTILES
) -> DataFrame:
    """Compute percentiles of the days from submission to payment for each payer, ignoring negative lags.

    Lags are whole days, so a histogram is as compact as a sketch and gives exact results.
    """
    lag_expr = (
        f"datediff({to_date_sql('paid_at')}, {to_date_sql('submitted_at')}) AS days"
    )
    histogram_df = summarize(
        claims_df, ["payer_id", lag_expr], "count(*) AS claims"
    ).filter("days >= 0")
    cumulative_df = histogram_df.selectExpr(
        "*",
        "sum(claims) OVER (PARTITION BY payer_id ORDER BY days) AS so_far",
        "sum(claims) OVER (PARTITION BY payer_id) AS overall",
    )
    return summarize(
        cumulative_df,
        ["payer_id"],
        "sum(claims) AS paid_claims",
        *(
            f"min(days) FILTER (WHERE 100 * so_far >= {p} * overall) AS p{p}_days"
            for p in percentiles
        ),
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find the values in each string column that occur in at least ``min_share`` of all rows.

    The first pass keeps a fixed number of candidates per column, with no false negatives (Karp, Shenker
    and Papadimitriou, 2003). The second counts only those candidates, which avoids shuffling all IDs.
    """
    candidates = df.stat.freqItems(list(columns), min_share / 2).first()
    stack_entries = []
    for column, values in zip(columns, candidates):
        values_sql = (
            quoted_list(value for value in values if value is not None) or "NULL"
        )
        stack_entries.append(
            f"{quoted(column)}, IF({column} IN ({values_sql}), {column}, NULL)"
        )
    unpivoted_df = df.selectExpr(
        f"stack({len(stack_entries)}, {', '.join(stack_entries)}) AS (column_name, id_value)"
    )
    counts_df = summarize(
        unpivoted_df, ["column_name", "id_value"], "count(*) AS estimated_rows"
    )
    with_total_df = counts_df.selectExpr(
        "*", "sum(estimated_rows) OVER (PARTITION BY column_name) AS total_rows"
    )
    return with_total_df.filter(
        f"id_value IS NOT NULL AND estimated_rows >= total_rows * {min_share}"
    )
