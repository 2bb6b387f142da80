"""Operational reports for clinic managers and billing. Window functions run on aggregates, never on fact rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from visitmart.functions.dates import day_literal, week_start
from visitmart.functions.money import convert_columns_to_currency
from visitmart.functions.rates import minutes_to_hours, ratio
from visitmart.functions.text import first_matching_label
from visitmart.operators.frames import summarize
from visitmart.reports.attributes import get_dimension_attributes
from visitmart.reports.evaluate import evaluate_measures
from visitmart.warehouse.star import Star

# Inclusive upper bound of each aging band, in days. Anything older is '91+'.
AGE_BANDS = {"0-30": 30, "31-60": 60, "61-90": 90}
NO_SHOW_WINDOW_DAYS = 28


def clinic_scorecard(models: Star) -> DataFrame:
    """Return monthly utilization, financial and referral measures per clinic, with its rank by care hours."""
    measures = [
        "total_encounters",
        "completed_care_hours",
        "no_show_rate",
        "reimbursement_amount",
        "outstanding_amount",
        "referrals",
        "referral_conversion_rate",
    ]
    rank_expr = "rank() OVER (PARTITION BY month_start ORDER BY completed_care_hours DESC NULLS LAST)"
    scorecard_df = evaluate_measures(models, measures, ["month_start", "clinic_key"])
    return scorecard_df.selectExpr(
        "*", f"IF(total_encounters > 0, {rank_expr}, NULL) AS care_hours_rank"
    )


def receivables_aging(models: Star, as_of: date) -> DataFrame:
    """Return outstanding amounts by payer, claim status and aging band, with their share of the payer's total."""
    age_expr = f"datediff({day_literal(as_of)}, encounter_date_key)"
    band_expr = first_matching_label(
        {
            **{
                label: f"{age_expr} <= {max_days}"
                for label, max_days in AGE_BANDS.items()
            },
            "91+": "true",
        }
    )
    aging_df = summarize(
        models["fct_encounters"].filter(
            f"outstanding_amount_cents > 0 AND encounter_date_key <= {day_literal(as_of)}"
        ),
        ["payer_key", "claim_status", f"{band_expr} AS age_band"],
        "count(*) AS encounter_count",
        "sum(outstanding_amount_cents) AS outstanding_amount_cents",
    )
    share_expr = ratio(
        "outstanding_amount_cents",
        "sum(outstanding_amount_cents) OVER (PARTITION BY payer_key)",
    )
    return convert_columns_to_currency(
        aging_df.selectExpr("*", f"{share_expr} AS payer_share")
    )


def provider_capacity(models: Star) -> DataFrame:
    """Return scheduled hours, completed hours and capacity utilization per provider and week."""
    weekly_df = summarize(
        models["visits"],
        ["provider_key", f"{week_start('encounter_date_key')} AS week_start"],
        f"{minutes_to_hours('coalesce(sum(scheduled_duration_minutes), 0)')} AS scheduled_hours",
        f"{minutes_to_hours('sum(actual_duration_minutes)')} AS completed_care_hours",
    )
    capacity_df = get_dimension_attributes(
        models, "dim_provider", "provider_key", ["weekly_capacity_hours"]
    )
    utilization_expr = f"IF(weekly_capacity_hours > 0, {ratio('completed_care_hours', 'weekly_capacity_hours')}, NULL)"
    return weekly_df.join(capacity_df, "provider_key", "left").selectExpr(
        "*", f"{utilization_expr} AS utilization"
    )


def rolling_no_show_rate(models: Star) -> DataFrame:
    """Return each clinic's trailing 28-day no-show rate for every calendar day."""
    daily_counts_df = summarize(
        models["visits"],
        ["clinic_key", "unix_date(encounter_date_key) AS busy_day"],
        "count(*) AS encounters",
        "count_if(encounter_status = 'no_show') AS no_shows",
    )
    date_bounds_df = models["dim_date"].selectExpr(
        "struct(unix_date(min(date_key)) AS first, unix_date(max(date_key)) AS last)"
    )
    # Fill date gaps: each day with visits covers the days until the next one; the first also covers all earlier days.
    clinic_window = "OVER (PARTITION BY clinic_key ORDER BY busy_day)"
    date_ranges_df = daily_counts_df.withColumn(
        "calendar", date_bounds_df.scalar()
    ).selectExpr(
        "*",
        f"IF(lag(busy_day) {clinic_window} IS NULL, calendar.first, busy_day) AS first",
        f"coalesce(lead(busy_day) {clinic_window} - 1, calendar.last) AS last",
    )
    rolling_window = f"OVER (PARTITION BY clinic_key ORDER BY day ROWS {NO_SHOW_WINDOW_DAYS - 1} PRECEDING)"
    rolling_df = date_ranges_df.selectExpr(
        "*", "explode(sequence(first, last)) AS day"
    ).selectExpr(
        "clinic_key",
        "date_from_unix_date(day) AS date_key",
        f"sum(IF(day = busy_day, encounters, 0)) {rolling_window} AS encounters_28d",
        f"sum(IF(day = busy_day, no_shows, 0)) {rolling_window} AS no_shows_28d",
    )
    return rolling_df.selectExpr(
        "*", f"{ratio('no_shows_28d', 'encounters_28d')} AS no_show_rate_28d"
    )
