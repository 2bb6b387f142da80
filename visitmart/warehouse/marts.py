"""The three monthly marts.

Each mart aggregates its fact table by month and key before adding dimension names, so only aggregates
are joined. Duplicate dimension keys multiply the totals, as they would in a direct join to the fact table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from visitmart.functions.dates import month_start
from visitmart.functions.rates import minutes_to_hours, ratio, round_half_up
from visitmart.operators.frames import Tables, summarize, sums

AMOUNT_COLUMNS = (
    "billed_amount_cents",
    "allowed_amount_cents",
    "reimbursement_amount_cents",
    "outstanding_amount_cents",
)
DENIAL_RATE = f"{round_half_up(ratio('denied', 'submitted'), 4)} AS denial_rate"


def utilization_totals(visits: DataFrame) -> DataFrame:
    """Aggregate encounter counts and minutes by month and clinic. Totals are additive across batches."""
    return summarize(
        visits,
        [f"{month_start('encounter_date_key')} AS month_start", "clinic_key"],
        "count(*) AS scheduled_encounters",
        "count_if(encounter_status = 'completed') AS completed_encounters",
        "count_if(encounter_status = 'no_show') AS no_show_encounters",
        "sum(scheduled_duration_minutes) AS scheduled_minutes",
        "sum(actual_duration_minutes) AS care_minutes",
    )


def utilization_from_totals(totals: DataFrame, clinics: DataFrame) -> DataFrame:
    """Build the utilization mart from pre-aggregated totals."""
    enriched = _with_dimension_names(
        totals, clinics, "clinic_key", ["clinic_name", "state"]
    )
    return enriched.selectExpr(
        "* EXCEPT (scheduled_minutes, care_minutes)",
        f"{round_half_up(minutes_to_hours('scheduled_minutes'), 2)} AS scheduled_hours",
        f"{round_half_up(minutes_to_hours('care_minutes'), 2)} AS completed_care_hours",
        f"{round_half_up(ratio('no_show_encounters', 'scheduled_encounters'), 4)} AS no_show_rate",
    )


def mart_clinic_utilization_monthly(models: Tables) -> DataFrame:
    """Compute visits, care hours and no-show rate by month and clinic. Cancelled visits count as scheduled."""
    return utilization_from_totals(
        utilization_totals(models["visits"]), models["dim_clinic_location"]
    )


def payer_totals(models: Tables) -> DataFrame:
    """Build the payer mart with counts instead of the denial rate. Totals are additive across disjoint encounters."""
    totals = summarize(
        models["fct_encounters"],
        [f"{month_start('encounter_date_key')} AS month_start", "payer_key"],
        "count(*) AS encounter_count",
        *sums(AMOUNT_COLUMNS),
        "count_if(claim_status = 'denied') AS denied",
        "count_if(claim_status <> 'not_submitted') AS submitted",
    )
    return _with_dimension_names(
        totals, models["dim_payer"], "payer_key", ["payer_name", "payer_type"]
    )


def mart_payer_financials_monthly(models: Tables) -> DataFrame:
    """Compute amounts and denial rate by service month and the encounter's payer."""
    return payer_totals(models).selectExpr("* EXCEPT (denied, submitted)", DENIAL_RATE)


def mart_referral_funnel_monthly(models: Tables) -> DataFrame:
    """Compute referrals, intakes and conversions by referral month, clinic and channel."""
    totals = summarize(
        models["fct_referrals"],
        [
            f"{month_start('referral_date_key')} AS month_start",
            "clinic_key",
            "source_channel",
        ],
        "count(*) AS referrals",
        "sum(intake_scheduled_flag) AS intake_scheduled",
        "sum(converted_flag) AS converted",
    )
    enriched = _with_dimension_names(
        totals,
        models["dim_clinic_location"],
        "clinic_key",
        ["clinic_name"],
        ["source_channel"],
    )
    return enriched.selectExpr(
        "*", f"{round_half_up(ratio('converted', 'referrals'), 4)} AS conversion_rate"
    )


def _with_dimension_names(
    totals: DataFrame,
    dimension: DataFrame,
    join_key: str,
    attributes: Sequence[str],
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Join dimension attributes to monthly totals, scaling measures by the number of matching dimension rows."""
    dimension_counts = summarize(
        dimension, [join_key, *attributes], "count(*) AS repeats"
    )
    grain = ["month_start", join_key, *attributes, *extra_keys]
    measure_exprs = (
        f"{column} * repeats AS {column}"
        for column in totals.columns
        if column not in grain
    )
    return totals.join(dimension_counts, join_key).selectExpr(*grain, *measure_exprs)
