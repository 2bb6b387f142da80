"""Compute referral follow-up metrics and episodes of care. All inputs must already be typed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from visitmart.functions.dates import to_date_sql
from visitmart.functions.money import convert_columns_to_currency
from visitmart.operators.frames import summarize, union_all
from visitmart.operators.skew import RangeSalt, lookup_join

FOLLOW_UP_DAYS = 90
MAX_GAP_DAYS = 30


def referral_to_first_visit(
    referrals_df: DataFrame, encounters_df: DataFrame
) -> DataFrame:
    """Return each referral row's completed visit count, first visit date and wait time within the next 90 days.

    Referrals are never joined to individual visits. Both are aggregated by patient and day before a
    forward-looking window is applied, so the work per patient is bounded by the number of days.
    """
    events_df = union_all(
        [
            referrals_df.selectExpr(
                "patient_id", "referral_date AS day", "false AS visited"
            ),
            _filter_completed_encounters(encounters_df).selectExpr(
                "patient_id", "day", "true AS visited"
            ),
        ]
    )
    patient_days_df = summarize(
        events_df.filter("patient_id IS NOT NULL AND day IS NOT NULL"),
        ["patient_id", "day"],
        "count_if(visited) AS visits",
        "bool_or(NOT visited) AS referred",
    )
    follow_up_window = f"OVER (PARTITION BY patient_id ORDER BY day RANGE BETWEEN CURRENT ROW AND {FOLLOW_UP_DAYS} FOLLOWING)"
    outcomes_df = patient_days_df.selectExpr(
        "*",
        f"sum(visits) {follow_up_window} AS visits_ahead",
        f"min(IF(visits > 0, day, NULL)) {follow_up_window} AS first_visit_date",
    )
    joined_df = lookup_join(
        referrals_df,
        outcomes_df.filter("referred"),
        "patient_id",
        "left",
        condition="referral_date = day",
    )
    return joined_df.selectExpr(
        "referral_id",
        "patient_id",
        "referral_date",
        "coalesce(visits_ahead, 0) AS visits_90d",
        "first_visit_date",
        "datediff(first_visit_date, referral_date) AS wait_days",
    )


def care_episodes(
    encounters_df: DataFrame,
    claim_totals_df: DataFrame,
    max_gap_days: int = MAX_GAP_DAYS,
) -> DataFrame:
    """Sessionize each patient's completed visits into episodes, splitting on gaps longer than ``max_gap_days``.

    Visits in the same block of ``max_gap_days + 1`` days always belong to the same episode, so only
    block-level aggregates are sorted. A provider is counted unless their previous block for that patient
    is in the same episode, which gives a distinct count without collecting each patient's providers.
    """
    visits_df = _filter_completed_encounters(encounters_df).filter(
        "patient_id IS NOT NULL AND day IS NOT NULL"
    )
    reimbursements_df = claim_totals_df.select(
        "encounter_id", "reimbursement_amount_cents"
    )
    enriched_visits_df = lookup_join(
        visits_df,
        reimbursements_df,
        "encounter_id",
        "left",
        scatter=RangeSalt.by("day"),
    ).selectExpr(
        "*",
        f"floor(unix_date(day) / {max_gap_days + 1}) AS block",
        "day AS first_date",
        "day AS last_date",
        "1 AS visits",
    )
    visit_aggs = (
        "min(first_date) AS first_date",
        "max(last_date) AS last_date",
        "sum(visits) AS visits",
    )
    reimbursement_agg = (
        "coalesce(sum(reimbursement_amount_cents), 0) AS reimbursement_amount_cents"
    )

    provider_blocks_df = summarize(
        enriched_visits_df,
        ["patient_id", "provider_id", "block"],
        *visit_aggs,
        reimbursement_agg,
    ).selectExpr(
        "*",
        "lag(block) OVER (PARTITION BY patient_id, provider_id ORDER BY block) AS last_seen",
    )
    blocks_df = summarize(
        provider_blocks_df,
        ["patient_id", "block", "last_seen"],
        *visit_aggs,
        reimbursement_agg,
        "count(provider_id) AS seen",
    )

    patient_window = "PARTITION BY patient_id ORDER BY first_date"
    previous_visit_expr = f"max(last_date) OVER ({patient_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_new_episode_expr = f"(datediff(first_date, {previous_visit_expr}) > {max_gap_days}) IS NOT FALSE AS opens"
    episode_blocks_df = blocks_df.selectExpr("*", is_new_episode_expr).selectExpr(
        "*",
        f"int(count_if(opens) OVER ({patient_window})) AS episode_no",
        f"max(IF(opens, block, NULL)) OVER ({patient_window}) AS first_block",
    )
    provider_count_agg = "sum(IF(last_seen >= first_block, 0, seen)) AS providers"
    return convert_columns_to_currency(
        summarize(
            episode_blocks_df,
            ["patient_id", "episode_no"],
            *visit_aggs,
            provider_count_agg,
            reimbursement_agg,
        )
    )


def _filter_completed_encounters(encounters_df: DataFrame) -> DataFrame:
    return encounters_df.filter("encounter_status = 'completed'").selectExpr(
        "*", f"{to_date_sql('start_ts')} AS day"
    )
