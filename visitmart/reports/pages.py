"""Datasets for the visuals on the three report pages.

Every function takes the page's slicers as ``filters``:

- utilization: ``month_start``, ``state``, ``clinic_id`` or ``clinic_name``, ``specialty``
- payer financials: ``month_start``, ``payer_id`` or ``payer_name``, ``payer_type``, the clinic
- referral funnel: ``month_start``, the clinic, ``source_channel``
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from visitmart.functions.text import quoted, quoted_list
from visitmart.operators.frames import summarize
from visitmart.reports.attributes import Filters
from visitmart.reports.evaluate import evaluate_measures
from visitmart.reports.measures import REFERRAL_MEASURES
from visitmart.warehouse.star import Star

CLAIM_STATUSES = ("paid", "pending", "denied", "partial", "not_submitted")


def utilization_cards(models: Star, filters: Filters | None = None) -> DataFrame:
    """Return the KPIs for the utilization page."""
    measures = [
        "total_encounters",
        "completed_encounters",
        "completed_care_hours",
        "no_show_rate",
    ]
    return evaluate_measures(models, measures, filters=filters)


def completed_by_month(models: Star, filters: Filters | None = None) -> DataFrame:
    """Return completed encounter counts by month."""
    return evaluate_measures(models, ["completed_encounters"], ["month_start"], filters)


def care_hours_by_clinic(models: Star, filters: Filters | None = None) -> DataFrame:
    """Return completed care hours per clinic. Clinics with the same name are reported separately."""
    return evaluate_measures(
        models, ["completed_care_hours"], ["clinic_key", "clinic_name"], filters
    )


def specialty_clinic_matrix(models: Star, filters: Filters | None = None) -> DataFrame:
    """Return completed encounters and no-show rate by specialty and clinic, with subtotals and a grand total."""
    grouping_sets = {
        "cell": ["specialty", "clinic_key"],
        "specialty": ["specialty"],
        "clinic": ["clinic_key"],
    }
    return evaluate_measures(
        models,
        ["completed_encounters", "no_show_rate"],
        grouping_sets["cell"],
        filters,
        subtotals=grouping_sets,
    )


def financial_cards(models: Star, filters: Filters | None = None) -> DataFrame:
    """Return the KPIs for the payer financials page."""
    amount_measures = [
        "billed_amount",
        "allowed_amount",
        "reimbursement_amount",
        "outstanding_amount",
    ]
    return evaluate_measures(
        models, [*amount_measures, "reimbursement_rate", "denial_rate"], filters=filters
    )


def billed_reimbursed_by_month(
    models: Star, filters: Filters | None = None
) -> DataFrame:
    """Return billed and reimbursed amounts by month of service."""
    return evaluate_measures(
        models, ["billed_amount", "reimbursement_amount"], ["month_start"], filters
    )


def outstanding_by_payer(models: Star, filters: Filters | None = None) -> DataFrame:
    """Return the outstanding amount per payer. An overpayment on one visit does not offset other visits."""
    return evaluate_measures(
        models, ["outstanding_amount"], ["payer_key", "payer_name"], filters
    )


def payer_type_status_matrix(models: Star, filters: Filters | None = None) -> DataFrame:
    """Return encounter counts per payer type, pivoted by claim status. Unlisted statuses go in ``other_status``."""
    counts_df = evaluate_measures(
        models, ["total_encounters"], ["payer_type", "claim_status"], filters
    )
    conditions = {
        status: f"claim_status = {quoted(status)}" for status in CLAIM_STATUSES
    }
    conditions["other_status"] = f"claim_status NOT IN ({quoted_list(CLAIM_STATUSES)})"
    return summarize(
        counts_df,
        ["payer_type"],
        *(
            f"sum(IF({condition}, total_encounters, 0)) AS {name}"
            for name, condition in conditions.items()
        ),
    )


def referral_cards(models: Star, filters: Filters | None = None) -> DataFrame:
    """Return the KPIs for the referral funnel page."""
    return evaluate_measures(models, list(REFERRAL_MEASURES), filters=filters)


def funnel_stages(models: Star, filters: Filters | None = None) -> DataFrame:
    """Return referral counts for the three funnel stages, each counted independently."""
    stack_args = "1, 'referral', referrals, 2, 'intake_scheduled', intake_scheduled, 3, 'converted', converted_referrals"
    return referral_cards(models, filters).selectExpr(
        f"stack(3, {stack_args}) AS (stage_no, stage, referral_count)"
    )


def conversion_by_month(models: Star, filters: Filters | None = None) -> DataFrame:
    """Return the conversion rate by month of referral."""
    return evaluate_measures(
        models, ["referral_conversion_rate"], ["month_start"], filters
    )


def referrals_by_channel(models: Star, filters: Filters | None = None) -> DataFrame:
    """Return referral and conversion counts per source channel."""
    return evaluate_measures(
        models, ["referrals", "converted_referrals"], ["source_channel"], filters
    )
