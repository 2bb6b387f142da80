"""Predefined reports over a folder of landing tables. To report on a persisted warehouse, use ``pages``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from visitmart.reports import operations, pages
from visitmart.reports.attributes import Between, Filters
from visitmart.reports.evaluate import evaluate_measures
from visitmart.reports.measures import ENCOUNTER_MEASURES
from visitmart.sources.folder import DEFAULT_SNAPSHOT_DATE
from visitmart.warehouse.queries import load_star_schema

INSURED_CARE_FILTERS = {
    "month_start": Between(date(2025, 1, 1), date(2026, 6, 1)),
    "payer_type": ("commercial", "medicaid_managed"),
}


def utilization_cards(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Return the KPIs for the utilization page."""
    return pages.utilization_cards(load_star_schema(spark, data_dir), filters)


def completed_by_month(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Return completed encounter counts by month."""
    return pages.completed_by_month(load_star_schema(spark, data_dir), filters)


def care_hours_by_clinic(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Return completed care hours per clinic."""
    return pages.care_hours_by_clinic(load_star_schema(spark, data_dir), filters)


def specialty_clinic_matrix(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Return completed encounters and no-show rate by specialty and clinic, with subtotals and a grand total."""
    return pages.specialty_clinic_matrix(load_star_schema(spark, data_dir), filters)


def financial_cards(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Return the KPIs for the payer financials page."""
    return pages.financial_cards(load_star_schema(spark, data_dir), filters)


def billed_reimbursed_by_month(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Return billed and reimbursed amounts by month of service."""
    return pages.billed_reimbursed_by_month(load_star_schema(spark, data_dir), filters)


def outstanding_by_payer(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Return the outstanding amount per payer."""
    return pages.outstanding_by_payer(load_star_schema(spark, data_dir), filters)


def payer_type_status_matrix(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Return encounter counts per payer type, pivoted by claim status. Unlisted statuses go in ``other_status``."""
    return pages.payer_type_status_matrix(load_star_schema(spark, data_dir), filters)


def referral_cards(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Return the KPIs for the referral funnel page."""
    return pages.referral_cards(load_star_schema(spark, data_dir), filters)


def funnel_stages(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Return referral counts for the three funnel stages, each counted independently."""
    return pages.funnel_stages(load_star_schema(spark, data_dir), filters)


def conversion_by_month(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Return the conversion rate by month of referral."""
    return pages.conversion_by_month(load_star_schema(spark, data_dir), filters)


def referrals_by_channel(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Return referral and conversion counts per source channel."""
    return pages.referrals_by_channel(load_star_schema(spark, data_dir), filters)


def measures_by_slicers(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = tuple(ENCOUNTER_MEASURES),
    group_by: Sequence[str] = ("month_start", "state", "specialty", "payer_type"),
    filters: Filters = INSURED_CARE_FILTERS,
) -> DataFrame:
    """Aggregate measures by the given attributes. Defaults to all encounter measures for 18 months of insured care."""
    return evaluate_measures(
        load_star_schema(spark, data_dir), measures, group_by, filters
    )


def measures_by_patient_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounter and referral measures by the patient's state and language as of the time of care."""
    measures = [
        "total_encounters",
        "no_show_rate",
        "reimbursement_amount",
        "referrals",
        "referral_conversion_rate",
    ]
    return evaluate_measures(
        load_star_schema(spark, data_dir),
        measures,
        ["patient_state", "preferred_language"],
    )


def clinic_scorecard_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly utilization, financial and referral measures per clinic."""
    return operations.clinic_scorecard(load_star_schema(spark, data_dir))


def receivables_aging(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_SNAPSHOT_DATE
) -> DataFrame:
    """Return outstanding amounts by payer, claim status and aging band (days since the visit)."""
    return operations.receivables_aging(load_star_schema(spark, data_dir), as_of)


def provider_capacity_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scheduled hours, completed hours and capacity utilization per provider and week."""
    return operations.provider_capacity(load_star_schema(spark, data_dir))


def rolling_no_show_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clinic's trailing 28-day no-show rate for every calendar day."""
    return operations.rolling_no_show_rate(load_star_schema(spark, data_dir))
