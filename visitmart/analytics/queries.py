"""Predefined analytics queries over a directory of landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitmart.analytics import care_teams, estimates, journeys
from visitmart.sources.folder import read_table
from visitmart.warehouse.queries import load_star_schema


def referral_to_first_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each referral's wait time to its first completed visit and its visit count in the first 90 days."""
    star = load_star_schema(spark, data_dir)
    return journeys.referral_to_first_visit(
        star["stg_referrals"], star["stg_encounters"]
    )


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's episodes of care with visit counts, provider counts and total reimbursement."""
    star = load_star_schema(spark, data_dir)
    return journeys.care_episodes(
        star["stg_encounters"], star["int_claims_by_encounter"]
    )


def care_team_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group providers who are connected through shared patients."""
    return care_teams.care_team_groups(
        load_star_schema(spark, data_dir)["stg_encounters"]
    )


def approx_patients_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per clinic and month, with rollups that count each patient once."""
    return estimates.estimate_patients_served(
        load_star_schema(spark, data_dir)["stg_encounters"]
    )


def approx_payment_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payer's median and tail percentiles of days from claim submission to payment."""
    return estimates.compute_payment_lag_percentiles(
        load_star_schema(spark, data_dir)["stg_claims"]
    )


def approx_heavy_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder IDs and other heavy hitters that occur in at least 1% of the raw encounters."""
    encounters_df = read_table(spark, data_dir, "encounters")
    return estimates.find_heavy_hitters(
        encounters_df, ["patient_id", "provider_id", "clinic_id", "payer_id"]
    )
