"""Predefined history queries over a directory of input tables. Any tables they write go to a scratch directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from visitmart.entities import CLAIMS, ENCOUNTERS, REFERRALS
from visitmart.functions.money import convert_columns_to_currency
from visitmart.history import claims, profiles
from visitmart.history.snapshots import diff_snapshots
from visitmart.operators.temporal import find_gaps_and_overlaps
from visitmart.sources.folder import read_table
from visitmart.sources.page_log import PageLog
from visitmart.storage.scratch import create_scratch_dir
from visitmart.warehouse.queries import load_star_schema


def history_gaps_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a patient has no valid profile version, or more than one."""
    return find_gaps_and_overlaps(
        load_star_schema(spark, data_dir)["stg_patient_profile_history"], "patient_id"
    )


def profile_at_encounter(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the profile version valid on each encounter date. If ``strict``, fail unless exactly one matches."""
    star = load_star_schema(spark, data_dir)
    return profiles.profile_at_encounter(
        star["stg_encounters"], star["stg_patient_profile_history"], strict
    )


def scd2_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 history from the profile change feed."""
    return profiles.build_scd2_versions(read_table(spark, data_dir, "profile_changes"))


def scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the profile history, merge new and backdated changes into it and return the result."""
    history_table = profiles.ProfileHistoryTable(
        spark, create_scratch_dir(spark, "profiles")
    )
    history_table.replace(
        load_star_schema(spark, data_dir)["stg_patient_profile_history"]
    )
    history_table.merge(read_table(spark, data_dir, "profile_changes"))
    return history_table.read()


def rekey_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find encounters whose patient key must change once the profile changes are merged."""
    star = load_star_schema(spark, data_dir)
    changes = read_table(spark, data_dir, "profile_changes")
    return profiles.find_rekeyed_encounters(
        star["stg_encounters"], star["stg_patient_profile_history"], changes
    )


def claims_as_of(
    spark: SparkSession, data_dir: str, day: date = date(2026, 3, 31)
) -> DataFrame:
    """Return all claims as of the given date."""
    return convert_columns_to_currency(
        claims.claims_as_of(load_star_schema(spark, data_dir)["stg_claims"], day)
    )


def month_end_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payer's claim receivables as of every month end."""
    return claims.month_end_receivables(load_star_schema(spark, data_dir)["stg_claims"])


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find encounters, referrals and claims inserted, updated or deleted between complete snapshots."""
    page_log = PageLog(read_table(spark, data_dir, "api_pages"))
    dates = page_log.complete_dates()
    entities = (ENCOUNTERS, REFERRALS, CLAIMS)
    return diff_snapshots(page_log.records(dates, entities), dates, entities)


def claims_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the claims table, upsert the claims from every complete ingest date and return the result."""
    page_log = PageLog(read_table(spark, data_dir, "api_pages"))
    claims_table = claims.ClaimsTable(spark, create_scratch_dir(spark, "claims"))
    claims_table.replace(load_star_schema(spark, data_dir)["stg_claims"])
    claims_table.upsert(page_log.records(page_log.complete_dates(), [CLAIMS]))
    return claims_table.read()
