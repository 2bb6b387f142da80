"""Streaming entry points that process all available input and return the stored results."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from visitmart.sources.folder import DEFAULT_SNAPSHOT_DATE
from visitmart.storage.scratch import create_scratch_dir
from visitmart.streaming.claims import ClaimsByEncounter, UnbilledEncounters
from visitmart.streaming.encounters import ClinicUtilization, EncounterFact
from visitmart.streaming.pages import PageLanding
from visitmart.streaming.profiles import CurrentProfile
from visitmart.streaming.runner import read_stream
from visitmart.warehouse.queries import load_star_schema


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    # The file source requires a directory or a glob. A glob matches both single-file and directory tables.
    return read_stream(spark, f"{data_dir}/{{{table}.parquet}}", table)


def stream_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of API responses, deduplicate by page, and return the stored and rejected counts."""
    return PageLanding(
        spark,
        create_scratch_dir(spark, "pages"),
        _read_table_stream(spark, data_dir, "api_pages"),
    ).catch_up()


def stream_fct_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the encounter fact table incrementally from separate encounter and claim streams."""
    encounters_df, claims_df = (
        _read_table_stream(spark, data_dir, table) for table in ("encounters", "claims")
    )
    return EncounterFact(
        spark,
        create_scratch_dir(spark, "fact"),
        encounters_df,
        claims_df,
        load_star_schema(spark, data_dir),
    ).catch_up()


def stream_clinic_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly utilization mart incrementally from a stream of encounters."""
    encounters_df = _read_table_stream(spark, data_dir, "encounters")
    return ClinicUtilization(
        spark,
        create_scratch_dir(spark, "utilization"),
        encounters_df,
        load_star_schema(spark, data_dir),
    ).catch_up()


def stream_claims_by_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a stream of claims by encounter, deduplicating redelivered rows."""
    return ClaimsByEncounter(
        spark,
        create_scratch_dir(spark, "roll-up"),
        _read_table_stream(spark, data_dir, "claims"),
    ).catch_up()


def stream_current_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's current profile from a stream of out-of-order CRM messages."""
    return CurrentProfile(
        spark,
        create_scratch_dir(spark, "profile"),
        _read_table_stream(spark, data_dir, "profile_changes"),
    ).catch_up()


def stream_unbilled_encounters(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_SNAPSHOT_DATE
) -> DataFrame:
    """Return completed visits whose seven-day billing window had closed without a claim by the end of ``as_of``."""
    encounters_df, claims_df = (
        _read_table_stream(spark, data_dir, table) for table in ("encounters", "claims")
    )
    job = UnbilledEncounters(
        spark, create_scratch_dir(spark, "unbilled"), encounters_df, claims_df
    )
    job.catch_up()
    return job.overdue(datetime.combine(as_of + timedelta(days=1), time.min))
