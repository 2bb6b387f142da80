"""Entry points for building warehouse models from a directory of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitmart import entities
from visitmart.functions.money import convert_columns_to_currency
from visitmart.sources.folder import InputFolder, read_table
from visitmart.storage.scratch import create_scratch_dir
from visitmart.warehouse.staging import stage
from visitmart.warehouse.star import Star


def load_star_schema(spark: SparkSession, data_dir: str) -> Star:
    """Create a star schema over a directory of landed tables without materializing any models."""
    return Star(InputFolder(spark, data_dir))


def _read_staged_entity(
    spark: SparkSession, data_dir: str, entity: entities.Entity, strict: bool
) -> DataFrame:
    return convert_columns_to_currency(
        stage(entity, read_table(spark, data_dir, entity.name), strict)
    )


def stg_patients(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return staged patients. Failed casts produce null, or raise an error if ``strict``."""
    return _read_staged_entity(spark, data_dir, entities.PATIENTS, strict)


def stg_providers(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return staged providers. Failed casts produce null, or raise an error if ``strict``."""
    return _read_staged_entity(spark, data_dir, entities.PROVIDERS, strict)


def stg_clinics(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return staged clinics. Failed casts produce null, or raise an error if ``strict``."""
    return _read_staged_entity(spark, data_dir, entities.CLINICS, strict)


def stg_encounters(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return staged encounters. Failed casts produce null, or raise an error if ``strict``."""
    return _read_staged_entity(spark, data_dir, entities.ENCOUNTERS, strict)


def stg_patient_profile_history(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return staged patient profile versions. Failed casts produce null, or raise an error if ``strict``."""
    return _read_staged_entity(spark, data_dir, entities.PROFILE_HISTORY, strict)


def stg_referrals(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return staged referrals. Failed casts produce null, or raise an error if ``strict``."""
    return _read_staged_entity(spark, data_dir, entities.REFERRALS, strict)


def stg_payers(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return staged payers. Failed casts produce null, or raise an error if ``strict``."""
    return _read_staged_entity(spark, data_dir, entities.PAYERS, strict)


def stg_claims(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return staged claims. Failed casts produce null, or raise an error if ``strict``."""
    return _read_staged_entity(spark, data_dir, entities.CLAIMS, strict)


def int_claims_by_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims aggregated to one row per encounter ID."""
    return load_star_schema(spark, data_dir).table("int_claims_by_encounter")


def dim_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 patient dimension, with one row per profile version."""
    return load_star_schema(spark, data_dir).table("dim_patient")


def dim_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider dimension."""
    return load_star_schema(spark, data_dir).table("dim_provider")


def dim_clinic_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clinic dimension."""
    return load_star_schema(spark, data_dir).table("dim_clinic_location")


def dim_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payer dimension."""
    return load_star_schema(spark, data_dir).table("dim_payer")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension, spanning the first encounter to the last."""
    return load_star_schema(spark, data_dir).table("dim_date")


def fct_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encounter fact table with point-in-time patient keys, care minutes and claim amounts."""
    return load_star_schema(spark, data_dir).table("fct_encounters")


def fct_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the referral fact table with point-in-time patient keys and funnel flags."""
    return load_star_schema(spark, data_dir).table("fct_referrals")


def mart_clinic_utilization_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits, care hours and no-show rate by month and clinic."""
    return load_star_schema(spark, data_dir).table("mart_clinic_utilization_monthly")


def mart_payer_financials_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billed, allowed, reimbursed and outstanding amounts and denial rate by month and payer."""
    return load_star_schema(spark, data_dir).table("mart_payer_financials_monthly")


def mart_referral_funnel_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return referrals, intakes and conversions by month, clinic and channel."""
    return load_star_schema(spark, data_dir).table("mart_referral_funnel_monthly")
