"""The five dimension tables. Source data errors are passed through for the data quality checks to detect."""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from visitmart.functions.dates import calendar_attributes, to_date_sql
from visitmart.functions.keys import surrogate_key, version_key
from visitmart.operators.frames import Tables
from visitmart.operators.skew import lookup_join

if TYPE_CHECKING:
    from visitmart.warehouse.star import Star

PROFILE_ATTRIBUTES = ("city", "state", "preferred_language", "payer_id")
PATIENT_KEY = f"{version_key('patient_id', 'effective_from')} AS patient_key"


def dim_patient(models: Star) -> DataFrame:
    """Build the SCD Type 2 patient dimension, with one row per profile version of a known patient."""
    history = models.sample("stg_patient_profile_history")
    patients = models.sample("stg_patients")
    versions = lookup_join(
        history.rows,
        patients.rows,
        "patient_id",
        source=history,
        lookup_sources=[patients],
    )
    return versions.selectExpr(
        PATIENT_KEY,
        "patient_id",
        "birth_date",
        "sex",
        *PROFILE_ATTRIBUTES,
        "effective_from",
        "effective_to",
        "is_current",
    )


def dim_provider(models: Tables) -> DataFrame:
    """Build the provider dimension, with one row per provider, including inactive ones."""
    return models["stg_providers"].selectExpr(
        f"{surrogate_key('provider_id')} AS provider_key", "*"
    )


def dim_clinic_location(models: Tables) -> DataFrame:
    """Build the clinic dimension, with one row per clinic."""
    return models["stg_clinics"].selectExpr(
        f"{surrogate_key('clinic_id')} AS clinic_key", "*"
    )


def dim_payer(models: Tables) -> DataFrame:
    """Build the payer dimension, with one row per payer."""
    return models["stg_payers"].selectExpr(
        f"{surrogate_key('payer_id')} AS payer_key", "*"
    )


def dim_date(models: Tables) -> DataFrame:
    """Build the date dimension, with one row per day from the first encounter to the last."""
    encounter_days = models["stg_encounters"].selectExpr(
        f"unix_date({to_date_sql('start_ts')}) AS day"
    )
    date_spine = encounter_days.selectExpr(
        "explode(sequence(min(day), max(day))) AS day"
    )
    attribute_exprs = (
        f"{expr} AS {name}" for name, expr in calendar_attributes("date_key").items()
    )
    return date_spine.selectExpr("date_from_unix_date(day) AS date_key").selectExpr(
        "date_key", *attribute_exprs
    )
