"""Predefined prediction queries over a directory of landed tables.

Each query trains on the rows before a cutoff date and predicts from that date onward. Models are
saved to a scratch directory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from visitmart.functions.dates import day_literal, to_date_sql
from visitmart.prediction.forecast import forecast_visits
from visitmart.prediction.payer_mix import project_payer_mix
from visitmart.prediction.risk import ConversionModel, DenialModel, NoShowModel
from visitmart.storage.scratch import create_scratch_dir
from visitmart.warehouse.queries import load_star_schema


def _train_test_split(
    df: DataFrame, time_col: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    return df.filter(f"{to_date_sql(time_col)} < {day_literal(cutoff)}"), df.filter(
        f"{to_date_sql(time_col)} >= {day_literal(cutoff)}"
    )


def no_show_risk(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 5, 1)
) -> DataFrame:
    """Predict the no-show probability of each booking."""
    star = load_star_schema(spark, data_dir)
    train_df, test_df = _train_test_split(star["stg_encounters"], "start_ts", cutoff)
    model = NoShowModel.fit(
        train_df, star["stg_payers"], create_scratch_dir(spark, "no-show-model")
    )
    return model.score(test_df, star["stg_payers"])


def claim_denial_risk(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 3, 1)
) -> DataFrame:
    """Predict the denial probability of each claim."""
    star = load_star_schema(spark, data_dir)
    train_df, test_df = _train_test_split(star["stg_claims"], "submitted_at", cutoff)
    model = DenialModel.fit(
        train_df, star["stg_encounters"], create_scratch_dir(spark, "denial-model")
    )
    return model.score(test_df, star["stg_encounters"])


def referral_conversion_score(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 1, 1)
) -> DataFrame:
    """Predict the conversion probability of each referral."""
    train_df, test_df = _train_test_split(
        load_star_schema(spark, data_dir)["stg_referrals"], "referral_date", cutoff
    )
    return ConversionModel.fit(
        train_df, create_scratch_dir(spark, "conversion-model")
    ).score(test_df)


def clinic_visit_forecast(
    spark: SparkSession, data_dir: str, first_monday: date = date(2026, 6, 15)
) -> DataFrame:
    """Return eight weeks of forecast and actual completed visits for each clinic."""
    star = load_star_schema(spark, data_dir)
    return forecast_visits(star["stg_encounters"], star["stg_clinics"], first_monday)


def payer_mix_projection(
    spark: SparkSession, data_dir: str, start: date = date(2026, 8, 1)
) -> DataFrame:
    """Project the expected patient count per payer for 24 months."""
    return project_payer_mix(
        load_star_schema(spark, data_dir)["stg_patient_profile_history"], start
    )
