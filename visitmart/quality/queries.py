"""Predefined data quality queries over a directory of landed tables. Reports are saved to a scratch directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from visitmart.operators.frames import create_small_df
from visitmart.quality import gates
from visitmart.quality.model_tests import find_failing_values, run_model_tests
from visitmart.session import run_concurrently
from visitmart.sources.folder import DEFAULT_SNAPSHOT_DATE, InputFolder
from visitmart.storage.scratch import create_scratch_dir
from visitmart.storage.tables import TableStore
from visitmart.warehouse.queries import load_star_schema


def model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 38 warehouse model tests and register the failing values as the temp view ``model_test_failures``."""
    star = load_star_schema(spark, data_dir)
    find_failing_values(star).createOrReplaceTempView("model_test_failures")
    return run_model_tests(star)


def model_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys and ids that fail the model tests, so they can be corrected in the source system."""
    return find_failing_values(load_star_schema(spark, data_dir))
