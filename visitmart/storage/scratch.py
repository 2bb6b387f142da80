"""Scratch directories on storage shared by all executors."""

from __future__ import annotations

import tempfile
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from visitmart.storage.location import Location


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    return (
        Location(spark, _get_checkpoint_root(spark))
        .new_temporary_folder(f"visitmart-{purpose}")
        .uri
    )


def materialize(df: DataFrame) -> DataFrame:
    """Truncate lineage by writing to Parquet, which survives executor loss and gives Spark accurate size statistics."""
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, 'step')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metric(df: DataFrame, agg_expr: str) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame and compute one global aggregate in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.expr(f"{agg_expr} AS figure"))
    )
    return materialized_df, observation.get["figure"]


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )
