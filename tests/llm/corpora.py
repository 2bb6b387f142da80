"""Helpers for building small synthetic corpora and inspecting results."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparison import sample_dir
from visitmart.operators.frames import create_small_df

# Names the operators use for intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "doc row id key size start stop bytes spans rank found hits count weight target taken fingerprint mask leader"
    " sentences host rule vector block dims score n word place"
).split()


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_small_df(spark, rows, "doc_id bigint, text string")


def vectors(
    spark: SparkSession, rows: Iterable[tuple], element_type: str = "float"
) -> DataFrame:
    return create_small_df(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "with.dot"]}
    )


def random_text(seed: int, n_words: int) -> str:
    """Generate reproducible random text that is distinct for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéñ", k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in df.collect()}


def read_sample_rows(table: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{sample_dir(scale)}/{table}.parquet").to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return any(
        node in get_physical_plan(df) for node in ("Python", "Pandas", "InArrow")
    )
