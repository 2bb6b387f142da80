"""Helpers that limit the disk and memory usage of the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from visitmart.operators.sizing import get_shuffle_partitions, get_conf_bytes
from visitmart.storage.scratch import materialize

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_MAX_BATCH_BYTES = 1 << 20


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory and clean up its upstream shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup at the end of each job."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


@contextmanager
def held_by_key(
    materialized_df: DataFrame, key_cols: Sequence[str]
) -> Iterator[DataFrame]:
    """Persist a materialized table on executor disks, so that repeated joins on the key neither shuffle nor sort it.

    If an executor is lost, its partitions are recomputed from the table.
    """
    partitioned_df = materialized_df.repartition(
        get_shuffle_partitions(materialized_df), *key_cols
    ).sortWithinPartitions(*key_cols)
    try:
        partitioned_df.persist(StorageLevel.DISK_ONLY).count()
        yield partitioned_df
    finally:
        partitioned_df.unpersist()


def limit_arrow_batch_size(df: DataFrame) -> None:
    """Cap the session's Arrow batch size in bytes, since processing text in Python takes many times its size.

    The setting is not restored, because the DataFrame is evaluated lazily. It does not affect results.
    """
    if get_conf_bytes(df, _ARROW_BATCH_BYTES_KEY) > _MAX_BATCH_BYTES:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_KEY, str(_MAX_BATCH_BYTES))
