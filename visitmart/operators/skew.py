"""A salted lookup join that handles skewed join keys.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle.
A lookup that was just aggregated or joined on the same key does not, so such joins are salted here.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from contextlib import suppress
from functools import cached_property
from threading import Lock
from typing import Any, NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitmart.operators.sizing import (
    can_be_skewed,
    estimate_size_bytes,
    choose_join_hint,
    get_shuffle_partitions,
)

MOST_BYTES_SAMPLED = 16 << 30

_MIN_HOT_KEY_FRACTION = 0.001
_SAMPLED_ROWS_PER_HOT_KEY = 100
_ASSUMED_ROW_BYTES = 100
# Each salt bucket of a hot key holds about an eighth of a shuffle partition.
_SALT_BUCKETS_PER_PARTITION = 8
_MAX_SALT_BUCKETS = 1024
_NUM_RANGE_BUCKETS = 64


class RangeSalt(NamedTuple):
    """An additional salt that buckets a hot key's rows by the integer expression ``slot``.

    A lookup row is replicated only to buckets ``first`` through ``last``, so it must not match rows
    in any other. If a key's lookup ranges are ``disjoint``, replication is cheap enough to salt even
    a broadcast join, which avoids comparing each row with every lookup row for its key.
    """

    slot: str = "0"
    first: str = "0"
    last: str = "0"
    disjoint: bool = False

    @classmethod
    def by(cls, column: str) -> RangeSalt:
        """Salt by the hash of any column that varies within a key."""
        return cls(f"hash({column})", "0", str(_NUM_RANGE_BUCKETS - 1))


class HotKeySampler:
    """Detects hot keys in a table scan. A single job samples all key columns on first use."""

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self.rows = df
        self._keys = list(keys)
        self._sampling = Lock()

    def hot(self, key: str) -> dict[Any, float]:
        """Return the values that would fill at least half a shuffle partition, with row fractions, largest first.

        The result may include null. Each value covers at least 0.1% of the sample, so there are at most 1,000.
        """
        with self._sampling:
            return self._shares[key]

    @cached_property
    def _shares(self) -> dict[str, dict[Any, float]]:
        threshold = max(0.5 / get_shuffle_partitions(self.rows), _MIN_HOT_KEY_FRACTION)
        sample_df = _sample_rows(
            self.rows,
            wanted_bytes=_SAMPLED_ROWS_PER_HOT_KEY / threshold * _ASSUMED_ROW_BYTES,
        )
        grouping_key = F.coalesce(
            *(F.when(F.grouping(key) == 0, key) for key in self._keys)
        )
        grouped = sample_df.groupingSets(
            [[], *([key] for key in self._keys)], *self._keys
        )
        counts_df = grouped.agg(F.count("*").alias("_rows"), grouping_key.alias("_key"))
        top_rows = counts_df.orderBy(F.desc("_rows")).take(
            int(len(self._keys) / threshold) + 1
        )
        sample_size = max((row["_rows"] for row in top_rows), default=0)
        hot_rows = [row for row in top_rows if row["_rows"] >= threshold * sample_size]
        return {
            key: {
                row[key]: row["_rows"] / sample_size
                for row in hot_rows
                if row["_key"] == key
            }
            for key in self._keys
        }


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    condition: str | None = None,
    scatter: RangeSalt = RangeSalt(),
    source: DataFrame | HotKeySampler | None = None,
    lookup_sources: Sequence[HotKeySampler] = (),
    sized_as: DataFrame | None = None,
) -> DataFrame:
    """Join a DataFrame to a lookup table on one join key and an optional extra condition.

    The result matches a plain inner, left, semi or anti join. If the input is large and the
    lookup is too large to broadcast, each hot key's rows are salted across many tasks and only
    that key's lookup rows are replicated to them.

    ``source`` is the table scan underlying ``df``, or a sampler of it shared by several joins. Pass it
    when ``df`` comes from a join or aggregation, so that size estimation and sampling don't repeat
    that work. If the lookup of an inner join may have duplicate keys, pass samplers of its scans as
    ``lookup_sources``: their hot keys are salted with the sides reversed. If the lookup is itself a join,
    whose size Spark can't estimate, pass a scan known to be at least as large as ``sized_as``.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"not a lookup join type: {how}")
    if lookup_sources and how != "inner":
        raise ValueError("only an inner join can split its lookup")
    if not isinstance(source, HotKeySampler):
        source = HotKeySampler(df if source is None else source, [key])
    hint = choose_join_hint(
        lookup_df if sized_as is None else sized_as, estimate_size_bytes(source.rows)
    )
    num_partitions = 0 if hint == "broadcast" else get_shuffle_partitions(df)

    salts, hot_keys = [], {}
    if (
        (num_partitions or scatter.disjoint)
        and can_be_skewed(source.rows)
        and (hot_keys := source.hot(key))
    ):
        num_buckets = _salt_bucket_count(key, hot_keys, num_partitions)
        df = _add_salt(df, "_task", num_buckets, source.rows)
        lookup_df = _replicate_for_salts(lookup_df, "_lookup_task", key, num_buckets)
        df, lookup_df = _add_range_buckets(df, lookup_df, key, hot_keys, scatter)
        salts += ["task", "slot"]
    large_sources = [
        sampler
        for sampler in lookup_sources
        if num_partitions and can_be_skewed(sampler.rows)
    ]
    lookup_hot_keys = {
        value: fraction
        for sampler in large_sources
        for value, fraction in sampler.hot(key).items()
    }
    # Keys that are hot on the left side are already salted, and replicating their rows would cost far more.
    if lookup_hot_keys := {
        value: fraction
        for value, fraction in lookup_hot_keys.items()
        if value is not None and value not in hot_keys
    }:
        num_buckets = _salt_bucket_count(key, lookup_hot_keys, num_partitions)
        df = _replicate_for_salts(df, "_part", key, num_buckets)
        lookup_df = _add_salt(
            lookup_df,
            "_lookup_part",
            num_buckets,
            *(sampler.rows for sampler in large_sources),
        )
        salts.append("part")

    predicates = [
        f"{key} = _lookup_key",
        *(f"_{salt} = _lookup_{salt}" for salt in salts),
        f"({condition or 'true'})",
    ]
    lookup_df = lookup_df.withColumnRenamed(key, "_lookup_key")
    joined_df = df.join(
        lookup_df.hint(hint) if hint else lookup_df,
        F.expr(" AND ".join(predicates)),
        how,
    )
    return joined_df.drop(
        "_lookup_key",
        *(prefix + salt for salt in salts for prefix in ("_", "_lookup_")),
    )


def _sample_rows(df: DataFrame, wanted_bytes: float) -> DataFrame:
    """Return a random sample, reading only a subset of a very large table's files to bound the cost."""
    size_bytes = max(estimate_size_bytes(df), 1)
    if (downsample_factor := size_bytes // MOST_BYTES_SAMPLED) > 1:
        # The _metadata column exists only on DataFrames read directly from files.
        with suppress(AnalysisException):
            df = df.filter(
                F.pmod(
                    F.hash(df.metadataColumn("_metadata")["file_path"]),
                    downsample_factor,
                )
                == 0
            )
            size_bytes //= downsample_factor
    return df.sample(min(1.0, wanted_bytes / size_bytes), seed=0)


def _salt_bucket_count(
    key: str, hot_keys: Mapping[Any, float], num_partitions: int
) -> Column:
    """Return the number of salt buckets for each row's key, proportional to the key's frequency."""
    bucket_counts = {
        value: min(
            max(math.ceil(fraction * num_partitions * _SALT_BUCKETS_PER_PARTITION), 1),
            _MAX_SALT_BUCKETS,
        )
        for value, fraction in hot_keys.items()
    }
    num_buckets = F.when(F.isnull(key), bucket_counts.pop(None, 1))
    if bucket_counts:
        count_map = F.map_from_arrays(
            F.lit(list(bucket_counts)), F.lit(list(bucket_counts.values()))
        )
        num_buckets = num_buckets.when(
            F.col(key).isin(list(bucket_counts)), F.element_at(count_map, F.col(key))
        )
    return num_buckets.otherwise(1)


def _add_salt(
    df: DataFrame, salt_col: str, parts: Column, *scans: DataFrame
) -> DataFrame:
    """Assign each row a salt that is stable across task retries and spreads even exact duplicates.

    The salt comes from the row's position in its Parquet file, which preserves predicate pushdown.
    Rows without file metadata fall back to the partition ID, which blocks pushdown.
    """
    try:
        metadata_cols = [scan.metadataColumn("_metadata") for scan in scans]
        position_hash = F.hash(
            *(
                metadata[field]
                for metadata in metadata_cols
                for field in ("file_name", "row_index")
            )
        )
        return df.withColumn(
            salt_col, _coalesce_to_zero(F.when(parts > 1, F.pmod(position_hash, parts)))
        )
    except AnalysisException:
        return df.withColumn(
            salt_col, _coalesce_to_zero(F.spark_partition_id() % parts)
        )


def _replicate_for_salts(
    df: DataFrame, salt_col: str, key: str, parts: Column
) -> DataFrame:
    """Replicate each row once per salt bucket of its key. Null keys never match, so they aren't replicated."""
    return df.withColumn(
        salt_col,
        F.explode(F.sequence(F.lit(0), F.when(F.isnull(key), 0).otherwise(parts - 1))),
    )


def _add_range_buckets(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_keys: Mapping[Any, float],
    scatter: RangeSalt,
) -> tuple[DataFrame, DataFrame]:
    last_bucket = f"greatest({scatter.first}, least({scatter.last}, {scatter.first} + {_NUM_RANGE_BUCKETS - 1}))"
    is_hot = F.col(key).isin([value for value in hot_keys if value is not None])
    bucket = _coalesce_to_zero(
        F.when(
            is_hot | F.isnull(key),
            F.expr(f"pmod({scatter.slot}, {_NUM_RANGE_BUCKETS})"),
        )
    )
    buckets = F.when(
        is_hot, F.expr(f"sequence({scatter.first}, {last_bucket})")
    ).otherwise(F.expr("array(0)"))
    replicated_df = lookup_df.withColumn("_lookup_slot", F.explode(buckets))
    lookup_bucket = _coalesce_to_zero(
        F.expr(f"pmod(_lookup_slot, {_NUM_RANGE_BUCKETS})")
    )
    return df.withColumn("_slot", bucket), replicated_df.withColumn(
        "_lookup_slot", lookup_bucket
    )


def _coalesce_to_zero(salt: Column) -> Column:
    """Make the salt non-nullable. Spark adds a filter for a nullable join key, evaluating it twice."""
    return F.coalesce(salt, F.lit(0))
