"""Size heuristics for choosing a query plan. They respect session limits, scan no data and never affect results."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_SKEW_THRESHOLD_KEY = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
_FILE_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
_BYPASS_MERGE_THRESHOLD_KEY = "spark.shuffle.sort.bypassMergeThreshold"

_TINY_INPUT_BYTES = 256 << 10
# Estimates are based on Parquet file sizes; decoded rows are about this many times larger.
_EXPANSION_FACTOR = 8
# An input this many times the broadcast threshold is assumed to still exceed it after column pruning.
_MAX_PRUNING_FACTOR = 10
# Spark reports at least this size for an input with no size statistics.
_UNKNOWN_BYTES = 1 << 62
# Aggregating this many input splits takes about as much memory as buffering one scan task's shuffle output.
_MAX_SPLITS_PER_TASK = 8


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is reliable for file scans but far too high after a join."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_conf_bytes(rows: DataFrame, key: str, default: str | None = None) -> int:
    """Read a size setting such as '10MB' from the DataFrame's session config and return it in bytes."""
    conf = rows.sparkSession.conf
    raw_value = conf.get(key) if default is None else conf.get(key, default)
    if not (
        size_match := re.fullmatch(r"(-?\d+)([kmgtp]?)b?", raw_value.strip().lower())
    ):
        raise ValueError(f"{key} is not a size: {raw_value}")
    return int(size_match[1]) * 1024 ** ["", *"kmgtp"].index(size_match[2])


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_input_splits(rows: DataFrame) -> int:
    """Estimate the input size in minimum-size file splits. Uses the plan's leaves, so joins don't inflate it."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    return sum(size for size in sizes if size < _UNKNOWN_BYTES) // max(
        get_conf_bytes(rows, _FILE_OPEN_COST_KEY), _TINY_INPUT_BYTES
    )


def estimate_aggregation_partitions(rows: DataFrame) -> int:
    """Estimate a partition count that gives each aggregation task a bounded number of input splits.

    Up to the bypass-merge threshold, shuffle output is written straight to disk. Above it, every map task
    buffers its entire output, so the threshold is exceeded only once the aggregation would need as much memory.
    """
    num_splits = estimate_input_splits(rows)
    bypass_threshold = int(
        rows.sparkSession.conf.get(_BYPASS_MERGE_THRESHOLD_KEY, "200")
    )
    return (
        num_splits
        if num_splits > bypass_threshold * _MAX_SPLITS_PER_TASK
        else min(num_splits, bypass_threshold)
    )


def fits_broadcast(rows: DataFrame, unpacked: bool = False) -> bool:
    """Return whether the on-disk size, or the decoded size if ``unpacked``, is within the broadcast threshold."""
    return estimate_size_bytes(rows) * (
        _EXPANSION_FACTOR if unpacked else 1
    ) <= get_conf_bytes(rows, _BROADCAST_THRESHOLD_KEY)


def can_be_skewed(rows: DataFrame) -> bool:
    """Return whether the input could exceed the skewed-partition threshold, or a third of it the broadcast threshold."""
    size = estimate_size_bytes(rows)
    return size * _EXPANSION_FACTOR > get_conf_bytes(
        rows, _SKEW_THRESHOLD_KEY
    ) or size // 3 > get_conf_bytes(rows, _BROADCAST_THRESHOLD_KEY)


def choose_join_hint(lookup_df: DataFrame, other_bytes: int) -> str | None:
    """Choose a join hint for a lookup table, given the size of the other side.

    By default, Spark broadcasts whichever side has small compressed files, even a fact table, and
    otherwise uses a sort-merge join. This broadcasts the lookup only if it is within the broadcast threshold
    and by far the smaller side, and uses a shuffle hash join if each partition is within the threshold.
    """
    size = estimate_size_bytes(lookup_df)
    threshold = get_conf_bytes(lookup_df, _BROADCAST_THRESHOLD_KEY)
    if size <= min(threshold, max(other_bytes // 4, _TINY_INPUT_BYTES)):
        return "broadcast"
    if size <= threshold * get_shuffle_partitions(lookup_df):
        return "shuffle_hash"
    return "merge" if other_bytes <= threshold * _MAX_PRUNING_FACTOR else None


def repartition_small_input(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition an input too small for Spark to split, so that expensive parsing uses all cores.

    Larger inputs already have enough partitions and tiny ones don't need more, so neither is shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    should_repartition = (
        _TINY_INPUT_BYTES
        < estimate_size_bytes(rows)
        < parallelism * get_conf_bytes(rows, _FILE_OPEN_COST_KEY) // 2
    )
    return rows.repartition(parallelism, *columns) if should_repartition else rows
