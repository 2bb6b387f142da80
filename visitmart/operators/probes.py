"""Count nulls, duplicates and orphans across tables with one scan per table, one large shuffle and no joins.

A key column and the foreign keys that reference it form a family, which is grouped by value. This gives
each value's frequency in each column, from which every count is derived. Values are pre-aggregated within
each task before the shuffle, so hot keys cause no skew.

Most keys occur once, so pre-aggregating a whole partition would hold nearly all of it in memory. Large inputs
are instead pre-aggregated in bounded chunks, then grouped with a partition count scaled to the input size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from visitmart.functions.text import quoted
from visitmart.operators.frames import Tables, summarize, union_all
from visitmart.operators.sizing import (
    estimate_aggregation_partitions,
    get_shuffle_partitions,
    estimate_input_splits,
)

_BATCHES_PER_PREAGGREGATION = 25


class ColumnRef(NamedTuple):
    """A column of a table, or an expression over its columns."""

    table: str
    column: str


@dataclass(frozen=True)
class Probe:
    """A count metric: the sum of ``per_value`` over a column's distinct values, including null.

    In ``per_value``, ``{n}`` is the value's row count and ``in_key`` is its row count in the key column.
    """

    values: ColumnRef
    per_value: str
    key: ColumnRef | None = None


def rows(column_ref: ColumnRef) -> Probe:
    """Build a probe that counts all rows in the table."""
    return Probe(column_ref, "{n}")


def null_probe(column_ref: ColumnRef) -> Probe:
    """Build a probe that counts rows with a null value."""
    return Probe(column_ref, "IF(value IS NULL, {n}, 0)")


def condition_probe(table: str, condition: str) -> Probe:
    """Build a probe that counts rows matching a condition."""
    return null_probe(ColumnRef(table, f"IF({condition}, NULL, '')"))


def surplus_rows_probe(column_ref: ColumnRef) -> Probe:
    """Build a probe for the row count minus the number of distinct non-null values."""
    return Probe(column_ref, "IF(value IS NULL, {n}, greatest({n} - 1, 0))")


def duplicate_values_probe(
    column_ref: ColumnRef, null_is_a_value: bool = False
) -> Probe:
    """Build a probe that counts distinct values occurring in more than one row."""
    return Probe(
        column_ref,
        "int({n} > 1)" if null_is_a_value else "int({n} > 1 AND value IS NOT NULL)",
    )


def orphans(column_ref: ColumnRef, key: ColumnRef, null_is_an_orphan: bool) -> Probe:
    """Build a probe that counts rows whose value is missing from the referenced key column."""
    return Probe(
        column_ref,
        f"IF(IF(value IS NULL, {null_is_an_orphan}, in_key = 0), {{n}}, 0)",
        key,
    )


def count_probes(tables: Tables, probes: Sequence[Probe]) -> DataFrame:
    """Evaluate the probes and return a single row with a ``counts`` array in probe order."""
    value_counts, probe_exprs = _build_value_counts(tables, probes)
    return value_counts.selectExpr(
        f"array({', '.join(f'coalesce(sum({expr}), 0)' for expr in probe_exprs)}) AS counts"
    )


def itemize_probes(tables: Tables, probes: Mapping[str, Probe]) -> DataFrame:
    """Break the counts down by value, returning the probe ``name``, ``value`` and its contribution as ``row_count``."""
    value_counts, probe_exprs = _build_value_counts(tables, list(probes.values()))
    stack_args = ", ".join(
        f"{quoted(name)}, bigint({expr})" for name, expr in zip(probes, probe_exprs)
    )
    matched_df = value_counts.filter(" OR ".join(f"{expr} > 0" for expr in probe_exprs))
    return matched_df.selectExpr(
        f"stack({len(probes)}, {stack_args}) AS (name, row_count)", "value"
    ).filter("row_count > 0")


def _build_value_counts(
    tables: Tables, probes: Sequence[Probe]
) -> tuple[DataFrame, list[str]]:
    """Return row counts per family, value and column, and a SQL expression over them for each probe."""
    column_index = _index_key_families(probes)
    entries_by_table = defaultdict(list)
    for column_ref, (family, member) in column_index.items():
        entries_by_table[column_ref.table].append(
            f"{family}, {member}, CAST({column_ref.column} AS string)"
        )
    unpivoted_df = union_all(
        tables[table].selectExpr(
            f"stack({len(entries)}, {', '.join(entries)}) AS (family, member, value)"
        )
        for table, entries in entries_by_table.items()
    )
    count_cols = [
        "in_key",
        *(
            f"in_link_{n + 1}"
            for n in range(max(member for _, member in column_index.values()))
        ),
    ]
    value_counts = _aggregate_per_value(
        unpivoted_df,
        [
            f"sum(IF(member = {n}, row_count, 0)) AS {c}"
            for n, c in enumerate(count_cols)
        ],
    )
    probe_exprs = []
    for probe in probes:
        family, member = column_index[probe.values]
        probe_exprs.append(
            f"IF(family = {family}, {probe.per_value.format(n=count_cols[member])}, 0)"
        )
    return value_counts, probe_exprs


def _aggregate_per_value(df: DataFrame, aggregates: Sequence[str]) -> DataFrame:
    """Compute aggregates over ``member`` and ``row_count`` for each family and value."""
    if estimate_input_splits(df) <= min(
        df.sparkSession.sparkContext.defaultParallelism, get_shuffle_partitions(df)
    ):
        return summarize(
            df.selectExpr("*", "1L AS row_count"), ["family", "value"], *aggregates
        )
    # Shuffle hashed keys as 16-byte binary, since shuffle compression can't shrink their 32 hex digits.
    is_digest = "octet_length(value) = 32 AND value RLIKE '^[0-9a-f]{32}'"
    encoded_df = _preaggregate_batches(df).selectExpr(
        "* EXCEPT (value)",
        f"IF({is_digest}, NULL, value) AS text",
        f"IF({is_digest}, unhex(value), NULL) AS digest",
    )
    group_by = ["family", "text", "digest"]
    value_counts = summarize(
        encoded_df.repartition(estimate_aggregation_partitions(df), *group_by),
        group_by,
        *aggregates,
    )
    return value_counts.selectExpr(
        "* EXCEPT (text, digest)", "coalesce(text, lower(hex(digest))) AS value"
    )


def _preaggregate_batches(df: DataFrame) -> DataFrame:
    """Collapse identical rows within each chunk of Arrow batches into one row with a ``row_count``."""
    columns = df.columns

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in map(
            pa.Table.from_batches, batched(batches, _BATCHES_PER_PREAGGREGATION)
        ):
            counts = chunk.group_by(columns, use_threads=False).aggregate(
                [([], "count_all")]
            )
            yield from counts.select([*columns, "count_all"]).rename_columns(
                [*columns, "row_count"]
            ).to_batches()

    return df.mapInArrow(
        count_rows, ", ".join([*map(" ".join, df.dtypes), "row_count bigint"])
    )


def _index_key_families(probes: Iterable[Probe]) -> dict[ColumnRef, tuple[int, int]]:
    """Map each column to its (family, member) index. A family is a key, as member 0, and its foreign keys."""
    key_by_column: dict[ColumnRef, ColumnRef] = {}
    for probe in sorted(probes, key=lambda probe: probe.key is None):
        if probe.key is None:
            key_by_column.setdefault(probe.values, probe.values)
        elif {
            key_by_column.setdefault(probe.key, probe.key),
            key_by_column.setdefault(probe.values, probe.key),
        } != {probe.key}:
            raise ValueError(
                f"{probe.values} can be checked against only one key, which can't itself be a link"
            )
    families = defaultdict(list)
    for column_ref, key in key_by_column.items():
        families[key].append(column_ref)
    return {
        column_ref: (family, member)
        for family, members in enumerate(families.values())
        for member, column_ref in enumerate(members)
    }
