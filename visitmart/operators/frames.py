"""Common DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visitmart.functions.text import quoted_list

Tables = Mapping[str, DataFrame]

_COPIES_PER_TASK = 100_000


def summarize(df: DataFrame, group_by: Sequence[str], *aggregates: str) -> DataFrame:
    """Group by columns or aliased expressions and compute aggregates, all given as SQL strings."""
    return df.groupBy(*map(F.expr, group_by)).agg(*map(F.expr, aggregates))


def sums(columns: Iterable[str]) -> list[str]:
    """Build a SQL sum expression for each column, aliased to the column's name."""
    return [f"sum({name}) AS {name}" for name in columns]


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``order_cols`` per key. Nulls sort lowest and the other columns break ties.

    Uses an aggregate rather than a window, so hot keys are reduced before the shuffle and the
    operator also works on streaming DataFrames.
    """
    other_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    max_per_key_df = summarize(
        df, key_cols, f"max(struct({', '.join([*order_cols, *other_cols])})) AS best"
    )
    return max_per_key_df.selectExpr(
        *(name if name in key_cols else f"best.{name}" for name in df.columns)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_subtotals(
    aggregated_df: DataFrame, levels: Mapping[str, Sequence[str]], *aggregates: str
) -> DataFrame:
    """Roll up pre-aggregated rows to each named ``level`` and to a grand total at the level 'total'.

    Each level lists its grouping columns; the others are null. Unlike ``cube``, this returns the
    total row even for empty input.
    """
    columns = list(
        dict.fromkeys(name for level_cols in levels.values() for name in level_cols)
    )
    exploded_df = aggregated_df.selectExpr(
        "*", f"explode(array({quoted_list([*levels, 'total'])})) AS level"
    )
    group_by = (
        f"IF(level IN ({quoted_list(level for level, level_cols in levels.items() if name in level_cols)}), {name}, NULL) AS {name}"
        for name in columns
    )
    total_placeholder_df = aggregated_df.sparkSession.sql("SELECT 'total' AS level")
    return summarize(
        union_all([exploded_df, total_placeholder_df]),
        ["level", *group_by],
        *aggregates,
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, distributing very large counts across tasks."""
    columns = [name for name in df.columns if name != count_col]
    chunks = df.where(f"{count_col} > 0").selectExpr(
        "*", f"explode(sequence(1L, {count_col}, {_COPIES_PER_TASK}L)) AS first_copy"
    )
    last_copy_sql = f"least(first_copy + {_COPIES_PER_TASK - 1}, {count_col})"
    copies = chunks.repartition(*columns, "first_copy").selectExpr(
        "*", f"explode(sequence(first_copy, {last_copy_sql}))"
    )
    return copies.selectExpr(*columns)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
