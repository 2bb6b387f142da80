"""Helpers for indexing rows and passing input columns through the corpus operators.

Each input row is a separate document, even if it duplicates another. Documents are ordered by id,
nulls last, and ties are broken deterministically by content.
Operators preserve all input columns; a result column overwrites an input column of the same name.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from visitmart.llm.runtime import store
from visitmart.operators.frames import summarize


def assign_doc_index(docs: DataFrame, id_col: str, **extra_cols: Column) -> DataFrame:
    """Return ``doc``, a unique bigint in document order, with the input ``row`` as a struct and ``extra_cols``.

    Unique, non-null integer ids are used directly. Any other input is sorted, indexed and materialized once.
    """
    df = docs.select(
        F.col(id_col).alias("doc"),
        F.struct("*").alias("row"),
        *(col.alias(name) for name, col in extra_cols.items()),
    )
    invalid_ids = df.groupBy("doc").count().filter("count > 1 OR doc IS NULL")
    if isinstance(df.schema["doc"].dataType, IntegralType) and invalid_ids.isEmpty():
        return df.withColumn("doc", F.col("doc").cast("bigint"))
    # The last sort key only spreads heavily duplicated rows across tasks. Sorting first keeps it stable on retry.
    hashed_df = df.selectExpr(
        "*", "xxhash64(to_json(row)) AS content"
    ).sortWithinPartitions("doc", "content")
    keyed_df = hashed_df.withColumn("arrival", F.monotonically_increasing_id())
    sorted_df = keyed_df.orderBy(F.asc_nulls_last("doc"), "content", "arrival")
    return store(
        sorted_df.withColumn("doc", F.monotonically_increasing_id()).drop(
            "content", "arrival"
        )
    )


def expand_struct(df: DataFrame, struct_col: Column, kept: str = "*") -> DataFrame:
    """Select the ``kept`` columns followed by the struct's fields, which overwrite columns of the same name."""
    temp_col = f"_{uuid4().hex}"
    with_struct = df.select(kept, struct_col.alias(temp_col))
    return with_struct.withColumns(
        {
            name: F.col(temp_col)[name]
            for name in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def restore_input_columns(
    df: DataFrame, result_exprs: Mapping[str | None, str]
) -> DataFrame:
    """Unpack ``row`` and add result columns from a mapping of name to SQL expression, skipping unnamed entries."""
    fields = (F.expr(expr).alias(name) for name, expr in result_exprs.items() if name)
    return expand_struct(df, F.struct(*fields), kept="row.*")


def with_text(df: DataFrame, text_col: str) -> DataFrame:
    """Re-extract ``text`` from ``row`` after a join, so that it is shuffled only once."""
    return df.withColumn("text", F.col("row")[text_col].cast("string"))


def find_duplicate_rows(
    materialized_df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return all rows except the first for each key, as ordered by ``order_cols``.

    First occurrences are found by aggregation, which reduces hot keys before the shuffle. They are materialized,
    so both sides of the join read directly from a shuffle and adaptive execution can split skewed keys.
    """
    sort_key = f"struct({', '.join(order_cols)})"
    key_stats = summarize(
        materialized_df,
        key_cols,
        f"min({sort_key}) AS first_place",
        "count(*) AS occurrences",
    )
    first_occurrences = store(key_stats.filter("occurrences > 1").drop("occurrences"))
    return (
        materialized_df.join(first_occurrences, list(key_cols))
        .filter(f"{sort_key} > first_place")
        .drop("first_place")
    )
