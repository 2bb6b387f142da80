"""Rerun a date's refresh from corrected source data and report the differences."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from visitmart.entities import ENTITIES
from visitmart.functions.keys import ROW_HASH
from visitmart.operators.frames import create_small_df, summarize, sums, union_all
from visitmart.plans.refresh import Refresh, StageResult, get_published_warehouse
from visitmart.sources.delivery import Source
from visitmart.sources.lake import RawLake
from visitmart.warehouse.star import TABLES

_METRIC_COLUMNS = ("rows_before", "rows_after", "new_rows")


def rerun_with_corrections(
    spark: SparkSession, root: str, day: date, source: Source
) -> tuple[list[StageResult], DataFrame]:
    """Overwrite a date's snapshot, refresh it, and return the stage results and a change summary.

    The summary has ``rows_before`` and ``rows_after`` for each raw entity and published table. Tables also
    have ``new_rows``: the number of rows added, comparing all columns and counting duplicates.
    """
    lake = RawLake(spark, f"{root}/lake")
    counts_before = _count_stored_records(lake, day)
    warehouse_before = get_published_warehouse(spark, root, day)
    stage_results = Refresh(spark, root, day, source, overwrite=True).advance()
    counts_after = _count_stored_records(lake, day)
    warehouse_after = get_published_warehouse(spark, root, day)

    # Compare rows by hash so that only 32 bytes of each are shuffled.
    digest_dfs = [
        create_small_df(
            spark,
            [],
            "table_name string, digest binary, rows_before bigint, rows_after bigint",
        )
    ]
    for warehouse, metric_col in (
        (warehouse_before, "rows_before"),
        (warehouse_after, "rows_after"),
    ):
        for name in TABLES if warehouse else ():
            df = warehouse.star.table(name)
            digest_dfs.append(
                df.selectExpr(
                    f"'{name}' AS table_name",
                    f"{ROW_HASH} AS digest",
                    f"1L AS {metric_col}",
                )
            )
    count_exprs = "count(rows_before) AS rows_before", "count(rows_after) AS rows_after"
    diff_df = summarize(
        union_all(digest_dfs), ["table_name", "digest"], *count_exprs
    ).selectExpr(
        "'warehouse' AS layer",
        "* EXCEPT (digest)",
        "greatest(rows_after - rows_before, 0) AS new_rows",
    )

    entity_names = [entity.name for entity in ENTITIES]
    base_rows = [
        ("raw", name, counts_before.get(name, 0), counts_after.get(name, 0), None)
        for name in entity_names
    ]
    base_rows += [("warehouse", name, 0, 0, 0) for name in TABLES]
    df = union_all(
        [
            create_small_df(spark, base_rows, diff_df.schema.toNullable().toDDL()),
            diff_df,
        ]
    )
    return stage_results, summarize(df, ["layer", "table_name"], *sums(_METRIC_COLUMNS))


def _count_stored_records(lake: RawLake, day: date) -> dict[str, int]:
    if not lake.has_snapshot(day):
        return {}
    return dict(
        union_all(lake.read_text(entity, [day]) for entity in ENTITIES)
        .groupBy("entity")
        .count()
        .collect()
    )
