"""Preconfigured refresh runs over a directory of input tables, each in a new scratch directory."""

from __future__ import annotations

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from visitmart.entities import ENTITIES
from visitmart.functions.dates import day_literal
from visitmart.functions.money import MONEY_TYPE
from visitmart.operators.frames import create_small_df, summarize, union_all
from visitmart.plans.backfill import BACKFILL_SCHEMA, backfill
from visitmart.plans.csv_refresh import ExportRefresh
from visitmart.plans.refresh import (
    STAGE_SCHEMA,
    Refresh,
    list_published_dates,
    get_published_warehouse,
)
from visitmart.sources.csv_exports import ExportTable
from visitmart.sources.delivery import from_page_log, list_recorded_dates
from visitmart.sources.folder import DEFAULT_SNAPSHOT_DATE, InputFolder, read_table
from visitmart.sources.supplements import Supplements
from visitmart.storage.location import Location
from visitmart.storage.scratch import create_scratch_dir
from visitmart.warehouse.star import TABLES, Star


class SimulatedFailure(Exception):
    """Raised to interrupt a run deliberately and exercise restart recovery."""


def daily_refresh(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Refresh one date from the API log, by default the latest, and return the stage results."""
    responses_df = read_table(spark, data_dir, "api_pages")
    day = day or max(list_recorded_dates(responses_df), default=DEFAULT_SNAPSHOT_DATE)
    refresh = Refresh(
        spark, create_scratch_dir(spark, "refresh"), day, from_page_log(responses_df)
    )
    return create_small_df(spark, refresh.advance(), STAGE_SCHEMA)


def refresh_backfill(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date.min,
    end_date: date = date.max,
) -> DataFrame:
    """Refresh every recorded date in a range and return the outcome and serving date for each."""
    responses_df = read_table(spark, data_dir, "api_pages")
    dates = [
        day
        for day in list_recorded_dates(responses_df)
        if start_date <= day <= end_date
    ]
    results = backfill(
        spark, create_scratch_dir(spark, "backfill"), dates, from_page_log(responses_df)
    )
    return create_small_df(spark, results, BACKFILL_SCHEMA)


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure and recovery, then return the published payer mart with its ingest date.

    The first recorded date is refreshed. The refresh of the last is interrupted as soon as the
    encounter fact table is written, and a new run resumes from the checkpoints.
    """
    responses_df = read_table(spark, data_dir, "api_pages")
    root = create_scratch_dir(spark, "restart")
    source = from_page_log(responses_df)

    def fail_after_encounter_fact(step: str) -> None:
        if step == "fct_encounters":
            raise SimulatedFailure

    if dates := list_recorded_dates(responses_df):
        Refresh(spark, root, dates[0], source).advance()
        with suppress(SimulatedFailure):
            Refresh(
                spark, root, dates[-1], source, on_step=fail_after_encounter_fact
            ).advance()
        Refresh(spark, root, dates[-1], source).advance()

    day, star = get_published_warehouse(spark, root) or (date.min, _empty_star(spark))
    return star.table("mart_payer_financials_monthly").selectExpr(
        f"{day_literal(day)} AS ingest_date", "*"
    )


def _empty_star(spark: SparkSession) -> Star:
    return Star(
        {
            entity.name: create_small_df(spark, [], entity.landed_schema)
            for entity in ENTITIES
        }
    )


def csv_export_refresh(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_SNAPSHOT_DATE
) -> DataFrame:
    """Refresh with the imported CSV exports as the clinical source and return the stage results."""
    exports = ExportTable(read_table(spark, data_dir, "csv_exports"))
    return create_small_df(
        spark,
        ExportRefresh(
            spark, create_scratch_dir(spark, "exports"), day, exports
        ).advance(),
        STAGE_SCHEMA,
    )


def supplemented_export_refresh(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_SNAPSHOT_DATE
) -> DataFrame:
    """Refresh from the CSV exports and supplemental CRM and finance files, and return the stage results."""
    exports = ExportTable(read_table(spark, data_dir, "csv_exports"))
    supplements = Supplements(read_table(spark, data_dir, "export_supplements"))
    refresh = ExportRefresh(
        spark, create_scratch_dir(spark, "exports"), day, exports, supplements
    )
    return create_small_df(spark, refresh.advance(), STAGE_SCHEMA)
