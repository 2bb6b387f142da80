"""Backfill the quality-gated refresh over multiple dates."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession

from visitmart.plans.refresh import Refresh, ensure_snapshots, list_published_dates
from visitmart.session import run_concurrently
from visitmart.sources.delivery import Source
from visitmart.sources.lake import RawLake

BACKFILL_SCHEMA = "ingest_date date, outcome string, records bigint, failures bigint, serving_date date"

_NOT_INGESTED = ("ingest_snapshot", None, None)


class DateResult(NamedTuple):
    """``outcome`` is 'published' or the failed stage; ``serving_date`` is the latest published date up to this one."""

    ingest_date: date
    outcome: str
    records: int | None
    failures: int | None
    serving_date: date | None


def backfill(
    spark: SparkSession,
    root: str,
    dates: Iterable[date],
    source: Source,
    overwrite: bool = False,
    after_each: Callable[[date], None] = lambda day: None,
) -> list[DateResult]:
    """Refresh each date from its own snapshot. A failed date publishes nothing and doesn't block the others.

    The source is read once for all dates, and dates are built concurrently. Changes are published
    in date order. ``after_each`` is called after every date, passed or failed, and sees the warehouse
    as that date's run left it. With ``overwrite``, existing snapshots are re-ingested.
    """
    dates = sorted(set(dates))
    ingested_dates = ensure_snapshots(
        RawLake(spark, f"{root}/lake"), source, dates, overwrite
    )
    runs = {day: Refresh(spark, root, day) for day in sorted(ingested_dates)}
    run_concurrently(spark, Refresh.prepare_landing, runs.values())
    for run in runs.values():
        run.advance(through="load_snapshot")
    run_concurrently(
        spark, lambda run: run.advance(through="mart_checks"), runs.values()
    )
    for day in dates:
        if day in runs:
            runs[day].advance()
        after_each(day)

    published_dates = list_published_dates(spark, root)
    outcomes = {day: _summarize_run(run) for day, run in runs.items()}
    serving_dates = {
        day: max((d for d in published_dates if d <= day), default=None)
        for day in dates
    }
    return [
        DateResult(day, *outcomes.get(day, _NOT_INGESTED), serving_dates[day])
        for day in dates
    ]


def _summarize_run(run: Refresh) -> tuple[str, int | None, int | None]:
    failed = next((result for result in run.results if result.status == "fail"), None)
    if failed and failed.stage == "load_snapshot":
        # A load fails only on a record that is not a JSON object, so report it as an ingestion failure.
        return _NOT_INGESTED
    outcome, failure_count = (
        (failed.stage, failed.observed) if failed else ("published", 0)
    )
    return outcome, run.results[0].observed, failure_count
