"""Adapters that expose the three source types to ingestion through a common interface."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from operator import call
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitmart.entities import Entity
from visitmart.functions.dates import day_literal
from visitmart.session import run_concurrently
from visitmart.sources.entity_files import EntityFiles
from visitmart.sources.page_log import PageLog, filter_by_entities
from visitmart.sources.paged_api import PagedApi


class SourceBatch(NamedTuple):
    """The dates with complete data, and a function returning an entity's ``ingest_date`` and raw ``record`` rows."""

    dates: Sequence[date]
    records: Callable[[Entity], DataFrame]


# A source takes the requested dates and returns a batch for those with complete data.
Source = Callable[[Sequence[date]], SourceBatch]


def from_page_log(responses_df: DataFrame) -> Source:
    """Create a source from recorded API responses, skipping dates with a missing entity or an incomplete extract."""

    def load_batch(dates: Sequence[date]) -> SourceBatch:
        page_log = PageLog(responses_df.filter(F.col("ingest_date").isin(list(dates))))
        complete_dates, records_df = run_concurrently(
            responses_df.sparkSession,
            call,
            [page_log.complete_dates, page_log.record_texts],
        )
        complete_df = records_df.filter(F.col("ingest_date").isin(complete_dates))
        return SourceBatch(
            complete_dates, lambda entity: filter_by_entities(complete_df, [entity])
        )

    return load_batch


def list_recorded_dates(responses_df: DataFrame) -> list[date]:
    """Return the sorted, distinct ingest dates in a response log."""
    return sorted(
        row.ingest_date
        for row in responses_df.select("ingest_date").distinct().collect()
    )


def from_api(api: PagedApi) -> Source:
    """Create a source that snapshots the current state of a live API."""
    return lambda dates: snapshot_current_state(dates, api.fetch_text)


def from_entity_files(files: EntityFiles) -> Source:
    """Create a source that snapshots a folder of JSON files. All eight entities must be present."""

    def load_batch(dates: Sequence[date]) -> SourceBatch:
        if missing_entities := files.missing():
            raise FileNotFoundError(
                f"{files.root} lacks {', '.join(entity.name for entity in missing_entities)}"
            )
        return snapshot_current_state(dates, files.read_text)

    return load_batch


def snapshot_current_state(
    dates: Sequence[date], read_records: Callable[[Entity], DataFrame]
) -> SourceBatch:
    """Return a batch that tags each entity's current raw records with a single ingest date."""
    if len(dates) != 1:
        raise ValueError(
            "this source knows only its present state, so it delivers one date at a time"
        )
    return SourceBatch(
        dates,
        lambda entity: read_records(entity).selectExpr(
            f"{day_literal(dates[0])} AS ingest_date", "record"
        ),
    )
