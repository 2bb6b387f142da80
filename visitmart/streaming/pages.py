"""Streaming ingestion of paginated API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitmart.operators.frames import summarize, union_all
from visitmart.operators.sizing import repartition_small_input
from visitmart.session import run_concurrently
from visitmart.sources.page_log import (
    PULL_KEY,
    explode_records,
    filter_by_entities,
    with_envelope,
)
from visitmart.storage.tables import StoredTable
from visitmart.streaming.runner import StreamJob

_PAGE_KEY = (*PULL_KEY, "request_offset")
_SNAPSHOT_KEY = ("ingest_date", "source", "entity")


class PageLanding(StreamJob):
    """Writes raw page records partitioned by source, entity and date, and routes unusable responses to ``rejects``.

    Records from an attempt older than the stored one are skipped. A newer attempt supersedes it:
    ``records`` returns only the latest usable attempt for each page.
    """

    def __init__(self, spark: SparkSession, root: str, responses: DataFrame):
        super().__init__(spark, root)
        self._responses = responses

    def changes(self) -> DataFrame:
        return filter_by_entities(self._responses)

    def apply(self, batch_df: DataFrame) -> list[StoredTable]:
        batch_df = repartition_small_input(batch_df, "ingest_date", "entity")
        staged_table = self.store.write(
            "responses",
            with_envelope(batch_df).select(*_PAGE_KEY, "response_id", "usable"),
        )
        responses_table = self.store.on_top(staged_table)
        new_responses_df = self.store.scan(staged_table)
        attempts_df = self.store.scan(responses_table)
        if len(responses_table.layers) > 1:
            attempts_df = attempts_df.join(
                new_responses_df.select(*_PAGE_KEY), list(_PAGE_KEY), "semi"
            )

        def write_records() -> StoredTable:
            pages_df = batch_df.select(*_PAGE_KEY, "response_id", "body").join(
                _pages(attempts_df), "response_id", "semi"
            )
            return self.store.write(
                "raw",
                explode_records(pages_df),
                partition_by=("source", "entity", "ingest_date"),
            )

        def write_rejects() -> StoredTable:
            return self.store.write(
                "rejects",
                batch_df.join(
                    new_responses_df.filter("NOT usable"), "response_id", "semi"
                ),
            )

        output_tables = run_concurrently(
            self.spark,
            lambda write: self.store.on_top(write()),
            [write_records, write_rejects],
        )
        return [responses_table, *output_tables]

    def records(self) -> DataFrame:
        """Return the stored records as JSON strings, with their page key and ``index`` within the page."""
        tables = self.store.current().tables
        usable_df = self.store.scan(tables["responses"]).filter("usable")
        superseded_df = usable_df.join(_pages(usable_df), "response_id", "anti").select(
            "response_id"
        )
        return self.store.scan(tables["raw"]).join(superseded_df, "response_id", "anti")

    def read(self) -> DataFrame:
        """Return the counts of stored pages, records and rejected responses per date, source and entity."""
        page_stats_df = summarize(
            self.store.read("responses"),
            _PAGE_KEY,
            "bool_or(usable) AS has_page",
            "count_if(NOT usable) AS rejected",
        )
        return summarize(
            union_all(
                [
                    page_stats_df,
                    self.records().selectExpr(*_SNAPSHOT_KEY, "true AS is_record"),
                ]
            ),
            _SNAPSHOT_KEY,
            "count_if(has_page) AS pages",
            "count(is_record) AS records",
            "sum(rejected) AS rejected_responses",
        )


def _pages(responses_df: DataFrame) -> DataFrame:
    """Return the id of the latest usable response for each page."""
    return summarize(
        responses_df.filter("usable"), _PAGE_KEY, "max(response_id) AS response_id"
    ).select("response_id")
