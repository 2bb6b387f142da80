from __future__ import annotations

import json
from datetime import date

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_matches_sql, sample_dir
from tests.rows import make_valid_records
from visitmart.expected import expected_sql
from visitmart.sources.delivery import from_page_log
from visitmart.sources.queries import ingest_snapshot, retention_purge

DAYS = [date(2026, 9, day) for day in range(1, 9)]


def make_records_with_extra_row(table: str, **overrides) -> dict:
    """Return the valid records plus a copy of the table's last row with the overrides applied."""
    records = make_valid_records()
    records[table].append(records[table][-1] | overrides)
    return records


def test_sample_page_log_is_fully_ingested(spark):
    input_dir = sample_dir("sf0.001")
    expected_counts_sql = f"""
        SELECT ingest_date, source, entity, sum(records)::BIGINT AS row_count, true AS synthetic_only,
               concat_ws('/', 'raw', source, entity, 'ingest_date=' || ingest_date) AS object_key
        FROM ({expected_sql("api_pull_audit")}) SEMI JOIN ({expected_sql("complete_dates")}) USING (ingest_date)
        GROUP BY ALL
    """
    assert_matches_sql(
        ingest_snapshot(spark, input_dir).drop("byte_count", "sha256"),
        expected_counts_sql,
        input_dir,
    )
