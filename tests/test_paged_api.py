"""Tests for paginated API fetching, using plain functions as fake endpoints."""

from __future__ import annotations

import io
import json
from datetime import date
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest

from tests.rows import to_sorted_tuples, make_valid_records, collect_tuples
from visitmart.sources import paged_api
from visitmart.sources.delivery import from_api
from visitmart.sources.lake import RawLake
from visitmart.sources.paged_api import PagedApi, http_transport

BASE_URL = "https://api.invalid/"


def make_fake_endpoint(records, max_page_size=2000, tamper=lambda offset, page: page):
    def get(url: str) -> str:
        query = {name: int(value) for name, value in parse_qsl(urlsplit(url).query)}
        rows = records[urlsplit(url).path.rpartition("/")[2]]
        start = query["offset"]
        end = query["offset"] + min(query["limit"], max_page_size)
        page = {
            "records": rows[start:end],
            "total": len(rows),
            "next_offset": end if end < len(rows) else None,
        }
        return json.dumps(tamper(start, page))

    return get


@pytest.mark.parametrize(
    ("rows", "page_size", "largest_page"),
    [(0, 5, 5), (8, 4, 4), (8, 3, 3), (8, 500, 500), (8, 500, 3)],
)
def test_fetch_returns_each_record_exactly_once(spark, rows, page_size, largest_page):
    visits = make_valid_records()["encounters"]
    visits = [*visits, visits[0], visits[0] | {"start_ts": "", "status": " É "}][:rows]
    api = PagedApi(
        spark,
        BASE_URL,
        page_size,
        make_fake_endpoint({"encounters": visits}, largest_page),
    )
    assert collect_tuples(api.fetch("clinical", "encounters")) == to_sorted_tuples(
        visits
    )


@pytest.mark.parametrize("rows", [0, 2, 57, 60])
def test_fetch_handles_missing_total(spark, rows):
    def paginate_without_total(offset: int, page: dict) -> dict:
        return {
            "records": page["records"],
            "next_offset": offset + 3 if len(page["records"]) == 3 else None,
        }

    payers = [{"payer_id": f"Y{i}"} for i in range(rows)]
    api = PagedApi(
        spark,
        BASE_URL,
        3,
        make_fake_endpoint({"payers": payers}, tamper=paginate_without_total),
    )
    assert collect_tuples(
        api.fetch("finance", "payers"), "payer_id"
    ) == to_sorted_tuples(payers)


@pytest.mark.parametrize("total", [None, 0, 100, 340])
def test_fetch_reads_variable_size_pages_until_next_offset_is_null(spark, total):
    def vary_page_size(offset: int, page: dict) -> dict:
        records = page["records"][: 10 - offset % 7]
        next_offset = offset + len(records)
        return {
            "records": records,
            "total": total,
            "next_offset": next_offset if next_offset < 170 else None,
        }

    payers = [{"payer_id": f"Y{i}"} for i in range(170)]
    fetched_df = PagedApi(
        spark,
        BASE_URL,
        10,
        make_fake_endpoint({"payers": payers}, tamper=vary_page_size),
    ).fetch("finance", "payers")
    assert collect_tuples(fetched_df, "payer_id") == to_sorted_tuples(payers)
    assert fetched_df.selectExpr("spark_partition_id()").distinct().count() > 1


@pytest.mark.parametrize(
    "change",
    [
        {"records": []},
        {"total": 7},
        {"next_offset": None},
        {"next_offset": 2},
        {"records": None},
    ],
)
def test_fetch_fails_on_inconsistent_page(spark, change):
    transport = make_fake_endpoint(
        make_valid_records(),
        tamper=lambda offset, page: page | change if offset == 2 else page,
    )
    with pytest.raises(Exception, match="has changed at offset 2"):
        PagedApi(spark, BASE_URL, 2, transport).fetch("clinical", "encounters").count()


def test_rejects_invalid_page_size_and_unknown_entity(spark):
    for page_size in (0, 2001):
        with pytest.raises(ValueError, match="page size"):
            PagedApi(spark, BASE_URL, page_size)
    with pytest.raises(ValueError, match="unknown entity"):
        PagedApi(spark, BASE_URL).fetch("crm", "claims")


def test_ingests_api_records_into_lake(spark, tmp_path):
    lake = RawLake(spark, str(tmp_path))
    ingest_date = date(2026, 8, 10)
    records = make_valid_records()
    lake.ingest(
        from_api(
            PagedApi(spark, BASE_URL, 2, make_fake_endpoint(records), max_connections=2)
        ),
        [ingest_date],
    )
    assert collect_tuples(
        lake.read("finance", "claims", ingest_date).drop("ingest_date")
    ) == to_sorted_tuples(records["claims"])


@pytest.mark.parametrize(
    ("statuses", "succeeds"),
    [([503, 429, 200], True), ([503, 503, 503], False), ([404], False)],
)
def test_retries_only_transient_errors(monkeypatch, statuses, succeeds):
    remaining_statuses = iter(statuses)

    def fake_urlopen(url, timeout):
        if (status := next(remaining_statuses)) != 200:
            raise HTTPError(url, status, "refused", {}, None)
        return io.BytesIO(b"{}")

    monkeypatch.setattr(paged_api, "urlopen", fake_urlopen)
    get = http_transport(first_wait_seconds=0)
    if succeeds:
        assert get(BASE_URL) == "{}"
    else:
        with pytest.raises(HTTPError):
            get(BASE_URL)
    assert not list(remaining_statuses)
