"""Fetch all records of an entity from an endpoint with limit/offset pagination.

Only a null ``next_offset`` marks the last page; the reported total may be wrong or missing. A short search
finds the end offset, and the offsets before it are partitioned across tasks, each of which follows
``next_offset`` through its own range. Requests are read-only, so failed tasks are safe to retry.
"""

from __future__ import annotations

import json
import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial
from typing import Any, NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from visitmart.entities import Entity, find_entity
from visitmart.functions.text import parse_json
from visitmart.operators.json_text import json_array_elements

# Pickle this module by value so executors don't need to import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a page URL and returns the response body, or raises. It is serialized and sent to the executors.
Transport = Callable[[str], str]

DEFAULT_PAGE_SIZE = 500
MAX_PAGE_SIZE = 2000
_PAGES_PER_TASK = 500


def http_transport(
    timeout_seconds: float = 30, tries: int = 3, first_wait_seconds: float = 1
) -> Transport:
    """Create a GET transport that retries network errors, throttling and server errors with exponential backoff."""

    def get_with_retries(url: str) -> str:
        for tries_left in reversed(range(tries)):
            try:
                with urlopen(url, timeout=timeout_seconds) as response:
                    return response.read().decode()
            except OSError as error:
                is_non_retryable = (
                    isinstance(error, HTTPError)
                    and error.code < 500
                    and error.code != 429
                )
                if is_non_retryable or not tries_left:
                    raise
                time.sleep(first_wait_seconds * 2 ** (tries - tries_left - 1))
        raise ValueError("tries must be at least 1")

    return get_with_retries


@dataclass(frozen=True)
class PagedApi:
    """Client for an API serving ``/v1/SOURCE/ENTITY?limit=N&offset=M``. The data must not change during a read.

    Pages may be any size, and pages past the end must be empty. ``max_connections`` caps the number of
    tasks, and therefore concurrent requests, per entity.
    """

    spark: SparkSession
    base_url: str
    page_size: int = DEFAULT_PAGE_SIZE
    transport: Transport = field(default_factory=http_transport)
    max_connections: int | None = None

    def __post_init__(self) -> None:
        if not 1 <= self.page_size <= MAX_PAGE_SIZE:
            raise ValueError(
                f"page size must be from 1 to {MAX_PAGE_SIZE}, not {self.page_size}"
            )

    def fetch(self, source: str, name: str) -> DataFrame:
        """Fetch all records of an entity, parsed with its landed schema."""
        entity = find_entity(source, name)
        page_expr = parse_json(
            "body",
            f"records array<struct<{entity.landed_schema}>>",
            {"mode": "FAILFAST"},
        )
        return (
            self._pages(entity)
            .selectExpr(f"explode(slice({page_expr}.records, 1, wanted)) AS record")
            .select("record.*")
        )

    def fetch_text(self, entity: Entity) -> DataFrame:
        """Fetch all records of an entity as raw JSON in ``record``, including unknown fields."""
        records_expr = json_array_elements("body", "records", {"mode": "FAILFAST"})
        return self._pages(entity).selectExpr(
            f"explode(slice({records_expr}, 1, wanted)) AS record"
        )

    def _pages(self, entity: Entity) -> DataFrame:
        """Fetch pages in parallel, returning each page's ``body`` and ``wanted`` record count.

        ``wanted`` counts the records within the task's offset range; the next task fetches the rest.
        """
        url_prefix = f"{self.base_url.rstrip('/')}/v1/{entity.source}/{entity.name}?limit={self.page_size}&offset="
        fetch_page = partial(_fetch_page, self.transport, url_prefix)
        first_page = fetch_page(0)
        end_offset = _find_end_offset(fetch_page, first_page)
        stride = max(first_page.size, 1)
        reported_total = first_page.total

        page_count = max(-(-end_offset // stride), 1)
        task_count = max(
            self.spark.sparkContext.defaultParallelism, page_count // _PAGES_PER_TASK
        )
        task_count = min(task_count, page_count, self.max_connections or task_count)
        records_per_task = -(-page_count // task_count) * stride

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for offset in (
                start for batch in batches for start in batch["id"].to_pylist()
            ):
                range_end = min(offset + records_per_task, end_offset)
                while offset < range_end:
                    page = fetch_page(offset)
                    if (
                        page.total != reported_total
                        or offset + page.size > end_offset
                        or (page.is_last and offset + page.size < end_offset)
                    ):
                        raise PaginationError(url_prefix, offset)
                    yield pa.record_batch(
                        {
                            "body": [page.body],
                            "wanted": [min(page.size, range_end - offset)],
                        }
                    )
                    offset += page.size

        return self.spark.range(0, end_offset, records_per_task, task_count).mapInArrow(
            fetch_partition, "body string, wanted bigint"
        )


class PaginationError(ValueError):
    """Raised when a page has no records array, has an invalid ``next_offset``, or contradicts another page."""

    def __init__(self, url: str, offset: int):
        super().__init__(
            f"{urlsplit(url).path} is incomplete or has changed at offset {offset}"
        )


class _Page(NamedTuple):
    body: str
    size: int
    total: Any
    is_last: bool


def _fetch_page(transport: Transport, url_prefix: str, offset: int) -> _Page:
    body = transport(f"{url_prefix}{offset}")
    page = json.loads(body)
    records = page.get("records")
    next_offset = page.get("next_offset")
    if not isinstance(records, list) or not (
        next_offset is None or offset < next_offset == offset + len(records)
    ):
        raise PaginationError(url_prefix, offset)
    return _Page(body, len(records), page.get("total"), next_offset is None)


def _find_end_offset(fetch_page: Callable[[int], _Page], page: _Page) -> int:
    """Find the end offset by exponential search. The reported total only sets the initial step size."""
    lower_bound = page.size
    step = (
        max(page.total - lower_bound - 1, 0)
        if isinstance(page.total, int)
        else lower_bound
    )
    while not page.is_last:
        probe_page = fetch_page(lower_bound + step)
        if probe_page.size or not step:
            page = probe_page
            lower_bound = lower_bound + step + probe_page.size
            step = 2 * step + probe_page.size
        else:
            step //= 2
    return lower_bound
