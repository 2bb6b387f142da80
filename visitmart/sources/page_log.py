"""Extract records from a log of paginated API responses, deduplicating retries and skipping invalid responses.

A *pull* is all responses for one entity from one shard on one date. Its *page* at an offset is the
latest usable response. The pull is *complete* if following ``next_offset`` from offset 0 reaches a
page without one. The completeness check shuffles only page metadata, never the response bodies.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from visitmart.entities import ENTITIES, Entity
from visitmart.functions.text import (
    STRICT_JSON_OPTIONS,
    parse_json,
    case_by_value,
    quoted,
)
from visitmart.operators.chains import follow_chains
from visitmart.operators.frames import summarize, union_all
from visitmart.operators.json_text import json_array_elements
from visitmart.operators.sizing import repartition_small_input
from visitmart.operators.skew import lookup_join
from visitmart.storage.scratch import materialize, materialize_with_metric
from visitmart.warehouse.staging import cast_to_landed_type

logger = logging.getLogger(__name__)

PULL_KEY = ("ingest_date", "shard_id", "source", "entity")

_WRAPPED_PAGE_SCHEMA = (
    "parts array<struct<records: array<string>, total: string, next_offset: string, closes_body: string>>,"
    " malformed string"
)


def filter_by_entities(
    responses: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Filter the responses to the given entities."""
    predicates = (
        f"(source = {quoted(entity.source)} AND entity = {quoted(entity.name)})"
        for entity in entities
    )
    return responses.filter(" OR ".join(predicates))


def with_envelope(responses: DataFrame) -> DataFrame:
    """Add a ``usable`` flag, ``record_count``, and the body's ``total`` and ``next_offset`` as strings.

    A response is usable if its status is 200 and its whole body is one well-formed JSON object
    with a records array.
    """
    # Spark ignores trailing content after a JSON value. To detect it, wrap the body in an array with a
    # sentinel as the second element, which the parser only reaches if there is no trailing content.
    wrapped_body_expr = (
        """concat('{"parts":[', body, ',{"closes_body":', response_id, '}]}')"""
    )
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "malformed"}
    parsed = responses.selectExpr(
        "*",
        f"inline(array({parse_json(wrapped_body_expr, _WRAPPED_PAGE_SCHEMA, options)}))",
    )
    is_well_formed = "malformed IS NULL AND size(parts) = 2 AND get(parts, 1).closes_body = CAST(response_id AS string)"
    return parsed.selectExpr(
        *responses.columns,
        f"(http_status = 200 AND {is_well_formed} AND get(parts, 0).records IS NOT NULL) IS TRUE AS usable",
        "CAST(size(get(parts, 0).records) AS bigint) AS record_count",
        "get(parts, 0).total AS total",
        "get(parts, 0).next_offset AS next_offset",
    )


def explode_records(pages: DataFrame) -> DataFrame:
    """Explode each usable page's body into ``record`` JSON strings with their ``index`` in the page."""
    records_expr = json_array_elements("body", "records")
    exploded = pages.selectExpr(
        "* EXCEPT (body)", f"posexplode({records_expr}) AS (index, record)"
    )
    return exploded.selectExpr(
        "* EXCEPT (record)", "coalesce(record, 'null') AS record"
    )


def parse_records(records: DataFrame, entity: Entity) -> DataFrame:
    """Parse the ``record`` JSON into the entity's landed columns. Values that fail to cast become null."""
    parsed = records.selectExpr(
        "* EXCEPT (record)", f"{parse_json('record', entity.text_schema)} AS fields"
    )
    return parsed.selectExpr(
        *(
            f"{cast_to_landed_type(f'fields.{field}', field_type)} AS {field}"
            for field, field_type in entity.fields.items()
        ),
        "* EXCEPT (fields)",
    )


class PageLog:
    """An API response log with the ``api_pages`` schema. Each body is validated once, on construction."""

    def __init__(self, responses: DataFrame):
        self._responses = filter_by_entities(responses)
        self._offsets, self._chains = self._index()

    def audit(self) -> DataFrame:
        """Return each pull's response, page and record counts, completeness and resume offset."""
        pulls = summarize(
            union_all(
                [
                    self._offsets.selectExpr(
                        *PULL_KEY, "responses", "unusable_responses"
                    ),
                    self._chains,
                ]
            ),
            PULL_KEY,
            "sum(responses) AS responses",
            "sum(unusable_responses) AS unusable_responses",
            "count(start) AS pages",
            "coalesce(sum(weight), 0) AS records",
            "max(total) FILTER (WHERE start = 0) AS reported_total",
            "bool_or(reaches_end) IS TRUE AS complete",
            "coalesce(max_by(next_offset, start), 0) AS stopped_at",
        )
        return pulls.selectExpr(
            "* EXCEPT (stopped_at)", "IF(complete, NULL, stopped_at) AS resume_offset"
        )

    def report_broken_pulls(self, path: str) -> int:
        """Write the audit rows of incomplete pulls as JSON Lines and return their count, warning if nonzero."""
        observation = Observation()
        self.audit().filter("NOT complete").observe(
            observation, F.expr("count(*) AS pulls")
        ).write.json(path)
        if count := observation.get["pulls"]:
            logger.warning(
                "%d API pulls are broken and give no records; see %s", count, path
            )
        return count

    def complete_dates(self) -> list[date]:
        """Return the sorted dates on which every entity was pulled and all pulls are complete."""
        completeness_expr = f"bool_and(complete) AND size(collect_set(entity)) = {len(ENTITIES)} AS sound"
        dates = summarize(self.audit(), ["ingest_date"], completeness_expr)
        return sorted(row.ingest_date for row in dates.filter("sound").collect())

    def records(
        self, dates: Sequence[date] | None = None, entities: Sequence[Entity] = ENTITIES
    ) -> DataFrame:
        """Return the records of complete pulls, with their ``position`` in the pull, ID and raw JSON."""
        responses, position_overrides = (
            _filter_by_dates_and_entities(df, dates, entities)
            for df in (self._responses, self._exceptions)
        )
        pages = _select_record_pages(
            repartition_small_input(responses, *PULL_KEY), position_overrides
        )
        record_id_expr = case_by_value(
            "entity",
            {
                entity.name: f"get_json_object(record, '$.{entity.id}')"
                for entity in entities
            },
        )
        return explode_records(pages).selectExpr(
            *PULL_KEY,
            "first_position + index AS position",
            f"{record_id_expr} AS record_id",
            "record",
        )

    def record_texts(self) -> DataFrame:
        """Return the pull key and raw JSON of the records in complete pulls, without repartitioning.

        Filters on the pull key are pushed down to the scan.
        """
        return explode_records(
            _select_record_pages(self._responses, self._exceptions)
        ).select(*PULL_KEY, "record")

    @cached_property
    def _exceptions(self) -> DataFrame:
        """Position overrides for responses whose ``first_position`` is not their offset; -1 excludes a response.

        There are far fewer overrides than pages, so they can still be broadcast when a full page index
        would be too large. This avoids shuffling the response bodies.
        """
        pages = self._chains.filter("reaches_end").select(
            "response_id", "weight_before"
        )
        mismatched = self._responses.join(pages, "response_id", "left").filter(
            "NOT weight_before <=> request_offset"
        )
        return materialize(
            mismatched.selectExpr(
                *PULL_KEY,
                "response_id",
                "coalesce(weight_before, -1) AS first_position",
            )
        )

    def _index(self) -> tuple[DataFrame, DataFrame]:
        """Build two DataFrames: one row per requested offset, and one row per page reachable from offset 0."""
        offsets = summarize(
            with_envelope(
                repartition_small_input(self._responses, *PULL_KEY, "request_offset")
            ),
            [*PULL_KEY, "request_offset"],
            "count(*) AS responses",
            "count_if(NOT usable) AS unusable_responses",
            "max(struct(response_id, record_count, total, next_offset)) FILTER (WHERE usable) AS page",
        )
        offsets, max_offset = materialize_with_metric(offsets, "max(request_offset)")
        next_offset_expr = "try_cast(page.next_offset AS bigint)"
        links = offsets.filter("page IS NOT NULL AND request_offset >= 0").selectExpr(
            *PULL_KEY,
            "request_offset AS start",
            f"CASE WHEN {next_offset_expr} > request_offset THEN {next_offset_expr}"
            " WHEN page.next_offset IS NOT NULL THEN -1 END AS next",
            "page.record_count AS weight",
            "page.response_id",
            "try_cast(page.total AS bigint) AS total",
            f"{next_offset_expr} AS next_offset",
        )
        return offsets, materialize(follow_chains(links, PULL_KEY, max_offset or 0))


def _filter_by_dates_and_entities(
    df: DataFrame, dates: Sequence[date] | None, entities: Sequence[Entity]
) -> DataFrame:
    return filter_by_entities(
        df if dates is None else df.filter(F.col("ingest_date").isin(list(dates))),
        entities,
    )


def _select_record_pages(
    responses: DataFrame, position_overrides: DataFrame
) -> DataFrame:
    """Select the pages of complete pulls, with ``first_position`` locating each page's first record in its pull."""
    joined = lookup_join(
        responses,
        position_overrides.select("response_id", "first_position"),
        "response_id",
        "left",
    )
    with_positions = joined.selectExpr(
        *PULL_KEY, "body", "coalesce(first_position, request_offset) AS first_position"
    )
    return with_positions.filter("first_position >= 0")
