"""Parse the CRM and finance files that sites send with their CSV exports. Each file is one JSON array of records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from visitmart.entities import Entity
from visitmart.functions.text import parse_json, quoted
from visitmart.operators.json_text import json_array_elements

# Spark ignores trailing content after a JSON value, so append the file id as a sentinel to verify a complete parse.
_WRAPPED_CONTENT = """concat('{"records":', content, ',"closes_file":', file_id, '}')"""
_ENVELOPE = parse_json(
    _WRAPPED_CONTENT, "records array<struct<unread: string>>, closes_file bigint"
)


class Supplements:
    """Parses files from a DataFrame with ``file_id``, ``entity`` and each file's full ``content``.

    A file is accepted if it is a single well-formed array. Rejected files yield no records, even if partly valid.
    """

    def __init__(self, files_df: DataFrame):
        self._files = files_df

    def files(self, entity: Entity) -> DataFrame:
        """Return one row per ``file`` for an entity, with its ``accepted`` flag."""
        return self._judged(entity).selectExpr("string(file_id) AS file", "accepted")

    def records(self, entity: Entity) -> DataFrame:
        """Return each raw ``record`` in an entity's accepted files, preserving unknown fields and mistyped values."""
        records_df = (
            self._judged(entity)
            .filter("accepted")
            .selectExpr(f"explode({json_array_elements('content')}) AS record")
        )
        return records_df.filter("record IS NOT NULL")

    def _judged(self, entity: Entity) -> DataFrame:
        files_df = self._files.filter(f"entity = {quoted(entity.name)}")
        parsed_df = files_df.selectExpr(
            "file_id", r"ltrim('\uFEFF', content) AS content"
        ).selectExpr("*", f"inline(array({_ENVELOPE}))")
        return parsed_df.selectExpr(
            "file_id",
            "content",
            "records IS NOT NULL AND closes_file <=> file_id AS accepted",
        )
