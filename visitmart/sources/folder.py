"""Read input tables stored as ``NAME.parquet`` in one folder, using explicit schemas."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from visitmart.entities import ENTITIES

# Snapshot date that the predefined queries assume for the landing tables, unless overridden.
DEFAULT_SNAPSHOT_DATE = date(2026, 8, 10)

SCHEMAS = {
    **{entity.name: entity.landed_schema for entity in ENTITIES},
    "ingestion_manifest": (
        "source string, entity string, ingest_date date, object_key string, row_count bigint, byte_count bigint,"
        " sha256 string, ingested_at_utc timestamp_ntz, synthetic_only boolean"
    ),
    "api_pages": (
        "response_id bigint, shard_id bigint, ingest_date date, source string, entity string,"
        " request_offset bigint, fetched_at timestamp_ntz, http_status int, body string"
    ),
    "profile_changes": (
        "change_id bigint, patient_id string, city string, state string, preferred_language string,"
        " payer_id string, change_date date, received_at timestamp_ntz"
    ),
    "csv_exports": "file_id bigint, export_id bigint, file_name string, content string",
    "export_supplements": "file_id bigint, export_id bigint, entity string, content string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with an explicit schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


class InputFolder(Mapping[str, DataFrame]):
    """Mapping of input table names to DataFrames. Each table is loaded lazily on first access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_table(self._spark, self._data_dir, name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)
