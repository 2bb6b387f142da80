"""Builders of test input. Every person, place and amount here is made up for the tests."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from visitmart.entities import ENTITIES, Entity
from visitmart.sources.folder import SCHEMAS

Records = dict[str, list[dict]]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_response_ids = count(1)


def to_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[table].split(","))
    return pa.Table.from_pylist(
        list(rows), pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def make_df(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the input table's schema. Omitted fields are null."""
    return spark.createDataFrame(to_arrow_table(table, rows), SCHEMAS[table])


def make_dfs(spark: SparkSession, records: Records) -> dict[str, DataFrame]:
    return {table: make_df(spark, table, rows) for table, rows in records.items()}


def write_input_tables(data_dir: Path, records: Records) -> str:
    """Write all input tables as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            to_arrow_table(table, records.get(table, [])), data_dir / f"{table}.parquet"
        )
    return str(data_dir)


def to_records(table: str, *rows: tuple) -> list[dict]:
    """Convert tuples in the table's column order to dicts keyed by column name."""
    columns = [column.split()[0] for column in SCHEMAS[table].split(",")]
    return [dict(zip(columns, row, strict=True)) for row in rows]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given column expressions (all columns by default) as tuples in a deterministic order."""
    return sorted(
        map(tuple, (df.selectExpr(*columns) if columns else df).collect()), key=repr
    )


def to_sorted_tuples(rows: Iterable[Mapping | tuple]) -> list[tuple]:
    """Convert rows to tuples, sorted in the same order as ``collect_tuples``."""
    return sorted(
        (tuple(row.values()) if isinstance(row, Mapping) else row for row in rows),
        key=repr,
    )


def make_valid_records() -> Records:
    """Return one clinic with six encounters: a dataset that passes all quality gates and can be verified by hand."""

    def make_encounter(
        encounter_number,
        patient_id,
        payer_id,
        month_day,
        start,
        end,
        minutes,
        status,
        cost,
    ):
        timestamps = (
            f"2026-{month_day}T{start}",
            end and f"2026-{month_day}T{end}+00:00",
        )
        return (
            f"E{encounter_number}",
            patient_id,
            "D1",
            "C1",
            payer_id,
            *timestamps,
            minutes,
            "speech",
            status,
            cost,
        )

    def make_claim(
        claim_number,
        encounter_number,
        patient_id,
        payer_id,
        billed,
        allowed,
        paid,
        status,
    ):
        timestamps = ("2026-03-06T09:00:00", "2026-04-02T09:00:00" if paid else None)
        return (
            f"K{claim_number}",
            f"E{encounter_number}",
            patient_id,
            payer_id,
            *timestamps,
            billed,
            allowed,
            paid,
            status,
        )

    return {
        "patients": to_records(
            "patients",
            ("A", "2015-04-01", "F", "2020-01-01T08:00:00"),
            ("B", "2018-09-09", "M", None),
        ),
        "providers": to_records(
            "providers", ("D1", "C1", "Speech", "full_time", 32, True)
        ),
        "clinics": to_records(
            "clinics", ("C1", "Peñalúm Day Clinic", "Peñalúm", "NM", "America/Denver")
        ),
        "payers": to_records(
            "payers",
            ("Y1", "First Mutual", "commercial"),
            ("Y2", "Family Account", "self_pay"),
        ),
        "patient_profile_history": to_records(
            "patient_profile_history",
            ("A", "Oldtown", "NM", "English", "Y1", "2020-01-01", "2026-03-01", False),
            ("A", "Newtown", "AZ", "English", "Y2", "2026-03-01", None, True),
            ("B", "Oldtown", "NM", "Español", "Y1", "2020-01-01", None, True),
        ),
        "encounters": to_records(
            "encounters",
            make_encounter(
                1, "A", "Y1", "02-28", "10:00:00", "10:47:00", 45, "completed", 200.0
            ),
            make_encounter(
                2, "A", "Y2", "03-01", "09:00:50", "09:30:10", 30, "completed", 180.0
            ),
            make_encounter(
                3, "B", "Y1", "03-02", "11:00:00", "12:00:00", 60, "no_show", 175.0
            ),
            make_encounter(
                4, "B", "Y1", "03-03", "14:00:00", "13:50:00", 60, "completed", 210.0
            ),
            make_encounter(
                5, "B", "Y1", "03-04", "08:00:00", "09:30:00", 90, "completed", 240.0
            ),
            make_encounter(
                6, "B", "Y1", "03-05", "08:00:00", None, 30, "completed", None
            ),
        ),
        "claims": to_records(
            "claims",
            make_claim(1, 1, "A", "Y1", 200.0, 150.0, 150.0, "paid"),
            make_claim(2, 2, "A", "Y2", 100.0, 80.0, 0.0, "denied"),
            make_claim(3, 2, "A", "Y2", 80.0, 60.0, 60.0, "paid"),
            make_claim(4, 4, "B", "Y1", 210.0, 160.0, 0.0, "denied"),
            make_claim(5, 5, "B", "Y1", 240.0, 200.0, 220.0, "paid"),
        ),
        "referrals": to_records(
            "referrals",
            (
                "R1",
                "A",
                "C1",
                "2026-02-10",
                "web",
                "converted",
                "2026-02-20T10:00:00",
                "2026-03-02T10:00:00",
            ),
            ("R2", "B", "C1", "2026-02-20", "web", "converted", None, None),
        ),
    }


def make_manifest_entry(
    entity: Entity, ingest_date: date, row_count: int, hour: int = 6
) -> dict:
    ingested_at = datetime(ingest_date.year, ingest_date.month, ingest_date.day, hour)
    values = (
        entity.source,
        entity.name,
        ingest_date,
        "raw",
        row_count,
        0,
        "0" * 64,
        ingested_at,
        True,
    )
    return to_records("ingestion_manifest", values)[0]


def make_api_response(
    entity: Entity,
    ingest_date: date,
    offset: int,
    body: str | None,
    status: int = 200,
    shard: int = 0,
) -> dict:
    """Build an API response log record with a monotonically increasing ID."""
    values = (
        next(_response_ids),
        shard,
        ingest_date,
        entity.source,
        entity.name,
        offset,
        datetime(2026, 9, 1),
        status,
        body,
    )
    return to_records("api_pages", values)[0]


def page(
    records: list, next_offset: int | None = None, total: int | None = None
) -> str:
    return json.dumps({"records": records, "total": total, "next_offset": next_offset})


def make_pull_responses(
    records: Records, ingest_date: date, page_size: int = 4, shard: int = 0
) -> list[dict]:
    """Build the paginated API responses for a successful pull of every entity."""
    responses = []
    for entity in ENTITIES:
        rows = records[entity.name]
        for offset in range(0, len(rows) or 1, page_size):
            end = offset + page_size
            body = page(rows[offset:end], end if end < len(rows) else None, len(rows))
            responses.append(
                make_api_response(entity, ingest_date, offset, body, shard=shard)
            )
    return responses
