"""Test that streaming results match batch results regardless of row order, batch boundaries and restarts."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_matches_sql
from tests.odd_rows import generate_edge_case_tables
from tests.rows import (
    to_arrow_table,
    make_valid_records,
    collect_tuples,
    write_input_tables,
)
from visitmart.expected import expected_sql
from visitmart.streaming.claims import ClaimsByEncounter, UnbilledEncounters
from visitmart.streaming.encounters import ClinicUtilization, EncounterFact
from visitmart.streaming.pages import PageLanding
from visitmart.streaming.profiles import CurrentProfile
from visitmart.streaming.runner import StreamJob, read_stream
from visitmart.warehouse.queries import load_star_schema

JOBS = {
    "stream_api_pages": (PageLanding, ["api_pages"]),
    "stream_fct_encounters": (EncounterFact, ["encounters", "claims"]),
    "stream_clinic_utilization": (ClinicUtilization, ["encounters"]),
    "stream_claims_by_encounter": (ClaimsByEncounter, ["claims"]),
    "stream_current_profile": (CurrentProfile, ["profile_changes"]),
    "stream_unbilled_encounters": (UnbilledEncounters, ["encounters", "claims"]),
}


def write_input_batch(input_dir: Path, table: str, rows: list[dict]) -> None:
    table_dir = input_dir / table
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        to_arrow_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def run_with_injected_failure(job: StreamJob, after_publishing: bool) -> None:
    """Run a job and inject a failure just before or just after it publishes its next batch."""
    original_publish = job.store.publish

    def failing_publish(tables, **metadata) -> None:
        if after_publishing:
            original_publish(tables, **metadata)
        raise InterruptedError

    job.store.publish = failing_publish
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        job.catch_up()


def assert_recovers_with_shuffled_input(spark, tmp_path: Path, job_name: str) -> None:
    records = generate_edge_case_tables(seed=23)
    full_input_dir = write_input_tables(tmp_path / "whole", records)
    job_class, tables = JOBS[job_name]
    dimensions = (
        [load_star_schema(spark, full_input_dir)]
        if job_class in (EncounterFact, ClinicUtilization)
        else []
    )

    def create_job() -> StreamJob:
        streams = (read_stream(spark, str(tmp_path / table), table) for table in tables)
        return job_class(spark, str(tmp_path / "out"), *streams, *dimensions)

    for batch_id in range(3):
        for table in tables:
            write_input_batch(
                tmp_path,
                table,
                Random(1).sample(records[table], len(records[table]))[batch_id::3],
            )
        if batch_id < 2:
            run_with_injected_failure(create_job(), after_publishing=batch_id == 0)

    job = create_job()
    result_df = job.catch_up()
    if job_class is UnbilledEncounters:
        result_df = job.overdue(datetime(2026, 8, 11))
    assert_matches_sql(result_df, expected_sql(job_name), full_input_dir)
    if job_class is CurrentProfile:
        invalid_rows = [
            row
            for row in records["profile_changes"]
            if not (row["patient_id"] and row["change_date"])
        ]
        assert job.rejected().count() == len(invalid_rows) > 0
    if job_class is ClaimsByEncounter:
        assert list((tmp_path / "out" / "_checkpoints").rglob("*.changelog"))
    if job_class is PageLanding:
        assert collect_tuples(result_df, "sum(rejected_responses)") == [
            (job.store.read("rejects").count(),)
        ]


def test_unbilled_encounter_is_cleared_only_by_claim_submitted_on_time_even_if_it_arrives_late(
    large_scale, tmp_path
):
    encounter = make_valid_records()["encounters"][4]
    write_input_batch(tmp_path, "encounters", [encounter])

    def get_unbilled_after_claim(submitted_at: str) -> list[tuple]:
        write_input_batch(
            tmp_path, "claims", [{"encounter_id": "E5", "submitted_at": submitted_at}]
        )
        streams = (
            read_stream(large_scale, str(tmp_path / table), table)
            for table in ("encounters", "claims")
        )
        return collect_tuples(
            UnbilledEncounters(large_scale, str(tmp_path / "out"), *streams).catch_up()
        )

    assert get_unbilled_after_claim("2026-03-11T08:00:01") == [
        ("E5", datetime(2026, 3, 4, 8), datetime(2026, 3, 11, 8))
    ]
    assert get_unbilled_after_claim("2026-03-11T08:00:00") == []


def test_new_encounters_are_written_once_and_sorted_lazily(spark, tmp_path):
    records = make_valid_records()
    star = load_star_schema(spark, write_input_tables(tmp_path / "whole", records))
    write_input_batch(tmp_path, "encounters", records["encounters"])

    def process_claims_batch(claims: list[dict]) -> EncounterFact:
        write_input_batch(tmp_path, "claims", claims)
        streams = (
            read_stream(spark, str(tmp_path / table), table)
            for table in ("encounters", "claims")
        )
        job = EncounterFact(spark, str(tmp_path / "out"), *streams, star)
        job.catch_up()
        return job

    late_claim = records["claims"].pop(2)
    process_claims_batch(records["claims"])
    input_row_count, fact_row_count = 6 + 4, 6
    files = (tmp_path / "out").rglob("*.parquet")
    assert (
        sum(pq.read_metadata(file).num_rows for file in files)
        == input_row_count + fact_row_count
    )

    job = process_claims_batch([late_claim])
    arrived_table = job.store.current().tables["arrived"]
    assert (arrived_table.rows_written, arrived_table.unordered) == (
        input_row_count + 1,
        [],
    )
    assert collect_tuples(job.read()) == collect_tuples(star.table("fct_encounters"))
