from __future__ import annotations

import gzip
import json
from datetime import UTC, date, datetime, timedelta
from hashlib import sha256
from pathlib import Path

import pytest

from tests.rows import (
    make_df,
    to_sorted_tuples,
    page,
    make_pull_responses,
    make_api_response,
    make_valid_records,
    collect_tuples,
)
from visitmart.entities import (
    CLAIMS,
    ENCOUNTERS,
    ENTITIES,
    PAYERS,
    PROVIDERS,
    REFERRALS,
)
from visitmart.operators.frames import create_small_df
from visitmart.sources import lake as lake_module
from visitmart.sources.delivery import from_page_log, snapshot_current_state
from visitmart.sources.lake import RawLake, object_key
from visitmart.sources.landing import LandingZone, MalformedSnapshot
from visitmart.sources.page_log import PageLog
from visitmart.sources.retention import purge_inactive_patients
from visitmart.sources.schema_drift import profile_fields

FIRST = date(2026, 8, 17)
SECOND = date(2026, 8, 24)
BROKEN = date(2026, 8, 31)


@pytest.fixture
def lake(spark, tmp_path):
    return RawLake(spark, str(tmp_path / "lake"))


def make_source(spark, responses: list[dict]):
    return from_page_log(make_df(spark, "api_pages", responses))


def list_stored_files(lake: RawLake, entity, ingest_date: date) -> list[Path]:
    return sorted(Path(lake.root.uri, object_key(entity, ingest_date)).glob("part-*"))


def ingest_claims(lake: RawLake, count: int) -> list[str]:
    claims = (
        make_valid_records()["claims"][0] | {"claim_id": f"K{i}"} for i in range(count)
    )
    json_lines = [
        json.dumps(claim, sort_keys=True, separators=(",", ":")) for claim in claims
    ]
    records_df = create_small_df(lake.spark, zip(json_lines), "record string").coalesce(
        1
    )
    lake.ingest(
        lambda dates: snapshot_current_state(
            dates, lambda entity: records_df.filter(str(entity == CLAIMS))
        ),
        [FIRST],
    )
    return json_lines


def test_snapshot_is_compressed_and_manifest_describes_uncompressed_data(lake):
    uncompressed = "".join(f"{line}\n" for line in ingest_claims(lake, 500)).encode()
    entry = lake.manifest(FIRST)[ENTITIES.index(CLAIMS)]
    assert (entry["row_count"], entry["byte_count"], entry["sha256"]) == (
        500,
        len(uncompressed),
        sha256(uncompressed).hexdigest(),
    )
    assert (
        sum(path.stat().st_size for path in list_stored_files(lake, CLAIMS, FIRST))
        < len(uncompressed) / 5
    )
    assert collect_tuples(lake.profile(FIRST).filter("row_count > 0")) == [
        ("finance", "claims", 500, 500, 0)
    ]


def test_ingest_stores_raw_records_with_accurate_manifest(spark, lake):
    records = make_valid_records() | {"referrals": []}
    records["encounters"][0] |= {
        "start_ts": "N/A",
        "visit_mode": {"kind": "video", "app": None},
    }
    responses = (
        make_pull_responses(records, FIRST)
        + make_pull_responses(records, FIRST)
        + make_pull_responses(records, BROKEN)[1:]
    )
    assert lake.ingest(make_source(spark, responses), [FIRST, SECOND, BROKEN]) == [
        FIRST
    ]
    assert not (lake.root / "_incoming").exists()
    assert not lake.has_snapshot(BROKEN) and not list_stored_files(lake, CLAIMS, BROKEN)

    for entity, entry in zip(ENTITIES, lake.manifest(FIRST), strict=True):
        contents = [
            gzip.decompress(path.read_bytes())
            for path in list_stored_files(lake, entity, FIRST)
        ]
        stored_records = [
            json.loads(line) for content in contents for line in content.splitlines()
        ]
        assert all(
            list(record) == sorted(record) and record in records[entity.name]
            for record in stored_records
        )
        assert entry["row_count"] == len(stored_records) == len(records[entity.name])
        assert entry["byte_count"] == sum(map(len, contents))
        assert (
            len(contents) > 1
            or entry["sha256"] == sha256(b"".join(contents)).hexdigest()
        )
        assert datetime.now(UTC) - datetime.fromisoformat(
            entry["ingested_at_utc"]
        ) < timedelta(minutes=10)


def test_reingest_requires_overwrite_and_replaces_entire_snapshot(spark, lake):
    stale_file = Path(lake.root.uri, object_key(CLAIMS, FIRST), "part-of-a-stopped-run")
    stale_file.parent.mkdir(parents=True)
    stale_file.write_text('{"claim_id": "stale"}\n')
    lake.ingest(
        make_source(spark, make_pull_responses(make_valid_records(), FIRST)), [FIRST]
    )
    assert lake.read("finance", "claims", FIRST).count() == 5

    source_without_claims = make_source(
        spark, make_pull_responses(make_valid_records() | {"claims": []}, FIRST)
    )
    with pytest.raises(FileExistsError):
        lake.ingest(source_without_claims, [FIRST])
    failing_df = spark.range(1).selectExpr(
        "string(raise_error('this failure is made up for the test')) AS record"
    )
    with pytest.raises(Exception, match="made up"):
        lake.ingest(
            lambda dates: snapshot_current_state(dates, lambda entity: failing_df),
            [FIRST],
            overwrite=True,
        )
    assert (
        lake.has_snapshot(FIRST) and lake.read("finance", "claims", FIRST).count() == 5
    )
    lake.ingest(source_without_claims, [FIRST], overwrite=True)
    assert lake.read("finance", "claims", FIRST).count() == 0
    assert lake.manifest_history().count() == 8
    assert list(Path(lake.root.uri, "_replaced").rglob(stale_file.name))


def test_verify_detects_added_modified_and_missing_data(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(lake_module, "RECORDS_PER_FILE", 2)
    lake.ingest(
        make_source(spark, make_pull_responses(make_valid_records(), FIRST)), [FIRST]
    )
    assert len(list_stored_files(lake, ENCOUNTERS, FIRST)) >= 3

    # Simulate corruption in three entities. Renaming an encounters file must not fail verification.
    (lake.root / object_key(REFERRALS, FIRST) / "added").write_text("{}\n")
    (providers_file,) = list_stored_files(lake, PROVIDERS, FIRST)
    providers_file.write_bytes(
        gzip.compress(
            gzip.decompress(providers_file.read_bytes()).replace(b"Speech", b"SPEECH")
        )
    )
    Path(lake.root.uri, object_key(PAYERS, FIRST)).rename(tmp_path / "elsewhere")
    first_file = list_stored_files(lake, ENCOUNTERS, FIRST)[0]
    first_file.rename(first_file.with_name("renamed.gz"))

    results = {row.entity: tuple(row)[3:] for row in lake.verify(FIRST).collect()}
    assert results.pop("referrals") == (3, False, False, False)
    assert results.pop("providers") == (1, True, True, False)
    assert results.pop("payers") == (None, False, False, False)
    assert all(all(result) for result in results.values())


def test_verify_reports_truncated_gzip_and_accepts_uncompressed_copy(lake):
    def verify_claims() -> tuple:
        return collect_tuples(lake.verify(FIRST).filter("entity = 'claims'"))[0][3:]

    ingest_claims(lake, 50)
    (gzip_file,) = list_stored_files(lake, CLAIMS, FIRST)
    content = gzip_file.read_bytes()
    gzip_file.rename(gzip_file.with_suffix("")).write_bytes(gzip.decompress(content))
    assert verify_claims() == (50, True, True, True)

    # Simulate a truncated gzip file.
    gzip_file.write_bytes(content[: len(content) // 2])
    assert verify_claims() == (50, True, False, False)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        lake.measure([object_key(CLAIMS, FIRST)])


def test_files_with_long_records_stay_within_hashing_size_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lake_module, "MOST_FILE_BYTES", 20_000)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    json_lines = [
        f'{{"claim_id":"{number}","note":"{"é" * 40 * number}"}}'
        for number in range(50)
    ]
    records_df = create_small_df(session, zip(json_lines), "record string").coalesce(1)
    lake = RawLake(session, str(tmp_path / "a lake"))
    lake.ingest(
        lambda dates: snapshot_current_state(
            dates, lambda entity: records_df.filter(str(entity == CLAIMS))
        ),
        [FIRST],
    )

    contents = [
        gzip.decompress(path.read_bytes())
        for path in list_stored_files(lake, CLAIMS, FIRST)
    ]
    assert max(map(len, contents)) <= 20_000
    assert sorted(b"".join(contents).decode().splitlines()) == sorted(json_lines)
    assert collect_tuples(lake.verify(FIRST).filter("manifest_rows > 0")) == [
        ("finance", "claims", 50, 50, True, True, True)
    ]


def test_landing_load_replaces_all_tables_atomically(spark, lake, tmp_path):
    updated_records = make_valid_records() | {
        "referrals": [],
        "payers": [{"payer_id": "Y1", "unknown": 1}],
    }
    responses = make_pull_responses(make_valid_records(), FIRST) + make_pull_responses(
        updated_records, SECOND
    )
    lake.ingest(make_source(spark, responses), [FIRST, SECOND])
    (lake.root / object_key(CLAIMS, SECOND) / "blank-lines").write_text("\n  \n")
    landing = LandingZone(spark, str(tmp_path / "landing"))
    assert landing.load(lake, FIRST)["crm_referrals"] == 2
    assert landing.load(lake, SECOND)["crm_referrals"] == 0

    # Simulate a truncated JSON line.
    (lake.root / object_key(CLAIMS, FIRST) / "cut-off").write_text('{"claim_id": "K')
    with pytest.raises(MalformedSnapshot):
        landing.load(lake, FIRST)
    with pytest.raises(FileNotFoundError):
        landing.load(lake, BROKEN)

    tables = landing.tables()
    assert collect_tuples(tables["claims"]) == to_sorted_tuples(
        updated_records["claims"]
    )
    assert collect_tuples(tables["payers"]) == [("Y1", None, None)]
    assert (tables["referrals"].count(), tables["referrals"].columns) == (
        0,
        list(REFERRALS.fields),
    )
    assert tables["ingestion_manifest"].count() == 16


def test_page_log_follows_pagination_across_blocks_and_reports_incomplete_pulls(
    spark, tmp_path
):
    offsets = range(0, 40_000_000, 400_000)
    responses = [
        make_api_response(
            CLAIMS,
            FIRST,
            offset,
            page([{"claim_id": str(offset)}], next_offset),
            shard=shard,
        )
        for shard in (0, 1)
        for offset, next_offset in zip(offsets, [*offsets[1:], None])
        if (shard, offset) != (1, offsets[70])
    ]
    log = PageLog(make_df(spark, "api_pages", responses))
    expected = [(0, position, str(offset)) for position, offset in enumerate(offsets)]
    assert collect_tuples(
        log.records(), "shard_id", "position", "record_id"
    ) == to_sorted_tuples(expected)
    assert log.report_broken_pulls(str(tmp_path / "broken")) == 1
    report_df = spark.read.json(str(tmp_path / "broken"))
    assert collect_tuples(report_df, "shard_id", "pages", "resume_offset") == [
        (1, 70, offsets[70])
    ]


def test_profile_fields_counts_duplicate_json_keys_once(spark):
    body = '{"records": [{"payer_id": "Y1", "payer_id": null}, {"payer_name": "a", "payer_name": "b"}]}'
    profile_df = profile_fields(
        PageLog(
            make_df(spark, "api_pages", [make_api_response(PAYERS, FIRST, 0, body)])
        ).records()
    )
    expected = [("payer_id", 0, 1, 1), ("payer_name", 1, 0, 1), ("payer_type", 0, 0, 2)]
    assert (
        collect_tuples(profile_df, "field", "with_value", "with_null", "missing")
        == expected
    )


def test_purge_deletes_only_inactive_patients_and_recovers_from_interruption(
    spark, tmp_path
):
    expired_ts = "2019-01-01T00:00:00"
    cutoff_date = date(2025, 9, 14)
    first_records = make_valid_records()
    second_records = make_valid_records()
    first_records["patients"] += [
        {"patient_id": patient_id, "created_at": expired_ts, "extra": 1.5}
        for patient_id in ("GONE", "BACK", None)
    ]
    first_records["patients"] += [{"patient_id": "UNDATED", "created_at": "N/A"}]
    first_records["claims"] += [
        {
            "patient_id": "GONE unlisted",
            "submitted_at": expired_ts,
            "paid_at": "2025-09-13T23:59:59",
        }
    ] * 2
    second_records["patient_profile_history"] += [{"patient_id": "GONE"}]
    second_records["referrals"] += [
        {"patient_id": "BACK", "referral_date": str(cutoff_date)}
    ]
    source = make_source(
        spark,
        make_pull_responses(first_records, FIRST)
        + make_pull_responses(second_records, SECOND),
    )
    baseline_lake, interrupted_lake = lakes = [
        RawLake(spark, str(tmp_path / name)) for name in ("whole", "stopped")
    ]
    for lake in (baseline_lake, baseline_lake, interrupted_lake):
        lake.ingest(source, [FIRST, SECOND], overwrite=True)
    (
        baseline_lake.root / object_key(CLAIMS, BROKEN) / "part-of-a-stopped-run"
    ).write_text('{"patient_id": "GONE"}\n')
    unaffected_files = list_stored_files(baseline_lake, CLAIMS, SECOND)

    counts_df = purge_inactive_patients(
        baseline_lake, cutoff_date, str(tmp_path / "holding")
    )
    assert counts_df.count() == 16
    assert collect_tuples(counts_df.filter("deleted_rows > 0")) == [
        (FIRST, "claims", 2, 5, 1),
        (FIRST, "patients", 1, 5, 1),
        (SECOND, "patient_profile_history", 1, 3, 1),
    ]
    assert list_stored_files(baseline_lake, CLAIMS, SECOND) == unaffected_files

    def interrupt_on_manifest(key: str) -> None:
        if "manifest" in key:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        purge_inactive_patients(
            interrupted_lake,
            cutoff_date,
            str(tmp_path / "holding"),
            interrupt_on_manifest,
        )
    retry_counts_df = purge_inactive_patients(
        interrupted_lake, cutoff_date, str(tmp_path / "holding")
    )
    assert collect_tuples(retry_counts_df) == collect_tuples(
        counts_df, "ingest_date", "entity", "0", "kept_rows", "0"
    )
    for lake in lakes:
        assert not any(
            b"GONE" in path.read_bytes()
            for path in Path(lake.root.uri).rglob("*")
            if path.is_file()
        )
        assert not any(
            b"GONE" in gzip.decompress(path.read_bytes())
            for path in Path(lake.root.uri).rglob("*.gz")
        )
        assert all(
            all(row[4:])
            for ingest_date in (FIRST, SECOND)
            for row in lake.verify(ingest_date).collect()
        )
    with pytest.raises(ValueError, match="outside the lake"):
        purge_inactive_patients(
            baseline_lake, cutoff_date, f"{baseline_lake.root}/holding"
        )
