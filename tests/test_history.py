from __future__ import annotations

from datetime import date

import pytest

from tests.odd_rows import generate_edge_case_tables
from tests.rows import (
    make_df,
    make_dfs,
    make_pull_responses,
    make_valid_records,
    collect_tuples,
)
from visitmart.entities import CLAIMS
from visitmart.history.claims import ClaimsTable
from visitmart.history.profiles import ProfileHistoryTable, profile_at_encounter
from visitmart.plans.incremental import IncrementalPayerMart
from visitmart.sources.page_log import PageLog
from visitmart.storage.tables import TableStore
from visitmart.warehouse.star import Star


def stop(*args, **kwargs):
    raise InterruptedError


def test_merge_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    tables = make_dfs(spark, generate_edge_case_tables(seed=11))
    history = ProfileHistoryTable(spark, str(tmp_path))
    history.replace(Star(tables)["stg_patient_profile_history"])
    initial_rows = collect_tuples(history.read())

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableStore, "publish", stop)
        history.merge(tables["profile_changes"])
    assert collect_tuples(history.read()) == initial_rows

    history.merge(tables["profile_changes"])
    merged_rows = collect_tuples(history.read())
    history.merge(tables["profile_changes"])
    assert initial_rows != merged_rows == collect_tuples(history.read())


def test_strict_profile_lookup_fails_on_gap_or_overlap(spark):
    def count_profile_matches(history: list[dict]) -> int:
        star = Star(
            make_dfs(spark, make_valid_records() | {"patient_profile_history": history})
        )
        return profile_at_encounter(
            star["stg_encounters"], star["stg_patient_profile_history"], strict=True
        ).count()

    valid_history = make_valid_records()["patient_profile_history"]
    assert count_profile_matches(valid_history) == 6
    for invalid_history in (valid_history[1:], [valid_history[0], *valid_history]):
        with pytest.raises(
            Exception, match="encounter E1 has no single profile version"
        ):
            count_profile_matches(invalid_history)


def test_claims_upsert_handles_out_of_order_and_replayed_batches(spark, tmp_path):
    earlier_date = date(2026, 8, 17)
    later_date = date(2026, 8, 24)
    batches = {
        earlier_date: [
            {"claim_id": "K1", "claim_status": "pending"},
            {"claim_id": "K6", "claim_status": "pending"},
            {},
        ],
        later_date: [
            {"claim_id": "K1", "claim_status": "denied"},
            {"claim_id": "K1", "claim_status": "partial"},
        ],
    }
    responses = [
        row
        for ingest_date, claims in batches.items()
        for row in make_pull_responses(
            make_valid_records() | {"claims": claims}, ingest_date
        )
    ]
    page_log = PageLog(make_df(spark, "api_pages", responses))
    first, second, *_ = make_valid_records()["claims"]

    claims_table = ClaimsTable(spark, str(tmp_path))
    claims_table.replace(
        Star(make_dfs(spark, {"claims": [first, first, second, second, {}]}))[
            "stg_claims"
        ]
    )
    for ingest_date in (later_date, earlier_date, later_date):
        claims_table.upsert(page_log.records([ingest_date], [CLAIMS]))
    assert collect_tuples(
        claims_table.read(), "claim_id", "claim_status", "billed_amount", "ingest_date"
    ) == [
        ("K1", "partial", None, later_date),
        ("K2", "denied", 100, None),
        ("K2", "denied", 100, None),
        ("K6", "pending", None, earlier_date),
        (None, None, None, None),
    ]


def test_late_arriving_claims_rewrite_only_affected_partitions_and_apply_once(
    spark, tmp_path
):
    records = make_valid_records()
    table_name = "mart_payer_financials_monthly"
    on_time_claims = records["claims"][:3]
    late_claims = records["claims"][3:]
    mart = IncrementalPayerMart(
        spark, str(tmp_path), make_dfs(spark, records | {"claims": on_time_claims})
    )
    mart.build()
    february_layer, march_layer = (
        TableStore(spark, str(tmp_path)).current().tables[table_name].layers
    )

    for batch_id, claim in enumerate(late_claims):
        assert mart.apply(str(batch_id), make_df(spark, "claims", [claim])) == [
            date(2026, 3, 1)
        ]
    assert mart.apply("0", make_df(spark, "claims", late_claims[:1])) == []
    assert (
        mart.apply("orphans", make_df(spark, "claims", [{"encounter_id": "unknown"}]))
        == []
    )

    current_layers = (
        TableStore(spark, str(tmp_path)).current().tables[table_name].layers
    )
    assert february_layer in current_layers and march_layer not in current_layers
    assert collect_tuples(mart.read().drop("restated")) == collect_tuples(
        Star(make_dfs(spark, records)).table(table_name)
    )
    assert collect_tuples(
        mart.read(), "month(month_start)", "payer_type", "restated"
    ) == [
        (2, "commercial", False),
        (3, "commercial", True),
        (3, "self_pay", False),
    ]
