"""Test the warehouse models against hand-calculated values and check their physical plans."""

from __future__ import annotations

import re
from datetime import date
from hashlib import md5

import pytest

from tests.comparison import sample_dir
from tests.rows import (
    make_df,
    make_dfs,
    make_valid_records,
    collect_tuples,
    write_input_tables,
)
from visitmart.entities import CLAIMS
from visitmart.reports.evaluate import evaluate_measures
from visitmart.warehouse import queries
from visitmart.warehouse.staging import stage
from visitmart.warehouse.star import Star

FEBRUARY = date(2026, 2, 1)
MARCH = date(2026, 3, 1)
AMOUNT_COLUMNS = (
    "billed_amount",
    "allowed_amount",
    "reimbursement_amount",
    "outstanding_amount",
)


@pytest.fixture(scope="module")
def star(spark):
    return Star(make_dfs(spark, make_valid_records()))


def get_physical_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_encounter_fact(star):
    columns = (
        "encounter_id",
        "actual_duration_minutes",
        *AMOUNT_COLUMNS,
        "claim_status",
        "source_claim_count",
    )
    assert collect_tuples(star.table("fct_encounters"), *columns) == [
        ("E1", 47, 200, 150, 150, 0, "paid", 1),
        ("E2", 30, 180, 140, 60, 80, "paid", 2),
        ("E3", 0, 175, 0, 0, 175, "not_submitted", 0),
        ("E4", 0, 210, 160, 0, 160, "denied", 1),
        ("E5", 90, 240, 200, 220, 0, "paid", 1),
        ("E6", 0, 0, 0, 0, 0, "not_submitted", 0),
    ]


def test_visit_joins_patient_version_effective_on_visit_date(star):
    patient_keys = dict(collect_tuples(star["visits"], "encounter_id", "patient_key"))
    assert patient_keys["E1"] == md5(b"A|2020-01-01").hexdigest()
    assert patient_keys["E2"] == md5(b"A|2026-03-01").hexdigest()


def test_utilization_mart(star):
    mart_df = star.table("mart_clinic_utilization_monthly").drop(
        "clinic_key", "clinic_name", "state"
    )
    assert collect_tuples(mart_df) == [
        (FEBRUARY, 1, 1, 0, 0.75, 0.78, 0.0),
        (MARCH, 5, 4, 1, 4.5, 2.0, 0.2),
    ]


def test_payer_mart(star):
    assert collect_tuples(
        star.table("mart_payer_financials_monthly").drop("payer_key", "payer_name")
    ) == [
        (FEBRUARY, "commercial", 1, 200, 150, 150, 0, 0.0),
        (MARCH, "commercial", 4, 625, 360, 220, 335, 0.5),
        (MARCH, "self_pay", 1, 180, 140, 60, 80, 0.0),
    ]


def test_funnel_counts_referrals_before_date_dimension_start(star):
    mart_df = star.table("mart_referral_funnel_monthly").drop(
        "clinic_key", "clinic_name"
    )
    assert collect_tuples(mart_df) == [(FEBRUARY, "web", 2, 1, 1, 0.5)]


def test_date_dimension(star):
    date_rows = collect_tuples(star.table("dim_date"))
    assert len(date_rows) == 6
    assert (MARCH, 2026, 1, 3, "March", MARCH, 9, 0, "Sunday") in date_rows


def test_strict_staging_fails_even_if_invalid_column_is_not_selected(spark):
    valid_claims = make_valid_records()["claims"]
    assert (
        stage(CLAIMS, make_df(spark, "claims", valid_claims), strict=True).count() == 5
    )
    with pytest.raises(Exception, match="unreadable value in claims.paid_at"):
        stage(
            CLAIMS,
            make_df(spark, "claims", [*valid_claims, {"paid_at": "N/A"}]),
            strict=True,
        ).count()


def test_fact_plan_avoids_expensive_operators_and_repeated_scans_at_scale(
    large_scale, capsys
):
    plan = get_physical_plan(
        queries.fct_encounters(large_scale, sample_dir("sf0.001")), capsys
    )
    assert not any(
        operator in plan
        for operator in (
            "Broadcast",
            "NestedLoop",
            "Cartesian",
            "Python",
            "SinglePartition",
        )
    )
    assert "SortAggregate" not in plan
    assert plan.count("encounters.parquet") == plan.count("claims.parquet") == 1


def test_utilization_does_not_scan_claims_or_broadcast_visits(spark, capsys):
    plan = get_physical_plan(
        queries.mart_clinic_utilization_monthly(spark, sample_dir("sf0.001")), capsys
    )
    assert not any(
        fragment in plan
        for fragment in ("claims.parquet", "base_encounter_cost", "BuildLeft")
    )


def test_history_near_broadcast_threshold_uses_single_lookup_without_hashed_keys(
    spark, tmp_path, capsys
):
    records = make_valid_records()
    patient, profile, encounter = (
        records[table][-1]
        for table in ("patients", "patient_profile_history", "encounters")
    )
    records["patients"] += [patient, patient, {**patient, "patient_id": None}]
    records["patient_profile_history"] += [
        {**profile, "patient_id": patient_id} for patient_id in ("B", "unknown", None)
    ]
    records["encounters"] += [
        {**encounter, "patient_id": patient_id} for patient_id in ("unknown", None)
    ]
    data_dir = write_input_tables(tmp_path, records)
    session = spark.newSession()
    history_bytes = (tmp_path / "patient_profile_history.parquet").stat().st_size
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", history_bytes)
    near_threshold_star = queries.load_star_schema(session, data_dir)
    baseline_star = queries.load_star_schema(spark, data_dir)

    broadcasts = [
        node
        for node in get_physical_plan(near_threshold_star["visits"], capsys).split(
            "\n\n"
        )
        if ") BroadcastExchange" in node
    ]
    (history_broadcast,) = (node for node in broadcasts if "effective_from" in node)
    assert "patient_key" not in history_broadcast
    assert not any(
        "patient_id" in node
        for node in broadcasts[broadcasts.index(history_broadcast) + 1 :]
    )
    for fact_table, row_count in (
        ("fct_encounters", 2 + 4 * 6),
        ("fct_referrals", 1 + 6),
    ):
        rows = collect_tuples(near_threshold_star.table(fact_table))
        assert len(rows) == row_count and rows == collect_tuples(
            baseline_star.table(fact_table)
        )


def test_report_filters_are_pushed_down_below_salted_joins(
    large_scale, tmp_path, capsys
):
    records = make_valid_records()
    records["encounters"] += [records["encounters"][2]] * 20
    filters = {"month_start": MARCH, "state": "NM", "payer_type": "commercial"}
    result_df = evaluate_measures(
        queries.load_star_schema(large_scale, write_input_tables(tmp_path, records)),
        ["billed_amount"],
        [],
        filters,
    )
    result_df.explain()
    plan_lines = capsys.readouterr().out.splitlines()
    scan_index = next(
        index
        for index, line in enumerate(plan_lines)
        if "FileScan" in line and "start_ts" in line
    )
    assert any("_lookup_task" in line for line in plan_lines)
    pre_shuffle_plan = "".join(plan_lines[:scan_index]).rpartition("Exchange")[2]
    assert all(
        predicate in pre_shuffle_plan for predicate in ("= 2026-03-01", "= C1", "= Y1")
    )
    assert collect_tuples(result_df) == [(175 * 21 + 210 + 240,)]
