"""Tests that partitions stay balanced when a third of all visits share one patient, provider or encounter ID."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tests.rows import make_df, make_dfs, make_valid_records
from visitmart.operators.frames import create_small_df, summarize
from visitmart.operators.temporal import point_in_time_join
from visitmart.warehouse.star import Star

VISITS, TASKS = 48_000, 16
FIRST_DAY = date(2025, 1, 1)


@pytest.fixture(scope="module")
def star(spark):
    """Build a star schema with hot keys, lowering the size thresholds so its tables count as large."""
    session = spark.newSession()
    settings = {
        "spark.sql.shuffle.partitions": str(TASKS),
        "spark.sql.autoBroadcastJoinThreshold": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    base_tables = make_dfs(session, make_valid_records())

    def generate_table(table: str, row_count: int, **column_exprs: str):
        df = session.range(0, row_count, 1, TASKS).selectExpr(
            *(f"{value} AS {name}" for name, value in column_exprs.items())
        )
        return base_tables[table].limit(0).unionByName(df, allowMissingColumns=True)

    def build_skewed_key_expr(remainder: int, default_expr: str) -> str:
        return f"string(IF(id % 3 = {remainder}, 0, {default_expr}))"

    daily_versions = [
        {
            "patient_id": "0",
            "effective_from": str(day),
            "effective_to": str(day + timedelta(days=1)),
        }
        for day in (FIRST_DAY + timedelta(days=offset) for offset in range(365))
    ]
    open_versions_df = generate_table(
        "patient_profile_history",
        4000,
        patient_id="string(id + 1)",
        effective_from="'2020-01-01'",
    )
    encounters_df = generate_table(
        "encounters",
        VISITS,
        encounter_id=build_skewed_key_expr(0, "id"),
        patient_id=build_skewed_key_expr(1, "id % 4000"),
        provider_id=build_skewed_key_expr(2, "id % 1000"),
        clinic_id="'C1'",
        payer_id="'Y1'",
        start_ts=f"string(date_add(DATE'{FIRST_DAY}', int(id % 365))) || 'T09:00:00'",
    )
    return Star(base_tables).with_landed(
        patients=generate_table("patients", 4000, patient_id="string(id)"),
        providers=generate_table("providers", 1000, provider_id="string(id)"),
        claims=generate_table(
            "claims",
            VISITS,
            encounter_id=build_skewed_key_expr(0, "id"),
            billed_amount="1D",
        ),
        encounters=encounters_df,
        patient_profile_history=open_versions_df.union(
            make_df(session, "patient_profile_history", daily_versions)
        ),
    )


def test_point_in_time_join_balances_partitions_for_hot_patient_with_long_history(star):
    visits_df = star["stg_encounters"].selectExpr("patient_id", "date(start_ts) AS day")
    joined_df = point_in_time_join(visits_df, star["dim_patient"], "patient_id", "day")
    partition_sizes_df = summarize(
        joined_df.selectExpr("spark_partition_id() AS task"),
        ["task"],
        "count(*) AS size",
    )
    partition_sizes = [row.size for row in partition_sizes_df.collect()]
    assert (
        sum(partition_sizes) == VISITS and max(partition_sizes) < 1.3 * VISITS / TASKS
    )


def test_broadcast_history_is_split_by_day_only_when_intervals_are_disjoint(
    star, capsys
):
    session = star.landed["encounters"].sparkSession
    visits_df = star["stg_encounters"].selectExpr("patient_id", "date(start_ts) AS day")
    versions = [("0", FIRST_DAY, date(2025, 1, 3)), ("0", date(2025, 1, 3), None)]
    history_df = create_small_df(
        session, versions, "patient_id string, effective_from date, effective_to date"
    )
    for disjoint in (True, False):
        joined_df = point_in_time_join(
            visits_df, history_df, "patient_id", "day", disjoint=disjoint
        )
        joined_df.explain()
        plan = capsys.readouterr().out
        assert "BroadcastHashJoin" in plan and ("_lookup_slot" in plan) == disjoint
        assert joined_df.count() == visits_df.filter("patient_id = '0'").count()


def test_large_fact_joins_use_salting_or_aqe_skew_handling(star, capsys):
    summary_df = star["fct_encounters"].selectExpr(
        "count(*)", "max(patient_key)", "max(source_claim_count)"
    )
    row_count, _, hot_key_claim_count = summary_df.collect()[0]
    assert (row_count, hot_key_claim_count) == (VISITS, VISITS / 3)

    summary_df.explain()
    final_plan = capsys.readouterr().out.split("Initial Plan")[0]
    joins = [
        line
        for line in final_plan.splitlines()
        if "SortMergeJoin" in line or "ShuffledHashJoin" in line
    ]
    assert any("[encounter_id" in join and "_lookup_slot" in join for join in joins)
    assert any("[patient_id" in join and "_lookup_slot" in join for join in joins)
    assert any("[provider_id" in join and "skew=true" in join for join in joins)
