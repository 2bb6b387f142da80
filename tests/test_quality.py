"""Tests that each injected data defect fails exactly the expected quality checks."""

from __future__ import annotations

import json
from datetime import date

import pytest
from tests.rows import make_dfs, make_manifest_entry, make_valid_records, collect_tuples
from visitmart.entities import (
    CLAIMS,
    CLINICS,
    ENCOUNTERS,
    ENTITIES,
    PATIENTS,
    PAYERS,
    REFERRALS,
)
from visitmart.quality import gates
from visitmart.quality.model_tests import run_model_tests
from visitmart.quality.reconcile import reconcile_totals
from visitmart.session import run_concurrently
from visitmart.warehouse.star import Star

DAY, EARLIER = date(2026, 8, 10), date(2026, 8, 3)
FANOUT_CHECKS = {
    "fact_grain::encounter_key_unique",
    "unique::fct_encounters.encounter_key",
    "unique::fct_encounters.encounter_id",
    "no_claim_fanout::fct_encounters.encounter_id",
}
ROW_COUNT_CHECK = "fact_grain::encounter_row_count"


def make_manifests(records) -> list[dict]:
    return [
        make_manifest_entry(entity, DAY, len(records[entity.name]))
        for entity in ENTITIES
    ]


@pytest.mark.parametrize(
    ("table", "added", "expected"),
    [
        pytest.param("payers", {"payer_id": "Y3"}, set(), id="sound"),
        pytest.param(
            "referrals",
            {"referral_id": None},
            {
                "not_null::crm_referrals.referral_id",
                "unique::crm_referrals.referral_id",
                "not_null::fct_referrals.referral_id",
                "not_null::fct_referrals.referral_key",
            },
            id="null id",
        ),
        pytest.param(
            "encounters",
            {},
            {"unique::clinical_encounters.encounter_id", *FANOUT_CHECKS},
            id="repeated row",
        ),
        pytest.param(
            "encounters",
            {"encounter_id": "E9", "provider_id": None},
            {"referential_integrity::encounter_provider", ROW_COUNT_CHECK},
            id="no provider",
        ),
        pytest.param(
            "encounters",
            {"encounter_id": "E9", "payer_id": "Y9"},
            {ROW_COUNT_CHECK},
            id="unknown payer",
        ),
        pytest.param(
            "patient_profile_history",
            {"effective_from": "2026-03-05"},
            {
                *FANOUT_CHECKS,
                ROW_COUNT_CHECK,
                "scd2::one_current_row",
                "no_multiple_current_patient_versions::dim_patient.patient_id",
            },
            id="overlapping versions",
        ),
        pytest.param(
            "claims",
            {"claim_id": "K9", "billed_amount": -240.01},
            {"financials::non_negative"},
            id="negative amount",
        ),
    ],
)
def test_data_defects_fail_expected_checks(spark, table, added, expected):
    records = make_valid_records()
    records[table].append(records[table][-1] | added)
    star = Star(
        make_dfs(spark, records | {"ingestion_manifest": make_manifests(records)})
    )
    suites = [
        *(gates.run_phase_checks(phase, star, DAY) for phase in gates.PHASES),
        run_model_tests(star).selectExpr(
            "concat(test, '::', model, '.', column_name) AS name", "status"
        ),
    ]
    results = run_concurrently(spark, lambda suite: suite.collect(), suites)
    assert [len(checks) for checks in results] == [28, 5, 38]
    assert {
        check.name for checks in results for check in checks if check.status == "fail"
    } == expected


def test_reconciliation_detects_one_cent_difference(spark):
    fact_df = Star(make_dfs(spark, make_valid_records())).table("fct_encounters")
    altered_amount_expr = "CAST(reimbursement_amount + IF(encounter_id = 'E1', 0.01, 0) AS decimal(18, 2)) AS reimbursement_amount"
    result_df = reconcile_totals(
        fact_df.selectExpr("* EXCEPT (reimbursement_amount)", altered_amount_expr),
        fact_df,
    )
    assert collect_tuples(result_df, "level", "month(month_start)", "agrees") == [
        ("clinic_month", 2, False),
        ("clinic_month", 3, True),
        ("total", None, False),
    ]
