"""Data quality check suites for the staging and mart layers.

Each suite is one lazy DataFrame in which every check runs, even if others fail. A check result has a
``name``, a ``status`` of 'pass' or 'fail', ``observed`` and ``expected`` values, and a ``severity`` of
'error' or 'warning'.
"""

from __future__ import annotations

from collections import ChainMap
from datetime import date

from pyspark.sql import DataFrame

from visitmart.entities import (
    CLAIMS,
    CLINICS,
    ENCOUNTERS,
    ENTITIES,
    PATIENTS,
    PAYERS,
    PROFILE_HISTORY,
    PROVIDERS,
    REFERRALS,
    Entity,
)
from visitmart.functions.rates import round_half_up
from visitmart.functions.text import case_by_value, quoted, quoted_list
from visitmart.operators import probes
from visitmart.operators.frames import Tables, union_all
from visitmart.operators.probes import Probe, ColumnRef
from visitmart.sources import manifests
from visitmart.warehouse.marts import AMOUNT_COLUMNS
from visitmart.warehouse.star import RELATIONSHIPS, Star

PHASES = ("staging", "marts")

# The entity ids and foreign keys that the staging gate validates.
ENTITIES_WITH_ID_CHECKS = (PATIENTS, PROVIDERS, CLINICS, ENCOUNTERS, REFERRALS, CLAIMS)
FOREIGN_KEY_CHECKS = {
    "encounter_patient": (ENCOUNTERS, PATIENTS),
    "encounter_provider": (ENCOUNTERS, PROVIDERS),
    "encounter_clinic": (ENCOUNTERS, CLINICS),
    "claim_encounter": (CLAIMS, ENCOUNTERS),
    "claim_patient": (CLAIMS, PATIENTS),
    "claim_payer": (CLAIMS, PAYERS),
    "referral_patient": (REFERRALS, PATIENTS),
    "profile_patient": (PROFILE_HISTORY, PATIENTS),
}

CURRENT_PATIENTS = ColumnRef("dim_patient", "IF(is_current, patient_id, NULL)")


def status_expr(passed: str) -> str:
    return f"IF({passed}, 'pass', 'fail')"


def foreign_key_probe(child: Entity, parent: Entity) -> Probe:
    """Build a probe for landed rows whose foreign key is null or missing from the parent table."""
    return probes.orphans(
        ColumnRef(child.name, parent.id),
        ColumnRef(parent.name, parent.id),
        null_is_an_orphan=True,
    )


def staging_checks(
    landed: Tables, manifest_history: DataFrame, ingest_date: date
) -> DataFrame:
    """Validate the landed tables' ids and foreign keys, and check their row counts against the manifests.

    A row count that has halved or doubled since the last snapshot is only a warning, and that check
    is skipped on an entity's first ingest date. A missing manifest entry for ``ingest_date`` is a failure.
    """
    suite = {
        f"referential_integrity::{name}": foreign_key_probe(*relationship)
        for name, relationship in FOREIGN_KEY_CHECKS.items()
    }
    for entity in ENTITIES:
        id_ref = ColumnRef(entity.name, entity.id)
        for kind in ("manifest_row_count", "row_count_delta"):
            suite[f"{kind}::{entity.source}.{entity.name}"] = probes.rows(id_ref)
        if entity in ENTITIES_WITH_ID_CHECKS:
            suite[f"not_null::{entity.landing_table}.{entity.id}"] = probes.null_probe(
                id_ref
            )
            suite[f"unique::{entity.landing_table}.{entity.id}"] = (
                probes.surplus_rows_probe(id_ref)
            )
    counts_df = probes.count_probes(landed, list(suite.values())).selectExpr(
        f"inline(arrays_zip(array({quoted_list(suite)}), counts)) AS (name, counted)"
    )
    manifest_counts_df = union_all(
        entries_df.selectExpr(
            f"concat('{kind}::', source, '.', entity) AS name", "row_count AS recorded"
        )
        for kind, entries_df in (
            (
                "manifest_row_count",
                manifests.get_latest_entries(manifest_history, ingest_date),
            ),
            (
                "row_count_delta",
                manifests.get_previous_entries(manifest_history, ingest_date),
            ),
        )
    )
    growth_factor = manifests.growth_factor_expr("counted", "recorded")
    result_exprs = {
        "manifest_row_count": _check_result_expr(
            passed="counted <=> recorded",
            observed="counted",
            expected="coalesce(concat(recorded, ' rows, as in the manifest'), 'a manifest entry for the date')",
        ),
        "row_count_delta": _check_result_expr(
            passed=manifests.is_growth_within_bounds(growth_factor),
            observed=round_half_up(growth_factor, 4),
            expected=f"concat('{manifests.MIN_GROWTH_FACTOR} to {manifests.MAX_GROWTH_FACTOR} times ', recorded, ' rows')",
            severity="warning",
        ),
    }
    checks_df = counts_df.join(manifest_counts_df, "name", "left").selectExpr(
        "*", "split_part(name, '::', 1) AS kind"
    )
    return checks_df.filter(
        "recorded IS NOT NULL OR kind <> 'row_count_delta'"
    ).selectExpr(
        "name",
        f"inline(array(coalesce({case_by_value('kind', result_exprs)}, {_zero_violations_expr('counted')})))",
    )


def mart_checks(star: Star) -> DataFrame:
    """Validate the encounter fact's grain, foreign keys and non-negative amounts.

    Also check that no patient has more than one current SCD2 row.
    """
    has_null_key = " OR ".join(
        f"{column} IS NULL" for column in RELATIONSHIPS["fct_encounters"]
    )
    violation_probes = {
        "fact_grain::encounter_key_unique": probes.surplus_rows_probe(
            ColumnRef("fct_encounters", "encounter_key")
        ),
        "fact_integrity::foreign_keys_not_null": probes.condition_probe(
            "fct_encounters", has_null_key
        ),
        "financials::non_negative": probes.condition_probe(
            "fct_encounters", f"least({', '.join(AMOUNT_COLUMNS)}) < 0"
        ),
        "scd2::one_current_row": probes.duplicate_values_probe(CURRENT_PATIENTS),
    }
    row_count_probes = [
        probes.rows(ColumnRef("fct_encounters", "encounter_key")),
        probes.condition_probe("landed", "true"),
    ]
    counts_df = probes.count_probes(
        ChainMap({"landed": star.landed["encounters"]}, star),
        [*row_count_probes, *violation_probes.values()],
    )
    result_exprs = {
        name: _zero_violations_expr(f"counts[{i}]")
        for i, name in enumerate(violation_probes, len(row_count_probes))
    }
    result_exprs["fact_grain::encounter_row_count"] = _check_result_expr(
        passed="counts[0] = counts[1]",
        observed="counts[0]",
        expected="concat(counts[1], ' rows, as landed')",
    )
    map_args = ", ".join(
        f"{quoted(name)}, {expr}" for name, expr in result_exprs.items()
    )
    return counts_df.selectExpr(
        f"explode(map({map_args})) AS (name, verdict)"
    ).selectExpr("name", "verdict.*")


def run_phase_checks(
    phase: str, star: Star, ingest_date: date | None = None
) -> DataFrame:
    """Return a phase's check results. 'staging' requires ``ingest_date`` and a landed manifest table."""
    if phase == "marts":
        return mart_checks(star)
    if phase != "staging" or ingest_date is None:
        raise ValueError("the phase is 'marts', or 'staging' with an ingest date")
    return staging_checks(star.landed, star.landed["ingestion_manifest"], ingest_date)


def _check_result_expr(
    passed: str, observed: str, expected: str, severity: str = "error"
) -> str:
    """Build a SQL struct of all check result columns except ``name``."""
    return (
        f"struct({status_expr(passed)} AS status, double({observed}) AS observed,"
        f" {expected} AS expected, {quoted(severity)} AS severity)"
    )


def _zero_violations_expr(violation_count: str) -> str:
    return _check_result_expr(
        passed=f"{violation_count} = 0", observed=violation_count, expected="'none'"
    )
