"""Uniqueness, not-null, relationship and grain tests for the warehouse tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from visitmart.functions.text import quoted_list
from visitmart.operators import probes
from visitmart.operators.frames import Tables, summarize
from visitmart.operators.probes import Probe, ColumnRef
from visitmart.operators.skew import lookup_join
from visitmart.quality.gates import CURRENT_PATIENTS, status_expr
from visitmart.warehouse.star import RELATIONSHIPS, Star


class ModelTest(NamedTuple):
    """A data test on a single column of a warehouse table."""

    model: str
    column_name: str
    test: str


_KEY_COLUMNS = {
    "dim_patient": ("patient_key",),
    "dim_provider": ("provider_key", "provider_id"),
    "dim_clinic_location": ("clinic_key", "clinic_id"),
    "dim_payer": ("payer_key", "payer_id"),
    "dim_date": ("date_key",),
    "fct_encounters": ("encounter_key", "encounter_id"),
    "fct_referrals": ("referral_key", "referral_id"),
}

MODEL_TESTS = (
    *(
        ModelTest(model, column, test)
        for model, columns in _KEY_COLUMNS.items()
        for column in columns
        for test in ("unique", "not_null")
    ),
    *(
        ModelTest("fct_encounters", column, test)
        for column in RELATIONSHIPS["fct_encounters"]
        for test in ("not_null", "relationships")
    ),
    ModelTest("fct_encounters", "encounter_id", "no_claim_fanout"),
    ModelTest("dim_patient", "patient_id", "not_null"),
    ModelTest("dim_patient", "effective_from", "not_null"),
    ModelTest("dim_patient", "patient_id", "no_multiple_current_patient_versions"),
)


def run_model_tests(models: Tables) -> DataFrame:
    """Run all tests with one scan per table and return each test's ``failures`` and ``status``."""
    counts_df = probes.count_probes(
        models, [_build_probe(test) for test in MODEL_TESTS]
    )
    stack_args = ", ".join(
        f"{quoted_list(test)}, counts[{i}]" for i, test in enumerate(MODEL_TESTS)
    )
    results_df = counts_df.selectExpr(
        f"stack({len(MODEL_TESTS)}, {stack_args}) AS (model, column_name, test, failures)"
    )
    return results_df.selectExpr("*", f"{status_expr('failures = 0')} AS status")


def find_failing_values(models: Tables) -> DataFrame:
    """Return every test's failing values and their ``failures`` counts, with one scan per table."""
    failures_df = probes.itemize_probes(
        models, {" ".join(test): _build_probe(test) for test in MODEL_TESTS}
    )
    field_exprs = (
        f"split_part(name, ' ', {position}) AS {field}"
        for position, field in enumerate(ModelTest._fields, 1)
    )
    return failures_df.selectExpr(*field_exprs, "value", "row_count AS failures")


def failing_rows(models: Star, test: ModelTest) -> DataFrame:
    """Return one row per test failure: the invalid row, or the duplicate value with its ``row_count``."""
    df, column = models[test.model], test.column_name
    match test.test:
        case "not_null":
            return df.filter(f"{column} IS NULL")
        case "relationships":
            dimension, key = RELATIONSHIPS[test.model][column]
            sample_df = models.sample(test.model)
            dimension_keys_df = (
                models[dimension].selectExpr(f"{key} AS {column}").distinct()
            )
            return lookup_join(
                df.filter(f"{column} IS NOT NULL"),
                dimension_keys_df,
                column,
                "anti",
                source=sample_df,
            )
        case "unique":
            df = df.filter(f"{column} IS NOT NULL")
        case "no_multiple_current_patient_versions":
            df = df.filter(f"is_current AND {column} IS NOT NULL")
    return summarize(df, [column], "count(*) AS row_count").filter("row_count > 1")


def _build_probe(test: ModelTest) -> Probe:
    column_ref = ColumnRef(test.model, test.column_name)
    if test.test == "relationships":
        return probes.orphans(
            column_ref,
            ColumnRef(*RELATIONSHIPS[test.model][test.column_name]),
            null_is_an_orphan=False,
        )
    return {
        "unique": probes.duplicate_values_probe(column_ref),
        "not_null": probes.null_probe(column_ref),
        "no_claim_fanout": probes.duplicate_values_probe(
            column_ref, null_is_a_value=True
        ),
        "no_multiple_current_patient_versions": probes.duplicate_values_probe(
            CURRENT_PATIENTS
        ),
    }[test.test]
