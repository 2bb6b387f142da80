"""Compare each query that has a SQL equivalent with its reference SQL on sample, faulty and empty tables."""

from __future__ import annotations

import pytest

from tests.comparison import run_sql, sample_dir
from tests.odd_rows import generate_edge_case_tables
from tests.rows import write_input_tables
from visitmart.analytics.queries import approx_patients_served
from visitmart.catalog import discover_queries
from visitmart.expected import expected_sql, statement_files

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name in statement_files()
}

INPUTS = ("sample", "faulty", "empty")


@pytest.fixture(scope="module")
def inputs(spark, large_scale, tmp_path_factory):
    return {
        "sample": (spark, sample_dir("sf0.001")),
        "faulty": (
            large_scale,
            write_input_tables(
                tmp_path_factory.mktemp("faulty"), generate_edge_case_tables(seed=7)
            ),
        ),
        "empty": (spark, write_input_tables(tmp_path_factory.mktemp("empty"), {})),
    }


@pytest.mark.parametrize("tables", INPUTS)
def test_patient_estimates_are_close_to_exact_counts(inputs, tables):
    session, data_dir = inputs[tables]
    exact_counts = [
        tuple(row.values())
        for row in run_sql(expected_sql("exact_patients_served"), data_dir).to_pylist()
    ]
    estimates = {
        tuple(group_key): patient_count
        for *group_key, patient_count in approx_patients_served(
            session, data_dir
        ).collect()
    }
    assert len(estimates) == len(exact_counts)
    for *group_key, patient_count in exact_counts:
        assert estimates[tuple(group_key)] == pytest.approx(
            patient_count, rel=0.05, abs=3
        )
