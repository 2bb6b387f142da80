"""Compare a DataFrame with a DuckDB query result as multisets of rows."""

from __future__ import annotations

import json
import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from visitmart.sources.folder import SCHEMAS


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match: floats within 1e-9 (relative), JSON records by value, the rest exactly."""
    actual = actual_df.toArrow()
    expected = run_sql(query, data_dir)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)


def _column_types(table: pa.Table) -> dict[str, str]:
    return {field.name: str(field.type) for field in table.schema}


def _sorted_rows(table: pa.Table) -> list[tuple]:
    if "record" in table.column_names:
        normalized_json = [
            json.dumps(json.loads(text), sort_keys=True)
            for text in table["record"].to_pylist()
        ]
        table = table.drop_columns("record").append_column(
            "record", pa.array(normalized_json, pa.string())
        )
    columns = sorted(
        table.column_names,
        key=lambda name: (pa.types.is_floating(table[name].type), name),
    )
    sorted_table = table.sort_by([(name, "ascending") for name in columns])
    return list(zip(*(sorted_table[name].to_pylist() for name in columns)))


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return found == pytest.approx(expected, rel=1e-9, nan_ok=True)
    return found == expected
