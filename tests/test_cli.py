from __future__ import annotations

import json

import pytest

from tests.rows import make_valid_records, collect_tuples, write_input_tables
from tests.test_csv_exports import EXPORT
from visitmart.cli import main
from visitmart.entities import ENTITIES


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that replaces ``@`` with the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()], spark
    )


def test_pipeline_steps_run_individually(run, tmp_path, capsys):
    records = make_valid_records()
    records["claims"][0]["billed_amount"] = -1.0
    for entity in ENTITIES:
        (tmp_path / entity.source).mkdir(exist_ok=True)
        (tmp_path / entity.source / f"{entity.name}.json").write_text(
            json.dumps(records[entity.name], indent=2)
        )

    assert run("ingest --date 2026-08-10 --lake @/lake --json @") == 0
    assert run("ingest --date 2026-08-10 --lake @/lake --json @") == 1
    assert run("purge --lake @/lake --cut-off 2025-09-14 --holding @/holding") == 0
    assert run("verify --date 2026-08-10 --lake @/lake") == 0
    assert run("load --date 2026-08-10 --lake @/lake --landing @/landing") == 0
    assert (
        run(
            "check staging --date 2026-08-10 --landing @/landing --report @/staging.json"
        )
        == 0
    )
    assert run("build --landing @/landing --warehouse @/warehouse") == 0
    assert (
        run(
            "check models --landing @/landing --warehouse @/warehouse --report @/models.json"
        )
        == 0
    )
    assert (
        run(
            "check marts --landing @/landing --warehouse @/warehouse --report @/marts.json"
        )
        == 1
    )
    assert json.loads((tmp_path / "marts.json").read_text())["failed_error_checks"] == 1

    assert (
        run(
            "report outstanding_amount --warehouse @/warehouse --by payer_type --where month_start=2026-03-01"
        )
        == 0
    )
    assert "|commercial|335.00" in capsys.readouterr().out


def test_builds_warehouse_from_csv_export_only(run, spark, tmp_path):
    for name, content in EXPORT.items():
        (tmp_path / name).write_bytes(content.encode())
    assert run("refresh-csv --date 2026-08-10 --root @/out --exports @") == 1
    assert (
        run(
            "refresh-csv --date 2026-08-10 --root @/out --exports @ --max-lost-share 0.7"
        )
        == 0
    )
    assert (
        run(
            "report completed_care_hours billed_amount --warehouse @/out/warehouse --by sex --save @/result"
        )
        == 0
    )
    assert collect_tuples(spark.read.parquet(str(tmp_path / "result"))) == [
        ("F", 0.75, 120.5)
    ]


def test_runs_predefined_query_by_name(run, tmp_path, capsys):
    write_input_tables(tmp_path, make_valid_records())
    assert run("query referrals_by_channel --data @") == 0
    assert "|web           |2        |1 " in capsys.readouterr().out
    with pytest.raises(SystemExit):
        run("query --help")
    assert "dim_payer: The payer dimension." in capsys.readouterr().out
