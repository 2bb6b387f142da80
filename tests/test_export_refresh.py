"""Test warehouse refreshes from CSV exports. All exports are synthetic."""

from __future__ import annotations

import json
from datetime import date

import pytest
from tests.rows import make_df, to_records, collect_tuples
from tests.test_csv_exports import EXPORT, make_export_table
from visitmart.entities import PAYERS
from visitmart.plans.csv_refresh import ExportRefresh
from visitmart.plans.refresh import get_published_warehouse
from visitmart.sources.supplements import Supplements

DAY = date(2026, 8, 10)
HEADER = "Id,PATIENT,PROVIDER,ORGANIZATION,START,STOP\n"


def make_export_with_visits(*patient_ids: str) -> dict[str, str]:
    encounter_lines = "".join(
        f"e{i},{patient_id},d1,o1,2026-03-01T09:00:00Z,\n"
        for i, patient_id in enumerate(patient_ids)
    )
    return EXPORT | {
        "providers.csv": "id\nd1\n",
        "encounters.csv": HEADER + encounter_lines,
    }


def test_invalid_exports_leave_warehouse_unchanged_and_corrected_exports_overwrite_it(
    spark, tmp_path
):
    def run_refresh(
        files: dict[str, str], overwrite: bool = True
    ) -> tuple[list[str], int, list[tuple]]:
        refresh = ExportRefresh(
            spark,
            str(tmp_path),
            DAY,
            make_export_table(spark, files.items()),
            overwrite=overwrite,
        )
        failed_stages = [
            stage.stage for stage in refresh.advance() if stage.status == "fail"
        ]
        published_count = (
            get_published_warehouse(spark, str(tmp_path)).star["fct_encounters"].count()
        )
        return failed_stages, published_count, collect_tuples(refresh.rejected_files())

    assert run_refresh(make_export_with_visits("p1", "p2")) == ([], 2, [])
    renamed_column_export = make_export_with_visits("p1") | {
        "patients.csv": EXPORT["patients.csv"].replace("GENDER", "SEX")
    }
    assert run_refresh(renamed_column_export) == (
        ["import_exports"],
        2,
        [("patients", "0")],
    )
    assert run_refresh(make_export_with_visits("p1", "unknown")) == (
        ["quarantine"],
        2,
        [],
    )

    corrected_export = make_export_with_visits("p1", "p2", "p1")
    assert run_refresh(corrected_export, overwrite=False) == (
        ["ingest_snapshot"],
        2,
        [],
    )
    assert (
        run_refresh(corrected_export)
        == run_refresh(corrected_export, overwrite=False)
        == ([], 3, [])
    )


def test_supplements_accept_only_well_formed_json_arrays(spark):
    valid_json = json.dumps([{"payer_id": "Y1", "extra": "N/A"}], indent=1)
    # Synthetic payloads; all but the first two are intentionally invalid.
    contents = [
        valid_json,
        "[]",
        valid_json[:-1],
        valid_json[:12],
        valid_json + valid_json,
        '{"payer_id": "Y2"}',
        "null",
        "",
    ]
    rows = to_records(
        "export_supplements",
        *((file_id, 0, "payers", text) for file_id, text in enumerate(contents)),
    )
    supplements = Supplements(make_df(spark, "export_supplements", rows))
    assert collect_tuples(supplements.files(PAYERS).filter("accepted"), "file") == [
        ("0",),
        ("1",),
    ]
    assert collect_tuples(supplements.records(PAYERS)) == [
        ('{"payer_id":"Y1","extra":"N/A"}',)
    ]
