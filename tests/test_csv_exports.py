"""Test CSV parsing against Python's ``csv`` module. All exports are synthetic."""

from __future__ import annotations

import csv
import io

import pyarrow.parquet as pq
import pytest

from tests.comparison import sample_dir
from tests.rows import make_df, to_sorted_tuples, to_records, collect_tuples
from visitmart.sources.csv_exports import (
    LAYOUTS,
    ExportFolder,
    ExportTable,
    CsvLayout,
    import_exports,
    normalize,
)
from visitmart.sources.entity_files import EntityFiles

EXPORT = {
    "patients.csv": '\ufeffGENDER,NOTE,Id,BIRTHDATE\r\nF,"two\r\nlines, ""quoted""",p1,2015-04-01\r\n,C:\\,p2,\r\n',
    "organizations.csv": 'Id,NAME,CITY,STATE\no1,"The ""Ñ"" Clinic, East"," Oldtown ",""\n',
    "providers.csv": "id,Organization\nd1,o1\n,\n",
    "encounters.csv": (
        "Id,PATIENT,PROVIDER,ORGANIZATION,START,STOP,BASE_ENCOUNTER_COST\n"
        "e1,p1,d1,o1,2026-03-01T09:00:00Z,2026-03-01T09:45:00Z,120.50\n"
        "e2,p2,d1,o1,2026-03-02T09:00:00Z,,\n"
        "e2,,d1,o1,,,NaN"
    ),
}
_ENCOUNTER_FOREIGN_KEYS = ("PRV-SYN-d1", "CLN-SYN-o1", "PAY-SYN-UNKNOWN")
_ENCOUNTER_DEFAULTS = (60, "encounter", "completed")
EXPECTED_NORMALIZED = {
    "patients": [
        ("PAT-SYN-p1", "2015-04-01", "F", "2015-04-01T00:00:00"),
        ("PAT-SYN-p2", None, None, None),
    ],
    "clinics": [
        ("CLN-SYN-o1", 'The "Ñ" Clinic, East', " Oldtown ", None, "America/New_York")
    ],
    "providers": [
        ("PRV-SYN-d1", "CLN-SYN-o1", "GENERAL PRACTICE", "synthea_source", 32, True),
        (None, "CLN-SYN-", "GENERAL PRACTICE", "synthea_source", 32, True),
    ],
    "encounters": [
        (
            "ENC-SYN-e1",
            "PAT-SYN-p1",
            *_ENCOUNTER_FOREIGN_KEYS,
            "2026-03-01T09:00:00+00:00",
            "2026-03-01T09:45:00+00:00",
            *_ENCOUNTER_DEFAULTS,
            120.5,
        ),
        (
            "ENC-SYN-e2",
            "PAT-SYN-p2",
            *_ENCOUNTER_FOREIGN_KEYS,
            "2026-03-02T09:00:00+00:00",
            None,
            *_ENCOUNTER_DEFAULTS,
            0.0,
        ),
        (
            "ENC-SYN-e2",
            None,
            *_ENCOUNTER_FOREIGN_KEYS,
            None,
            None,
            *_ENCOUNTER_DEFAULTS,
            None,
        ),
    ],
}
EDGE_CASE_FILES = [
    ("organizations.csv", ""),
    ("organizations.csv", "id,NAME,CITY,STATE\nwrong case,,,\n"),
    (
        "organizations.csv",
        '"Id","NAME",CITY,STATE\n\n,,,\no2,5" disk,"ends with \\","""",extra\no3,short\n\n',
    ),
    (
        "organizations.csv",
        'Id,NAME,CITY,STATE\no4,"' + 'long, ""text""\n' * 5000 + '",,\n',
    ),
    ("Organizations.csv", "Id,NAME,CITY,STATE\nanother file name,,,\n"),
]


def make_export_table(spark, files) -> ExportTable:
    rows = to_records(
        "csv_exports", *((file_id, 0, *file) for file_id, file in enumerate(files))
    )
    return ExportTable(make_df(spark, "csv_exports", rows))


def parse_reference_cells(files, layout: CsvLayout) -> list[tuple]:
    cells = []
    for name, content in files:
        reader = csv.DictReader(io.StringIO(content.lstrip("\ufeff"), newline=""))
        reader.fieldnames = [
            column.upper() if layout.any_case else column
            for column in reader.fieldnames or ()
        ]
        if name == layout.file_name and set(layout.required) <= set(reader.fieldnames):
            cells += [
                tuple(row.get(column) or None for column in layout.columns)
                for row in reader
            ]
    return cells


@pytest.mark.parametrize("layout", LAYOUTS, ids=lambda layout: layout.file_name)
def test_parsed_cells_match_python_csv_reader(spark, layout):
    sample_rows = pq.read_table(
        f"{sample_dir('sf0.01')}/csv_exports.parquet"
    ).to_pylist()
    files = [
        *((row["file_name"], row["content"]) for row in sample_rows),
        *EXPORT.items(),
        *EDGE_CASE_FILES,
    ]
    assert collect_tuples(
        make_export_table(spark, files).cells(layout)
    ) == to_sorted_tuples(parse_reference_cells(files, layout))


@pytest.mark.parametrize("layout", LAYOUTS, ids=lambda layout: layout.file_name)
def test_folder_and_table_sources_normalize_to_same_records(spark, tmp_path, layout):
    (tmp_path / layout.file_name).write_bytes(EXPORT[layout.file_name].encode())
    for exports in (
        ExportFolder(spark, str(tmp_path)),
        make_export_table(spark, EXPORT.items()),
    ):
        assert (
            collect_tuples(normalize(exports, layout))
            == EXPECTED_NORMALIZED[layout.entity.name]
        )


def test_import_reports_counts_and_overwrites_previous_output(spark, tmp_path):
    counts_df = import_exports(
        spark,
        make_export_table(spark, [*EXPORT.items(), *EDGE_CASE_FILES]),
        str(tmp_path),
    )
    expected = [
        ("clinics", 5, 2, 5, 4),
        ("encounters", 1, 0, 3, 2),
        ("patients", 1, 0, 2, 2),
        ("providers", 1, 0, 2, 1),
    ]
    assert collect_tuples(counts_df) == expected
    assert (
        collect_tuples(EntityFiles(spark, str(tmp_path)).read("clinical", "encounters"))
        == EXPECTED_NORMALIZED["encounters"]
    )

    empty_import_counts_df = import_exports(
        spark, make_export_table(spark, []), str(tmp_path)
    )
    assert collect_tuples(empty_import_counts_df) == [
        (entity, 0, 0, 0, 0) for entity, *_ in expected
    ]


@pytest.mark.parametrize("line_breaks_in_cells", [True, False])
def test_glob_parses_each_file_with_its_own_header(
    spark, tmp_path, line_breaks_in_cells
):
    contents = [
        "Id,BIRTHDATE,GENDER\np1,2015-04-01,F\n",
        "GENDER,BIRTHDATE,Id\nM,2016-05-02,p2\n",
        "Id\np3\n",
        "",
    ]
    for site_id, content in enumerate(contents):
        (tmp_path / f"site{site_id}").mkdir()
        (tmp_path / f"site{site_id}" / "patients.csv").write_text(content)
    exports = ExportFolder(spark, f"{tmp_path}/site*", line_breaks_in_cells)
    assert collect_tuples(exports.cells(LAYOUTS[0])) == [
        ("p1", "2015-04-01", "F"),
        ("p2", "2016-05-02", "M"),
    ]
    assert [accepted for _, accepted in collect_tuples(exports.files(LAYOUTS[0]))] == [
        True,
        True,
        False,
        False,
    ]
