from __future__ import annotations

import json
from datetime import date

import pytest

from tests.rows import make_df, to_sorted_tuples, make_valid_records, collect_tuples
from visitmart.entities import CLAIMS, REFERRALS
from visitmart.sources.delivery import from_entity_files
from visitmart.sources.entity_files import EntityFiles


@pytest.fixture
def files(spark, tmp_path):
    return EntityFiles(spark, str(tmp_path / "source files"))


def test_reads_json_arrays_and_json_lines_from_same_directory(files):
    first, second = make_valid_records()["referrals"]
    edge_case = first | {"source_channel": '[東\n"x" ' * 300, "referral_date": ""}
    contents = {
        "an array.json": json.dumps([first, edge_case], indent=2, ensure_ascii=False),
        "empty.json": "[]",
        "lines.json": f"{json.dumps(second)}\n\n{json.dumps(first)}\n",
    }
    for name, text in contents.items():
        (files.root / "crm" / "referrals" / name).write_text(text)

    expected = to_sorted_tuples([first, edge_case, second, first])
    assert collect_tuples(files.read("crm", "referrals")) == expected
    assert (
        to_sorted_tuples(
            json.loads(row.record) for row in files.read_text(REFERRALS).collect()
        )
        == expected
    )


def test_reads_single_file_entity_until_overwritten(spark, files):
    claims = make_valid_records()["claims"]
    (files.root / "finance" / "claims.json").write_text(json.dumps(claims))
    assert collect_tuples(files.read("finance", "claims")) == to_sorted_tuples(claims)
    for rows in (claims[:3], claims[3:]):
        files.write(CLAIMS, make_df(spark, "claims", rows))
    assert collect_tuples(files.read("finance", "claims")) == to_sorted_tuples(
        claims[3:]
    )


def test_missing_unknown_and_malformed_entities_fail(files):
    with pytest.raises(ValueError, match="unknown entity"):
        files.read("crm", "leads")
    with pytest.raises(FileNotFoundError):
        files.read("crm", "referrals")
    with pytest.raises(FileNotFoundError, match="lacks patients, providers"):
        from_entity_files(files)([date(2026, 8, 10)])

    # Synthetic JSON array, intentionally truncated.
    (files.root / "crm" / "referrals.json").write_text(
        '[{"referral_id": "R1"}, {"referral'
    )
    for df in (files.read("crm", "referrals"), files.read_text(REFERRALS)):
        with pytest.raises(Exception, match="MALFORMED_RECORD"):
            df.collect()
