from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.corpora import read_sample_rows, with_conflicting_columns
from visitmart.operators.frames import create_small_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Synthetic email address for testing.
ADDRESS = "made.up@mail.example.com"


def words(rows) -> int:
    return sum(len(row.text.encode().split()) for row in rows)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rows = [tuple(row.values()) for row in read_sample_rows("documents")]
    longest_doc = max(rows, key=lambda row: len(row[1]))
    edge_cases = [
        (1000, None, None, None, None),
        (1001, "", "en", "src0", 0),
        (1002, "12345 !!!", "en", "src0", 9),
        (1003, longest_doc[1] + " the", *longest_doc[2:]),
        (None, f"the and of the {ADDRESS}", None, None, None),
        *[(1005, "it is for the one that was with this", "en", "src0", 1)] * 2,
    ]
    docs = with_conflicting_columns(create_small_df(spark, rows + edge_cases, SCHEMA))
    input_columns, stage_outputs = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(docs.collect())
    filtered, deduplicated, pseudonymized, mixed, encoded = stage_outputs

    assert {row.doc_id for row in filtered} & {1000, 1001, 1002, 1003} == {1003}
    assert len(filtered) >= 0.98 * len(rows)
    doc_ids = [row.doc_id for row in deduplicated]
    assert 1003 not in doc_ids and doc_ids.count(1005) == 1
    assert len({row.text for row in deduplicated}) == len(doc_ids) > 0.8 * len(rows)
    assert len(pseudonymized) == len(deduplicated) and not any(
        ADDRESS in row.text for row in pseudonymized
    )
    assert words(mixed) == pytest.approx(1.5 * words(pseudonymized), abs=11)
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert len(encoded) == len(mixed) and all(
        row.decodes_to_text and row.n_tokens for row in encoded
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_small_df(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
