from __future__ import annotations

from collections import Counter
from fractions import Fraction

import pytest

from tests.comparison import sample_dir
from tests.llm.corpora import (
    collect_by_id,
    get_physical_plan,
    random_text,
    uses_python_udf,
    read_sample_rows,
    with_conflicting_columns,
)
from visitmart.llm.mixing import Mixture, assign_cyclic_weights
from visitmart.llm.queries import source_mix, build_default_mixture
from visitmart.operators.frames import create_small_df

SCHEMA = "doc_id bigint, text string, source string"


def words(text: str | None) -> int:
    return len((text or "").encode().split())


def expected_targets(source_sizes: Counter) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, remaining_budget = {}, Fraction(3, 2) * sum(source_sizes.values())
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source
                for source in weights
                if allocations[source] > 2 * source_sizes[source]
            ]
        ):
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_meets_targets(actual: dict, rows: list[tuple]) -> None:
    source_sizes = Counter()
    allocated_words = Counter()
    for doc_id, text, source in rows:
        source_sizes[source] += words(text)
        allocated_words[source] += actual[doc_id].taken
    targets = expected_targets(source_sizes)
    assert len(actual) == len(rows)
    for doc_id, text, source in rows:
        row = actual[doc_id]
        assert (row.size, row.source_size) == (words(text), source_sizes[source])
        assert row.target == pytest.approx(float(targets[source]))
        assert 0 <= row.taken <= 2 * row.size
        assert abs(allocated_words[source] - targets[source]) <= 0.5


@pytest.fixture(scope="module")
def uneven_rows() -> list[tuple]:
    sources = ["hot"] * 20 + ["Z", "a", "a", "é", "𝄞", "ｚ", None, ""]
    rows = [
        (doc_id, random_text(doc_id, 5 + doc_id % 40), sources[doc_id % len(sources)])
        for doc_id in range(400)
    ]
    edge_cases = [
        (None, "hot"),
        ("", "blank"),
        (" \t\x0b", "blank"),
        ("no\u00a0break \x0c two", "a"),
    ]
    edge_cases.append((random_text(0, 50_000), "hot"))
    return rows + [(1000 + i, *row) for i, row in enumerate(edge_cases)]


def test_sample_mix_meets_targets_without_python_udf(spark):
    mixed_df = source_mix(spark, sample_dir("sf0.001"))
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_sample_rows("documents")
    ]
    assert_meets_targets(collect_by_id(mixed_df), rows)
    assert not uses_python_udf(mixed_df)


def test_redistributes_excess_from_capped_sources_regardless_of_partitioning(
    spark, large_scale, uneven_rows
):
    results = []
    for session, n_partitions in ((spark, 1), (large_scale, 7)):
        docs = create_small_df(session, uneven_rows, SCHEMA).repartition(n_partitions)
        results.append(collect_by_id(build_default_mixture(docs).allot(docs)))
    assert_meets_targets(results[0], uneven_rows)
    assert results[0] == results[1]


def test_documents_are_sampled_in_hash_order_and_truncated_at_budget(spark):
    rows = [(doc_id, random_text(doc_id, 10), "only") for doc_id in range(9000)]
    docs = create_small_df(spark, rows, SCHEMA)
    mixture = Mixture(
        assign_cyclic_weights(docs, [1]), volume=2.50003, max_epochs=3, seed=5
    )
    allocated_words = [
        row.taken
        for row in mixture.allot(docs)
        .selectExpr("*", "xxhash64(5, doc_id) k")
        .orderBy("k")
        .collect()
    ]
    assert allocated_words == [30] * 4500 + [23] + [20] * 4499


def test_mix_matches_allocation_and_preserves_columns(spark, uneven_rows):
    docs = with_conflicting_columns(create_small_df(spark, uneven_rows, SCHEMA))
    mixture = build_default_mixture(docs)
    texts = {doc_id: text for doc_id, text, _ in uneven_rows}
    mixed_df = mixture.apply(docs)
    assert mixed_df.columns == [*docs.columns, "epoch"] and not uses_python_udf(
        mixed_df
    )
    assert "hashpartitioning" not in get_physical_plan(mixed_df)
    word_counts = Counter()
    truncated_counts = Counter()
    for row in mixed_df.collect():
        assert (
            texts[row.doc_id].startswith(row.text)
            and row.taken == row["with.dot"] == "mine"
        )
        word_counts[row.doc_id] += words(row.text)
        truncated_counts[row.source] += row.text != texts[row.doc_id]
    assert word_counts == Counter(
        {row.doc_id: row.taken for row in mixture.allot(docs).collect()}
    )
    assert max(truncated_counts.values()) == 1


def test_handles_duplicate_rows_null_ids_and_unweighted_sources(spark):
    rows = [(1, "a b", "x")] * 3 + [
        (None, "c d", "x"),
        (2, "e f g h", "y"),
        (3, "i j k l", "z"),
    ]
    weights_df = create_small_df(
        spark,
        [("x", 1.0), ("x", 2.0), ("y", None), ("absent", 9.0)],
        "source string, weight double",
    )
    allocation_df = Mixture(weights_df, volume=5 / 16).allot(
        create_small_df(spark, rows, SCHEMA)
    )
    assert sorted((row.source, row.taken) for row in allocation_df.collect()) == [
        *[("x", n_words) for n_words in (0, 1, 2, 2)],
        ("y", 0),
        ("z", 0),
    ]


def test_allocation_is_capped_at_max_epochs(spark):
    docs = create_small_df(spark, [(1, "a b", "x"), (2, "c", "y")], SCHEMA)
    allocations = collect_by_id(
        Mixture(assign_cyclic_weights(docs, [1]), volume=10, max_epochs=2).allot(docs)
    )
    assert (allocations[1].taken, allocations[2].taken) == (4, 2)


def test_empty_input_returns_no_rows(spark):
    docs = create_small_df(spark, [], SCHEMA)
    assert build_default_mixture(docs).apply(docs).count() == 0
