from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import groupby

import pytest

from tests.comparison import sample_dir
from tests.llm.corpora import (
    documents,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from visitmart.llm.pieces import split_into_fixed_chunks, find_candidate_chunks
from visitmart.llm.queries import suffix_array_dedup
from visitmart.llm.suffix_array import rank_suffixes, remove_repeated_bytes


def brute_force_dedup(texts: dict[int, str | None], length: int) -> dict[int, tuple]:
    """Return (byte count, removed byte count, removed span count, remaining bytes) for each document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = (
            len(data),
            sum(removal_mask),
            sum(is_removed for is_removed, _ in groupby(removal_mask)),
            remaining_bytes,
        )
    return results


def make_edge_case_texts() -> dict[int, str | None]:
    rng = random.Random(0)
    passage = random_text(1, 60)
    long_text = random_text(2, 12_000)
    min_length_text = "".join(rng.choices("0123456789", k=100))
    texts = [
        None,
        "",
        "short",
        min_length_text[:99],
        min_length_text,
        min_length_text,
        min_length_text[1:] + "x",
        "é" + passage,
        "©" + passage + "è",
    ]
    texts += [
        passage + "é",
        "a" * 40_000,
        "ab" * 300,
        "a" * 101,
        random_text(3, 9) * 30,
    ]
    texts += [long_text, long_text[5:60_000] + long_text[60_001:]]
    texts += [
        f"{random_text(seed, 3)} {passage} {random_text(-seed - 500, 2)}"
        for seed in range(10, 110)
    ]
    texts += ["".join(rng.choices(["a" * 37, "b" * 29, "c"], k=60)) for _ in range(20)]
    cross_doc_text = random_text(4, 24)
    return {
        5 - 2 * i: text
        for i, text in enumerate(
            [cross_doc_text[80:], cross_doc_text[:80], cross_doc_text, *texts]
        )
    }


def test_sample_matches_brute_force(spark):
    expected = brute_force_dedup(
        {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}, 100
    )
    actual = {
        doc_id: tuple(values)
        for doc_id, *values in suffix_array_dedup(
            spark, sample_dir("sf0.001")
        ).collect()
    }
    assert actual == {
        doc_id: (*counts, hashlib.sha256(remaining_bytes).hexdigest())
        for doc_id, (*counts, remaining_bytes) in expected.items()
    }


@pytest.mark.parametrize(
    ("length", "seed_bytes", "thin_out"),
    [(100, 32, True), (100, 32, False), (37, 5, True), (10, 3, True), (1, 1, True)],
)
def test_edge_cases_match_brute_force(
    side_by_side, large_scale, length, seed_bytes, thin_out
):
    def assert_matches_brute_force(
        length: int, seed_bytes: int, thin_out: bool
    ) -> None:
        docs = documents(large_scale, make_edge_case_texts().items())
        rows = remove_repeated_bytes(
            docs, length, seed_bytes=seed_bytes, thin_out=thin_out
        ).collect()
        actual = {
            row.doc_id: (row.n_bytes, row.n_removed, len(row.spans), row.kept)
            for row in rows
        }
        assert actual == brute_force_dedup(make_edge_case_texts(), length)
        assert not any("\ufffd" in (row.text or "") for row in rows)

    side_by_side(assert_matches_brute_force)


def test_ranks_follow_lexicographic_suffix_order(spark):
    text = "mississippi missouri mississauga " * 2
    bytes_df = documents(spark, [(1, text)]).selectExpr(
        "doc_id AS doc", "binary(text) AS bytes"
    )
    ranked_rows = (
        rank_suffixes(split_into_fixed_chunks(bytes_df, 6), depth=6, seed_bytes=2)
        .orderBy("rank", "start")
        .collect()
    )
    prefixes = {start: text[start : start + 6] for start in range(len(text) - 5)}
    duplicate_offsets = [
        start
        for start, prefix in prefixes.items()
        if Counter(prefixes.values())[prefix] > 1
    ]
    assert [row.start for row in ranked_rows] == sorted(
        duplicate_offsets, key=prefixes.get
    )
    assert len({row.rank for row in ranked_rows}) == len(
        {prefixes[start] for start in duplicate_offsets}
    )


def test_chunks_are_independent_of_row_order_within_partition(spark):
    rows = [
        (doc_id, random_text(doc_id % 5, 3000) + random_text(doc_id + 10, 5))
        for doc_id in range(10)
    ]
    results = []
    for ordered_rows in (rows, rows[::-1]):
        bytes_df = (
            documents(spark, ordered_rows)
            .coalesce(1)
            .selectExpr("doc_id AS doc", "binary(text) AS bytes")
        )
        _, duplicate_dfs = find_candidate_chunks(bytes_df, 32)
        results.append(sorted(duplicate_dfs[0].collect()))
    assert results[0] == results[1] != []


def test_handles_many_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = random_text(1, 25)
    docs = with_conflicting_columns(
        documents(spark, [(3, text)] * 300 + [(None, text + "!"), (None, None)])
    )
    rows = remove_repeated_bytes(docs).collect()
    actual = Counter((row.doc_id, row.text) for row in rows)
    assert actual == {(3, text): 1, (3, ""): 299, (None, "!"): 1, (None, None): 1}
    assert all(
        row.bytes == row.start == "mine" and isinstance(row.spans, list) for row in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []
