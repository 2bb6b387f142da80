from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash

from tests.comparison import sample_dir
from tests.llm.corpora import (
    collect_by_id,
    documents,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from visitmart.llm.queries import simhash_groups
from visitmart.llm.simhash import SimHash
from visitmart.operators.frames import create_small_df


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def find_near_duplicate_pairs(
    fingerprints: dict[int, int], max_distance: int = 2
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def assert_matches_brute_force(actual: dict, texts: dict) -> None:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    component_ids = reference_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert {doc_id: tuple(row) for doc_id, row in actual.items()} == {
        doc_id: (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in texts
    }


def test_sample_matches_brute_force(spark):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}
    assert_matches_brute_force(
        collect_by_id(simhash_groups(spark, sample_dir("sf0.001"))), texts
    )


def test_edge_cases_and_chained_near_duplicates_match_brute_force(large_scale):
    edge_cases = [
        None,
        "",
        " \n",
        "one",
        "One",
        "ÉÉ",
        "éé",
        "a b",
        "a\tB",
        "a b c d",
        "a\u00a0b",
        "x y z " * 30_000,
    ]
    words = random_text(1, 900).split()
    overlapping_texts = [
        " ".join(words[start : start + 800]) for start in range(0, 100, 2)
    ]
    texts = {100 - 3 * i: text for i, text in enumerate(edge_cases + overlapping_texts)}
    assert_matches_brute_force(
        collect_by_id(SimHash().components(documents(large_scale, texts.items()))),
        texts,
    )


@pytest.mark.parametrize("distance", [1, 2])
def test_splitting_oversized_buckets_preserves_connected_components(spark, distance):
    rng = random.Random(distance)
    base = rng.getrandbits(63) - 2**63
    sparse_cluster = {
        base ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(2, 4)))
        for _ in range(700)
    }
    dense_cluster = {
        ~base ^ sum(1 << bit for bit in range(0, 60, 5) if rng.random() < 0.5)
        for _ in range(400)
    }
    fingerprints = dict(enumerate(sparse_cluster | dense_cluster))
    fingerprints_df = create_small_df(
        spark, fingerprints.items(), "doc bigint, fingerprint bigint"
    )
    edges = (
        SimHash(max_distance=distance, bucket_limit=32).links(fingerprints_df).collect()
    )
    expected = reference_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )
    assert reference_components(fingerprints, edges) == expected and 1 < len(
        set(expected.values())
    ) < len(fingerprints)


def test_keeps_one_row_per_component_with_duplicate_and_null_ids(spark):
    a, b, c = (random_text(seed, 50) for seed in range(3))
    rows = [(7, a), (7, a), (9, a), (None, a), (7, b), (None, c), (None, c)]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = SimHash().deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(
        (row.text, row.doc_id, row.doc) for row in deduplicated_df.collect()
    ) == sorted([(a, 7, "mine"), (b, 7, "mine"), (c, None, "mine")])
    assert sorted(
        row.component_id or 0 for row in SimHash().components(docs).collect()
    ) == [0, 0, 7, 7, 7, 7, 7]


def test_empty_input_returns_no_rows(spark):
    assert SimHash().components(documents(spark, [])).collect() == []
