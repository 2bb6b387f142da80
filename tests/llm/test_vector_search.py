from __future__ import annotations

import math
from itertools import product

import duckdb
import numpy as np
import pytest

from tests.comparison import sample_dir
from tests.llm.corpora import (
    get_physical_plan,
    read_sample_rows,
    vectors,
    with_conflicting_columns,
)
from visitmart.llm.cover_tree import (
    build_cover_tree,
    descend_together,
    top_inner_products,
)
from visitmart.llm.hnsw import build_index, measure_recall, nearest_neighbours
from visitmart.llm.queries import (
    TOP_INNER_PRODUCTS_SQL,
    approximate_neighbours,
    exact_top_k,
)
from visitmart.llm.vectors import (
    BLOCKS_PER_BATCH,
    VectorBlock,
    BlockTable,
    iter_block_batches,
)

INVALID_VECTORS = [
    (200, None),
    (300, [1.0, None]),
    (400, [math.nan, 1.0]),
    (500, [1.0, -math.inf]),
    (600, []),
]


def brute_force_top_k(
    points: dict[int, list], query_ids, k: int, score_fn, highest_first: bool
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scored = [
            (vec_id, score_fn(points[query_id], points[vec_id]))
            for vec_id in sorted(points)
            if vec_id != query_id
        ]
        top_k = sorted(scored, key=lambda pair: pair[1], reverse=highest_first)[:k]
        results += [(query_id, rank, *pair) for rank, pair in enumerate(top_k, 1)]
    return results


def inner_product(a: list, b: list) -> int:
    return sum(x * y for x, y in zip(a, b))


def collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def make_clustered_vectors(count: int, dims: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    return rng.normal(size=(20, dims))[
        rng.integers(20, size=count)
    ] + 0.05 * rng.normal(size=(count, dims))


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("vectors")
    valid_vectors = [
        (0, [0.5, -0.001]),
        (1, [3.0, 4.0]),
        (2, [3.0, 4.0]),
        (100, [0.0, 0.0]),
        (7, [1.0, 2.0, 3.0]),
    ]
    with_conflicting_columns(vectors(spark, valid_vectors + INVALID_VECTORS)).coalesce(
        1
    ).write.parquet(f"{data_dir}/embeddings.parquet")
    return str(data_dir)


def test_exact_search_matches_reference_sql(spark, odd_folder):
    for data_dir, glob_suffix in (
        (sample_dir("sf0.1"), ""),
        (odd_folder, "/*.parquet"),
    ):
        with duckdb.connect() as connection:
            connection.execute(
                f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet{glob_suffix}'"
            )
            expected = sorted(connection.sql(TOP_INNER_PRODUCTS_SQL).fetchall())
        assert expected and collect_sorted(exact_top_k(spark, data_dir)) == expected


def test_batches_cover_each_block_pair_once_without_broadcast(spark):
    query_blocks, data_blocks = (
        BlockTable(spark.range(n).selectExpr("2 + id div 99 AS dims", "id AS block"), n)
        for n in (11, 53)
    )
    all_pairs = []
    for batch_df in iter_block_batches(query_blocks, data_blocks):
        assert "Cartesian" not in get_physical_plan(
            batch_df
        ) and "Broadcast" not in get_physical_plan(batch_df)
        pairs = collect_sorted(batch_df.select("queries.block", "data.block"))
        assert len({query_block for query_block, _ in pairs}) <= BLOCKS_PER_BATCH
        all_pairs += pairs
    assert all_pairs == list(product(range(11), range(53)))


def test_exact_search_matches_brute_force_across_batches(spark):
    points = dict(
        enumerate(np.random.default_rng(2).integers(-9, 10, size=(180, 3)).tolist())
    )
    vectors_df = vectors(spark, points.items(), "bigint")
    result_df = top_inner_products(vectors_df, vectors_df, k=3, block_rows=10)
    assert collect_sorted(result_df) == brute_force_top_k(
        points, points, 3, inner_product, highest_first=True
    )


@pytest.mark.parametrize("scale", [1, 300_000_001])
def test_exact_search_breaks_ties_across_blocks_by_id(large_scale, scale):
    rng = np.random.default_rng(0)
    points = dict(enumerate((rng.integers(-2, 3, size=(600, 4)) * scale).tolist()))
    points |= {vec_id: [2 * scale] * 4 for vec_id in range(0, 600, 3)} | {7: [0] * 4}
    vectors_df = vectors(
        large_scale, [*points.items(), *points.items(), (None, [9] * 4)], "bigint"
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 7 = 0"), vectors_df, k=6, block_rows=100
    )
    assert collect_sorted(result_df) == brute_force_top_k(
        points, range(0, 600, 7), 6, inner_product, highest_first=True
    )


def test_cover_tree_covers_all_points_and_prunes_clustered_data():
    points = make_clustered_vectors(3000, 16)
    tree = build_cover_tree(points)
    subtree_points = [[point] for point in tree["centre"]]
    for node in reversed(range(len(subtree_points))):
        children = range(*tree["first_child"][node : node + 2])
        subtree_points[node] = [
            point for child in children for point in subtree_points[child]
        ] or subtree_points[node]
        max_distance = np.linalg.norm(
            points[subtree_points[node]] - points[tree["centre"][node]], axis=1
        ).max()
        assert max_distance == pytest.approx(tree["radius"][node])
    assert sorted(subtree_points[0]) == list(range(len(points)))

    query_block, data_block = (
        VectorBlock(matrix, None, None, build_cover_tree(matrix))
        for matrix in (points[:300], points)
    )
    results = list(descend_together(query_block, data_block, k=5))
    assert sorted(query for query, _, _ in results) == list(range(300))
    assert all(
        set(candidates) == set(np.argsort(points @ points[query])[-5:])
        for query, candidates, _ in results
    )


def test_approximate_search_has_high_recall_on_sample_data(spark):
    points = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_rows("embeddings", "sf0.1")
    }
    expected = brute_force_top_k(
        points, range(0, len(points), 100), 10, math.dist, highest_first=False
    )
    actual = collect_sorted(approximate_neighbours(spark, sample_dir("sf0.1")))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        score == pytest.approx(math.dist(points[a], points[b]), rel=1e-14)
        for a, _, b, score in actual
    )
    assert len(
        {(a, b) for a, _, b, _ in actual} & {(a, b) for a, _, b, _ in expected}
    ) >= 0.95 * len(expected)


def test_saved_index_is_complete_and_has_high_recall_with_clusters_and_duplicates(
    large_scale, tmp_path
):
    points = make_clustered_vectors(6000, 24)
    points[::3] = points[0]
    vectors_df = vectors(large_scale, enumerate(points.tolist()), "double")
    build_index(vectors_df, str(tmp_path / "index"), shard_rows=2000)
    index = BlockTable.load(large_scale, str(tmp_path / "index"))
    shards = index.rows.collect()
    assert (
        sorted(vec_id for shard in shards for vec_id in shard.ids) == list(range(6000))
        and index.count == 3
    )
    for shard in shards:
        assert len(shard.layer_sizes) > 1 and len(shard.neighbours) == np.dot(
            shard.layer_sizes, shard.layer_degrees
        )
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    result_df = nearest_neighbours(queries_df, index, k=10, beam_width=32)
    assert measure_recall(result_df, queries_df, index, k=10) >= 0.95
    assert measure_recall(
        result_df.filter("rank <= 5"), queries_df, index, k=10
    ) == pytest.approx(0.5, abs=0.02)


def test_approximate_search_returns_all_candidates_when_fewer_than_k(spark, odd_folder):
    distance = pytest.approx(math.dist([0.5, np.float32(-0.001)], [3, 4]))
    assert collect_sorted(approximate_neighbours(spark, odd_folder)) == [
        (0, 1, 1, distance),
        (0, 2, 2, distance),
    ]


def test_handles_duplicate_ids_and_extreme_magnitudes(spark):
    rows = [
        (1, [2.0**-100]),
        (1, [5.0]),
        (2, [2.0**-99]),
        (2, [2.0**-99]),
        (3, [2.0**120]),
        (None, [1.0]),
    ]
    vectors_df = vectors(spark, rows)
    result_df = nearest_neighbours(
        vectors_df.filter("vec_id = 1"), build_index(vectors_df), k=5, exclude_own=False
    )
    assert collect_sorted(result_df) == [
        (1, 1, 1, 0),
        (1, 2, 2, 2.0**-100),
        (1, 3, 3, 2.0**120),
    ]


def test_empty_queries_or_data_return_no_rows(spark):
    non_empty_df = vectors(spark, [(1, [1.0]), (2, [2.0])])
    empty_df = vectors(spark, [])
    for queries_df, vectors_df in ((non_empty_df, empty_df), (empty_df, non_empty_df)):
        assert top_inner_products(queries_df, vectors_df, 3).collect() == []
        assert (
            nearest_neighbours(queries_df, build_index(vectors_df), 3).collect() == []
        )
