"""Approximate nearest neighbour search by Euclidean distance, with one HNSW graph per shard.

Implements Malkov and Yashunin, "Efficient and Robust Approximate Nearest Neighbor Search
Using Hierarchical Navigable Small World Graphs" (2016). Inserts and queries are processed
in batches that traverse the graph in lockstep, so that they can be vectorized with NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from visitmart.llm.vectors import (
    Arrays,
    VectorBlock,
    BlockTable,
    index_blocks,
    search_blocks,
    select_valid_vectors,
)

_GRAPH_TYPES = {"layer_sizes": "int", "layer_degrees": "int", "neighbours": "int"}
_BATCH_SIZE = 256
_NO_NODE = -1

# Each beam entry is packed into one integer that sorts by distance. From high to low bits: the upper
# bits of the squared distance as a double, the node id, and a flag set once the node has been expanded.
_NODE_BITS = 23
_LOW_BITS_MASK = (1 << _NODE_BITS + 1) - 1
_EMPTY_ENTRY = np.iinfo(np.int64).max


def build_index(
    vectors: DataFrame,
    path: str | None = None,
    *,
    shard_rows: int = 16_384,
    degree: int = 16,
    beam_width: int = 64,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> BlockTable:
    """Build and save a sharded HNSW index, in a new directory at ``path`` if given. Reload it with ``BlockTable.load``.

    Layer l of a shard contains its first ``layer_sizes[l]`` points. ``neighbours`` stores ``layer_degrees[l]``
    node ids per point, padded with -1, layer by layer from the base layer, which has twice the ``degree``.
    Zero vectors are skipped, in addition to the rows that ``visitmart.llm.vectors`` excludes.
    """
    if not 2 <= degree <= beam_width or shard_rows > 1 << _NODE_BITS - 1:
        raise ValueError(
            f"degree must lie between 2 and beam_width, and shard_rows within {1 << _NODE_BITS - 1}"
        )
    build_fn = partial(build_graph, degree=degree, beam_width=beam_width)
    return index_blocks(
        _select_nonzero_vectors(vectors, id_col, vector_col),
        shard_rows,
        build_fn,
        _GRAPH_TYPES,
    ).save(path)


def nearest_neighbours(
    queries: DataFrame,
    index: BlockTable,
    k: int,
    *,
    beam_width: int = 256,
    exclude_own: bool = True,
    block_rows: int = 16_384,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top k across all shards as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the exact distance in double precision, and ties go to the smaller id. A wider beam improves
    recall. Queries are filtered the same way as indexed vectors; the result is empty if no valid queries
    remain or the index is empty.
    """
    query_blocks = index_blocks(
        _select_nonzero_vectors(queries, id_col, vector_col), block_rows
    ).save()
    search_fn = partial(search_graph, beam_width=beam_width)
    return search_blocks(
        query_blocks, index, search_fn, k, highest_first=False, exclude_own=exclude_own
    )


def measure_recall(
    results: DataFrame,
    queries: DataFrame,
    index: BlockTable,
    k: int,
    *,
    exclude_own: bool = True,
    block_rows: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> float:
    """Return recall@k of ``results`` against a brute-force search, or 1 if the ground truth is empty."""

    def brute_force_search(
        query_block: VectorBlock, shard: VectorBlock, _: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for query_idx, query in enumerate(query_block.points):
            yield query_idx, np.arange(len(shard.points)), np.linalg.norm(
                shard.points - query, axis=1
            )

    query_blocks = index_blocks(
        _select_nonzero_vectors(queries, id_col, vector_col), block_rows
    ).save()
    ground_truth = search_blocks(
        query_blocks,
        index,
        brute_force_search,
        k,
        highest_first=False,
        exclude_own=exclude_own,
    )
    joined = ground_truth.join(
        results.selectExpr("query_id", "vec_id", "true AS was_found"),
        ["query_id", "vec_id"],
        "left",
    )
    return joined.selectExpr(
        "coalesce(try_divide(count(was_found), count(*)), 1)"
    ).first()[0]


def _select_nonzero_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return select_valid_vectors(df, id_col, vector_col, "double").filter(
        "exists(vector, x -> x <> 0)"
    )


def build_graph(points: np.ndarray, degree: int, beam_width: int) -> Arrays:
    """Build an HNSW graph from randomly ordered points. Highest levels go first, so node 0 is always the entry point."""
    points = _downcast_if_lossless(points)
    levels = np.random.default_rng(0).geometric(1 - 1 / degree, len(points)) - 1
    sizes = np.cumsum(np.bincount(levels)[::-1])[::-1]
    degrees = np.where(np.arange(len(sizes)) == 0, 2 * degree, degree)
    layers = [np.full(shape, _NO_NODE, np.int32) for shape in zip(sizes, degrees)]
    num_inserted = 1
    while num_inserted < len(points):
        batch = np.arange(
            num_inserted,
            min(num_inserted + min(num_inserted // 4 + 1, _BATCH_SIZE), len(points)),
        )
        beams = _init_beams(points, points[batch])
        for links in reversed(layers):
            new_nodes = batch[batch < len(links)]
            beams = _search_layer(
                points, links, points[batch], beams, beam_width if len(new_nodes) else 1
            )
            if len(new_nodes):
                _link_new_nodes(
                    points, links, new_nodes, beams[: len(new_nodes)], degree
                )
        num_inserted += len(batch)
    neighbours = np.concatenate([links.ravel() for links in layers])
    return {"layer_sizes": sizes, "layer_degrees": degrees, "neighbours": neighbours}


def search_graph(
    query_block: VectorBlock, shard: VectorBlock, k: int, beam_width: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Descend greedily to the base layer, run a beam search on it, and yield the candidates with exact distances."""
    sizes, degrees, neighbours = (shard.index[name] for name in _GRAPH_TYPES)
    flat_layers = np.split(neighbours, np.cumsum(sizes * degrees)[:-1])
    base_layer, *upper_layers = (
        links.reshape(size, -1) for links, size in zip(flat_layers, sizes)
    )
    points = _downcast_if_lossless(shard.points)
    for start in range(0, len(query_block.points), _BATCH_SIZE):
        queries = _downcast_if_lossless(query_block.points[start : start + _BATCH_SIZE])
        beams = _init_beams(points, queries)
        for links in reversed(upper_layers):
            beams = _search_layer(points, links, queries, beams, 1)
        for query_idx, nodes in enumerate(
            _decode_node_ids(
                _search_layer(points, base_layer, queries, beams, max(beam_width, k))
            ),
            start,
        ):
            candidates = nodes[nodes != _NO_NODE]
            yield query_idx, candidates, np.linalg.norm(
                shard.points[candidates] - query_block.points[query_idx], axis=1
            )


def _downcast_if_lossless(points: np.ndarray) -> np.ndarray:
    """Downcast to float32 for speed if the cast is lossless and squared values stay within a safe range."""
    magnitudes = np.abs(points).max(axis=1)
    if (
        magnitudes.min() > 1e-9
        and magnitudes.max() < 1e15
        and ((points_f32 := points.astype(np.float32)) == points).all()
    ):
        return points_f32
    return points


def _encode_beam_entries(
    points: np.ndarray, queries: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Pack squared distances and node ids into beam entries. ``nodes`` has one row per query."""
    rows, columns = np.nonzero(nodes != _NO_NODE)
    valid_nodes = nodes[rows, columns]
    diffs = points.take(valid_nodes, axis=0) - queries.take(rows, axis=0)
    squared_distances = np.einsum("ij,ij->i", diffs, diffs).astype(np.float64)
    entries = np.full(nodes.shape, _EMPTY_ENTRY)
    entries[rows, columns] = (
        squared_distances.view(np.int64) & ~_LOW_BITS_MASK | valid_nodes << 1
    )
    return entries


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return np.where(entries == _EMPTY_ENTRY, _NO_NODE, (entries & _LOW_BITS_MASK) >> 1)


def _init_beams(points: np.ndarray, queries: np.ndarray) -> np.ndarray:
    return _encode_beam_entries(points, queries, np.zeros((len(queries), 1), int))


def _search_layer(
    points: np.ndarray,
    links: np.ndarray,
    queries: np.ndarray,
    initial_beams: np.ndarray,
    width: int,
) -> np.ndarray:
    """Run a beam search on one layer, expanding each query's nearest unexpanded node until none remain."""
    beams = np.full((len(queries), width), _EMPTY_ENTRY)
    beams[:, : initial_beams.shape[1]] = np.where(
        initial_beams == _EMPTY_ENTRY, _EMPTY_ENTRY, initial_beams & ~1
    )
    active = np.arange(len(queries))
    visited = np.zeros((len(queries), len(links) + 1), bool)
    visited[active[:, None], _decode_node_ids(beams)] = True
    while len(active):
        nearest_unexpanded = (beams[active] & 1).argmin(axis=1)
        has_unexpanded = beams[active, nearest_unexpanded] & 1 == 0
        active = active[has_unexpanded]
        nearest_unexpanded = nearest_unexpanded[has_unexpanded]
        beams[active, nearest_unexpanded] |= 1
        neighbours = links[_decode_node_ids(beams[active, nearest_unexpanded])]
        unvisited = np.where(visited[active[:, None], neighbours], _NO_NODE, neighbours)
        visited[active[:, None], neighbours] = True
        beams[active] = np.sort(
            np.hstack(
                [
                    beams[active],
                    _encode_beam_entries(points, queries[active], unvisited),
                ]
            )
        )[:, :width]
    return beams


def _link_new_nodes(
    points: np.ndarray,
    links: np.ndarray,
    new_nodes: np.ndarray,
    beams: np.ndarray,
    degree: int,
) -> None:
    """Link each new node to neighbours selected from its beam and the other new nodes, then add reverse links."""
    batch_peers = np.where(new_nodes[:, None] == new_nodes, _NO_NODE, new_nodes)
    candidates = np.sort(
        np.hstack([beams, _encode_beam_entries(points, points[new_nodes], batch_peers)])
    )[:, : beams.shape[1]]
    links[new_nodes, :degree] = selected = _select_neighbours(
        points, new_nodes, _decode_node_ids(candidates), degree
    )

    sources = np.repeat(new_nodes, degree)
    targets = selected.ravel()
    needs_reverse_link = (targets != _NO_NODE) & ~(
        links[targets] == sources[:, None]
    ).any(axis=1)
    order = np.argsort(targets[needs_reverse_link], kind="stable")
    sources = sources[needs_reverse_link][order]
    targets = targets[needs_reverse_link][order]
    unique_targets, first_indices, link_counts = np.unique(
        targets, return_index=True, return_counts=True
    )
    for count in np.unique(link_counts):
        nodes = unique_targets[link_counts == count]
        merged_links = np.hstack(
            [
                links[nodes],
                sources[first_indices[link_counts == count, None] + np.arange(count)],
            ]
        )
        links[nodes] = _select_neighbours(
            points,
            nodes,
            _decode_node_ids(
                np.sort(_encode_beam_entries(points, points[nodes], merged_links))
            ),
            links.shape[1],
        )


def _select_neighbours(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
) -> np.ndarray:
    """Apply the HNSW neighbour selection heuristic to candidates sorted by distance.

    Prefer candidates that are closer to the node than to any already selected neighbour, then fill the
    remaining slots with the nearest pruned candidates.
    """
    selected = candidates[:, :max_neighbours].copy()
    needs_pruning = (candidates[:, max_neighbours:] != _NO_NODE).any(axis=1)
    candidates = candidates[needs_pruning]
    diffs = points[candidates] - points[nodes[needs_pruning], None]
    dot_products = diffs @ diffs.transpose(0, 2, 1)
    # Candidate j is closer to candidate i than to the node if 2 <i, j> exceeds <i, i>.
    dominates = 2 * dot_products > np.einsum("bii->bi", dot_products)[:, :, None]
    pruned = candidates == _NO_NODE
    for i in range(candidates.shape[1] - 1):
        pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~pruned[:, i, None]
    selected[needs_pruning] = np.take_along_axis(
        candidates,
        np.argsort(pruned, axis=1, kind="stable")[:, :max_neighbours],
        axis=1,
    )
    return selected
