"""Exact top-k maximum inner product search by dual-tree traversal of query and data cover trees.

Uses the bounds from Curtin and Ram, "Dual-tree Fast Exact Max-Kernel Search" (2014). Pruning is effective
when vectors are clustered or have low intrinsic dimension. Otherwise, the cost is that of brute-force search.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from visitmart.llm.arrays import expand_ranges
from visitmart.llm.vectors import (
    Arrays,
    VectorBlock,
    index_blocks,
    search_blocks,
    select_valid_vectors,
)

# A child's covering radius is at most its parent's radius divided by this factor.
_EXPANSION_BASE = 1.3
# Bounds are widened by this relative tolerance, well above floating-point error, so ties are never pruned.
_TOLERANCE = 1e-9
_TREE_TYPES = {"centre": "int", "radius": "double", "first_child": "int"}


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    exclude_own: bool = True,
    block_rows: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return up to k highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ties go to the smaller id. Integer vectors give exact bigint scores, which saturate on overflow;
    other types give doubles. See ``visitmart.llm.vectors`` for how nulls, duplicate rows and extra
    columns are handled. The result is empty if either input has no valid vectors.
    """
    element_types = [
        df.select(vector_col).schema[0].dataType.elementType for df in (queries, data)
    ]
    common_type = (
        "bigint"
        if all(isinstance(data_type, IntegralType) for data_type in element_types)
        else "double"
    )
    valid_inputs = (
        select_valid_vectors(df, id_col, vector_col, common_type)
        for df in (queries, data)
    )
    query_trees, data_trees = (
        index_blocks(df, block_rows, build_cover_tree, _TREE_TYPES).save()
        for df in valid_inputs
    )
    return search_blocks(
        query_trees,
        data_trees,
        descend_together,
        k,
        highest_first=True,
        exclude_own=exclude_own,
    )


def build_cover_tree(points: np.ndarray) -> Arrays:
    """Build a cover tree as breadth-first node arrays: ``centre`` point index, covering ``radius`` and ``first_child``.

    The children of node ``i`` span ``first_child[i]:first_child[i + 1]``. The first child shares its
    parent's centre, and every point is the centre of exactly one leaf.
    """
    points = points.astype(np.float64)
    centres, radii, first_child = [], [], [1]
    queue = deque([np.arange(len(points))])
    while queue:
        members = queue.popleft()
        radius, children = (
            _split_node(points[members] - points[members[0]])
            if len(members) > 1
            else (0.0, [])
        )
        queue.extend(members[child] for child in children)
        centres.append(members[0])
        radii.append(radius)
        first_child.append(first_child[-1] + len(children))
    return {
        "centre": np.array(centres),
        "radius": np.array(radii),
        "first_child": np.array(first_child),
    }


def _split_node(offsets: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Split a node by farthest-point clustering. Return its radius and each child's point indices, centre first."""
    indices = np.arange(len(offsets))
    sq_dists = np.einsum("ij,ij->i", offsets, offsets)
    sq_radius = sq_dists.max()
    if not 0 < sq_radius < np.inf:
        return np.sqrt(sq_radius), list(indices[:, None])
    min_sq_dists = sq_dists.copy()
    assignments = np.zeros(len(offsets), int)
    min_sq_dists[0] = -np.inf
    while (
        min_sq_dists[centre := min_sq_dists.argmax()] > sq_radius / _EXPANSION_BASE**2
    ):
        centre_sq_dists = sq_dists + sq_dists[centre] - 2 * (offsets @ offsets[centre])
        centre_sq_dists[centre] = -np.inf
        assignments[centre_sq_dists < min_sq_dists] = centre
        np.minimum(min_sq_dists, centre_sq_dists, out=min_sq_dists)
    order = np.lexsort((assignments != indices, assignments))
    return np.sqrt(sq_radius), np.split(
        order, np.flatnonzero(np.diff(assignments[order])) + 1
    )


def descend_together(
    queries: VectorBlock, data: VectorBlock, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Traverse both trees, yielding each query point's index, unpruned data points and their exact scores.

    Each query node tracks its candidate data nodes and a ``lower_bound`` on the kth best score of all its
    queries. A data node is pruned when its score upper bound, derived from both radii, falls below that bound.
    The node with the larger radius is expanded next.
    """
    centre, radius, first_child = (data.index[name] for name in _TREE_TYPES)
    query_centre, query_radius, first_query_child = (
        queries.index[name] for name in _TREE_TYPES
    )
    node_centres = data.points[centre].astype(np.float64)
    child_counts = np.diff(first_child)
    node_norms = np.linalg.norm(node_centres, axis=1)

    stack = [(0, np.array([0]), node_centres[:1], -np.inf)]
    while stack:
        query_node, nodes, centres, lower_bound = stack.pop()
        query = queries.points[query_centre[query_node]].astype(np.float64)
        query_node_radius = query_radius[query_node]
        max_query_norm = np.linalg.norm(query) + query_node_radius
        while True:
            scores = centres @ query
            norms = node_norms[nodes]
            radii = radius[nodes]
            margin = query_node_radius * norms + _TOLERANCE * max_query_norm * (
                norms + radii
            )
            if len(nodes) >= k:
                lower_bound = max(lower_bound, np.partition(scores - margin, -k)[-k])
            nodes = nodes[~(scores + margin + radii * max_query_norm < lower_bound)]
            expand_mask = (child_counts[nodes] > 0) & ~(
                radius[nodes] < query_node_radius
            )
            nodes = np.concatenate(
                [
                    nodes[~expand_mask],
                    expand_ranges(
                        first_child[nodes[expand_mask]],
                        child_counts[nodes[expand_mask]],
                    )[1],
                ]
            )
            centres = node_centres[nodes]
            if not expand_mask.any():
                break
        if query_children := range(
            first_query_child[query_node], first_query_child[query_node + 1]
        ):
            stack.extend(
                (child, nodes, centres, lower_bound) for child in query_children
            )
        else:
            query_index = query_centre[query_node]
            candidates = centre[nodes]
            yield query_index, candidates, _exact_scores(
                data.points[candidates], queries.points[query_index]
            )


def _exact_scores(points: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute inner products in the points' dtype, falling back to Python integers if int64 might overflow."""
    int64_max = np.iinfo(np.int64).max
    if (
        points.dtype == np.float64
        or (
            np.abs(points.astype(float)) @ np.abs(query.astype(float)) < int64_max / 2
        ).all()
    ):
        return (points * query).sum(axis=1)
    return np.clip(
        points.astype(object) @ query.astype(object), -int64_max, int64_max
    ).astype(np.int64)
