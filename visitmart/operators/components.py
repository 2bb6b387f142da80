"""Connected components of a large graph.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of iterations grows with the logarithm of a component's size
rather than with its diameter, and no iteration adds edges. Between iterations, edges are also
contracted within each partition, which speeds up convergence.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from visitmart.operators.frames import summarize
from visitmart.operators.skew import RangeSalt, lookup_join
from visitmart.storage.scratch import materialize

# Pickle this module by value so executors don't need to import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# With Spark's default of 10,000 rows per Arrow batch, a task contracts up to two million edges at a time.
_BATCHES_PER_CONTRACTION = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have two non-null columns. Roots, including isolated nodes, get no row of their own.
    """
    links = (
        edges.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    while True:
        links = materialize(_contract_within_partitions(links.distinct()))
        if _is_forest_of_stars(links):
            return links
        links = _small_star(materialize(_large_star(links)))


def union_edges(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge edges with an in-memory union-find. ``root`` and the result map each node to its component's minimum."""
    while (root[left] != root[right]).any():
        root = root.copy()
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _large_star(links: DataFrame) -> DataFrame:
    """Repoint each link from its root to the smallest node that the root links to."""
    min_roots = summarize(links, ["node"], "min(root) AS least").withColumnRenamed(
        "node", "root"
    )
    joined_df = lookup_join(
        links, min_roots, "root", "left", scatter=RangeSalt.by("node")
    )
    return joined_df.selectExpr("node", "coalesce(least, root) AS root")


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and all of its roots to the smallest of those roots."""
    min_roots = summarize(links, ["node"], "min(root) AS least")
    joined_df = lookup_join(links, min_roots, "node", scatter=RangeSalt.by("root"))
    return joined_df.selectExpr("IF(root = least, node, root) AS node", "least AS root")


def _is_forest_of_stars(links: DataFrame) -> bool:
    """Return whether every node that links to a root has degree one."""
    endpoints = links.selectExpr(
        "stack(2, node, true, root, false) AS (id, links_to_root)"
    )
    degrees = summarize(
        endpoints, ["id"], "bool_or(links_to_root) AND count(*) > 1 AS unsettled"
    )
    return degrees.filter("unsettled").isEmpty()


def _contract_within_partitions(links: DataFrame) -> DataFrame:
    """Replace each partition's links with star graphs that preserve connectivity."""

    def contract_to_stars(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CONTRACTION)):
            table = pa.Table.from_batches(chunk)
            ids = (
                pa.chunked_array(table["node"].chunks + table["root"].chunks)
                .unique()
                .sort()
            )
            left, right = (
                pc.index_in(column, ids).to_numpy() for column in table.columns
            )
            root = union_edges(np.arange(len(ids)), left, right)
            non_root_idx = np.flatnonzero(root != np.arange(len(ids)))
            yield pa.record_batch(
                [ids.take(non_root_idx), ids.take(root[non_root_idx])],
                names=["node", "root"],
            )

    return links.mapInArrow(contract_to_stars, links.schema.toNullable())
