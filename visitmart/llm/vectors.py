"""Sharded vector search: index bounded blocks, search each pair of blocks in a task, and merge the results.

Query blocks are processed in small batches. Each batch shuffles the data once, along with about as many
replicated query blocks, and then frees its shuffle files. Disk usage therefore depends only on the data
size, not on the number of queries. No task holds more than one batch, and nothing is broadcast.

A row is dropped if its id is null, or if its vector is null, empty or has a null or non-finite
component. Duplicate ids are resolved by keeping the lexicographically smallest vector. Only vectors of
the same dimension are compared. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visitmart.llm.arrays import expand_ranges
from visitmart.llm.runtime import limit_arrow_batch_size, freeing_shuffles
from visitmart.operators.frames import summarize
from visitmart.storage.scratch import create_scratch_dir

Arrays = Mapping[str, np.ndarray]

BLOCKS_PER_BATCH = 8


class VectorBlock(NamedTuple):
    """An in-memory block. Identical vectors share one point ``p``, with ids ``ids[first_id[p]:first_id[p + 1]]``."""

    points: np.ndarray
    ids: np.ndarray
    first_id: np.ndarray
    index: Arrays


# Takes a query block, a data block and k; yields each query point with its candidate points and their scores.
SearchFn = Callable[
    [VectorBlock, VectorBlock, int], Iterator[tuple[int, np.ndarray, np.ndarray]]
]


class BlockTable(NamedTuple):
    """A table with one row of flat arrays per block. Block numbers are less than ``count``."""

    rows: DataFrame
    count: int

    def save(self, path: str | None = None) -> BlockTable:
        """Write one file per block to a new directory, in shared scratch space by default, and read it back."""
        spark = self.rows.sparkSession
        path = path or f"{create_scratch_dir(spark, 'blocks')}/rows"
        self.rows.write.option("maxRecordsPerFile", 1).parquet(path)
        return BlockTable(spark.read.schema(self.rows.schema).parquet(path), self.count)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BlockTable:
        df = spark.read.parquet(path)
        return cls(df, df.selectExpr("coalesce(max(block), 0) + 1").first()[0])


def select_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, element_type: str
) -> DataFrame:
    """Return the valid rows as ``id`` and a ``vector`` of the given element type."""
    typed_df = df.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(vector_col).cast(f"array<{element_type}>").alias("vector"),
    )
    is_finite = "x IS NOT NULL AND abs(double(x)) < double('inf')"
    return typed_df.where(
        f"id IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> {is_finite})"
    )


def index_blocks(
    vectors: DataFrame,
    rows_per_block: int,
    build_index: Callable[[np.ndarray], Arrays] | None = None,
    index_types: Mapping[str, str] | None = None,
) -> BlockTable:
    """Hash-partition valid vectors by id into blocks of about ``rows_per_block`` rows and index each block."""
    if rows_per_block < 1:
        raise ValueError("a block must hold at least one row")
    num_blocks = max(-(-vectors.count() // rows_per_block), 1)
    element_type = vectors.schema["vector"].dataType.elementType.simpleString()
    types = {
        "points": element_type,
        "ids": "bigint",
        "first_id": "int",
        **(index_types or {}),
    }
    schema = StructType.fromDDL(
        ", ".join(
            ["dims int", "block int", *(f"{n} array<{t}>" for n, t in types.items())]
        )
    )
    arrow_schema = to_arrow_schema(schema)

    def pack_block(group: pa.Table) -> pa.Table:
        ids = group["id"].to_numpy()
        vectors = (
            group["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        )
        unique_vectors, inverse_idx = np.unique(vectors, axis=0, return_inverse=True)
        permutation = np.random.default_rng(0).permutation(len(unique_vectors))
        points = unique_vectors[permutation]
        point_idx = np.argsort(permutation)[inverse_idx.ravel()]
        row = {
            "dims": vectors.shape[1],
            "block": group["block"][0].as_py(),
            "points": points.ravel(),
            "ids": ids[np.lexsort((ids, point_idx))],
            "first_id": np.cumulative_sum(np.bincount(point_idx), include_initial=True),
            **(build_index(points) if build_index else {}),
        }
        return pa.Table.from_pylist([row], arrow_schema)

    deduplicated_df = summarize(vectors, ["id"], "min(vector) AS vector")
    with_block_df = deduplicated_df.selectExpr(
        "*", "size(vector) AS dims", f"int(pmod(xxhash64(id), {num_blocks})) AS block"
    )
    return BlockTable(
        with_block_df.groupBy("dims", "block").applyInArrow(pack_block, schema),
        num_blocks,
    )


def search_blocks(
    queries: BlockTable,
    data: BlockTable,
    search_fn: SearchFn,
    k: int,
    *,
    highest_first: bool,
    exclude_own: bool,
) -> DataFrame:
    """Return each query's top k across all data blocks as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Ties go to the smaller id. ``exclude_own`` drops self-matches, where ``vec_id`` equals ``query_id``.
    Both inputs are read once per query batch, so they should be saved first.
    """
    if k < 1:
        raise ValueError("k must be positive")
    fetch_k = k + exclude_own
    sign = -1 if highest_first else 1

    def search_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_block, data_block in zip(
                map(_unpack_block, batch["queries"]), map(_unpack_block, batch["data"])
            ):
                top_matches = []
                for query_idx, point_idx, scores in search_fn(
                    query_block, data_block, fetch_k
                ):
                    top_idx = np.lexsort(
                        (data_block.ids[data_block.first_id[point_idx]], sign * scores)
                    )[:fetch_k]
                    top_matches.append(
                        (
                            np.full(len(top_idx), query_idx),
                            point_idx[top_idx],
                            scores[top_idx],
                        )
                    )
                yield _map_points_to_ids(
                    query_block,
                    data_block,
                    *map(np.concatenate, zip(*top_matches)),
                    fetch_k,
                )

    limit_arrow_batch_size(data.rows)
    spark = data.rows.sparkSession
    score_type = data.rows.schema["points"].dataType.elementType.simpleString()
    rank_sql = f"row_number() OVER (PARTITION BY query_id ORDER BY score {'DESC' if highest_first else 'ASC'}, vec_id)"
    path = f"{create_scratch_dir(spark, 'found')}/rows"
    for block_pairs in iter_block_batches(queries, data):
        matches = block_pairs.mapInArrow(
            search_pairs, f"query_id bigint, vec_id bigint, score {score_type}"
        )
        candidates = matches.where("query_id <> vec_id") if exclude_own else matches
        top_k_df = candidates.selectExpr(
            "query_id", f"{rank_sql} AS rank", "vec_id", "score"
        ).where(f"rank <= {k}")
        with freeing_shuffles(spark):
            top_k_df.write.parquet(path, mode="append")
    return spark.read.schema(top_k_df.schema).parquet(path)


def iter_block_batches(queries: BlockTable, data: BlockTable) -> Iterator[DataFrame]:
    """Yield batches of query blocks, pairing each block with every data block of the same dimension.

    Data blocks are grouped into tiles the size of one batch, and the batch is replicated once per tile.
    """
    batch_size = min(queries.count, BLOCKS_PER_BATCH)
    tiles = data.rows.selectExpr(
        "dims", "struct(*) AS data", f"int(block div {batch_size}) AS tile"
    )
    for first_block in range(0, queries.count, batch_size):
        query_batch = queries.rows.where(
            f"block >= {first_block} AND block < {first_block + batch_size}"
        )
        replicated_df = _replicate_across_tiles(
            query_batch, last_tile=(data.count - 1) // batch_size
        )
        yield tiles.join(replicated_df.hint("merge"), ["dims", "tile"]).select(
            "queries", "data"
        )


def _replicate_across_tiles(query_batch: DataFrame, last_tile: int) -> DataFrame:
    """Replicate query blocks in two stages, so a task writes only about sqrt(n) of a block's n copies."""
    step = math.isqrt(last_tile) + 1
    tile_ranges = query_batch.selectExpr(
        "dims",
        "struct(*) AS queries",
        f"explode(sequence(0, {last_tile}, {step})) AS first_tile",
    )
    tile_sql = f"explode(sequence(first_tile, least(first_tile + {step - 1}, {last_tile}))) AS tile"
    return tile_ranges.repartition(
        step * BLOCKS_PER_BATCH, "queries.block", "first_tile"
    ).selectExpr("dims", "queries", tile_sql)


def _unpack_block(row: pa.StructScalar) -> VectorBlock:
    arrays = {
        name: value.values.to_numpy()
        for name, value in row.items()
        if name not in ("dims", "block")
    }
    points = arrays.pop("points").reshape(-1, row["dims"].as_py())
    return VectorBlock(points, arrays.pop("ids"), arrays.pop("first_id"), arrays)


def _map_points_to_ids(
    query_block: VectorBlock,
    data_block: VectorBlock,
    query_idx: np.ndarray,
    point_idx: np.ndarray,
    scores: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Expand point pairs into id pairs. A data point's ids tie on score, so only its ``k`` smallest are needed."""
    match_idx, data_offsets = expand_ranges(
        data_block.first_id[point_idx],
        np.minimum(np.diff(data_block.first_id)[point_idx], k),
    )
    pair_idx, query_offsets = expand_ranges(
        query_block.first_id[query_idx[match_idx]],
        np.diff(query_block.first_id)[query_idx[match_idx]],
    )
    columns = [
        query_block.ids[query_offsets],
        data_block.ids[data_offsets[pair_idx]],
        scores[match_idx[pair_idx]],
    ]
    return pa.record_batch(columns, names=["query_id", "vec_id", "score"])
