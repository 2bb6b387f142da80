"""Near-duplicate detection by Hamming distance between 64-bit SimHash fingerprints.

Candidate generation follows Manku et al., "Detecting Near-Duplicates for Web Crawling" (2007). If the
bits are split into blocks, two fingerprints within distance d agree on all but d of the blocks. Fingerprints
are therefore bucketed by every combination of that many blocks, and compared only within a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitmart.llm.rows import assign_doc_index
from visitmart.llm.runtime import limit_arrow_batch_size, store
from visitmart.operators.components import connected_components, union_edges
from visitmart.operators.frames import create_small_df, summarize, union_all

_SEED = 42
_FULL_MASK = (1 << 64) - 1
# At distance 2, three of five blocks give a 38-bit key, which is selective enough for billions of fingerprints.
_BLOCKS_IN_KEY = 3
_SHINGLES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class SimHash:
    """Clusters documents whose fingerprints are transitively connected within Hamming distance ``max_distance``.

    Text is split on ASCII whitespace, with A to Z lowercased. A fingerprint bit is set if it is set in
    the XXH64 of more than half of the shingles, duplicates included, so a tie gives 0. A text shorter
    than a shingle is treated as one shingle. Null and blank texts have fingerprint zero and are
    clustered like any others. Duplicate rows are separate documents in the same component.

    Buckets with more than ``bucket_limit`` fingerprints are split on their remaining bits, without losing matches.
    """

    shingle_words: int = 3
    max_distance: int = 2
    bucket_limit: int = 256
    id_col: str = "doc_id"
    text_col: str = "text"

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.bucket_limit < 2 ** (
            self.max_distance + _BLOCKS_IN_KEY
        ):
            raise ValueError(
                "shingle_words must be positive, and bucket_limit at least 2 ** (max_distance + 3)"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, hex ``fingerprint`` and ``component_id``, the minimum non-null id in its component."""
        fingerprints = self._fingerprints(self._numbered(docs))
        leader_ids = fingerprints.selectExpr("doc AS leader", "id AS component_id")
        component_ids = store(self._leaders(fingerprints).join(leader_ids, "leader"))
        return fingerprints.join(component_ids, "fingerprint").selectExpr(
            f"id AS `{self.id_col}`",
            "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
            "component_id",
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the first row of each component, with all input columns."""
        indexed_docs = self._numbered(docs)
        fingerprints = self._fingerprints(indexed_docs)
        # Usually far fewer rows are dropped than kept. As long as their ids can be broadcast, no text is shuffled.
        duplicate_ids = store(
            fingerprints.join(
                self._leaders(fingerprints).filter("doc = leader"), "doc", "anti"
            ).select("doc")
        )
        return indexed_docs.join(duplicate_ids, "doc", "anti").select("row.*")

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return ``doc`` edges connecting all near-duplicates. The input must be materialized and unique on ``fingerprint``."""
        initial_masks = F.lit(_refine_masks(0, self.max_distance)).cast("array<bigint>")
        edge_dfs = []
        exploded_df = fingerprints.select(
            "doc", "fingerprint", F.explode(initial_masks).alias("mask")
        )
        while True:
            keyed_df = exploded_df.selectExpr("*", "fingerprint & mask AS key")
            bucket_stats = keyed_df.groupBy("mask", "key").count().filter("count > 1")
            bucket_stats = store(
                bucket_stats.selectExpr(
                    "mask", "key", f"count > {self.bucket_limit} AS is_crowded"
                )
            )
            candidates = store(keyed_df.join(bucket_stats, ["mask", "key"]))
            edge_dfs.append(self._verified(candidates.filter("NOT is_crowded")))

            # Safe to collect: the masks depend only on the distance, so their number doesn't grow with the data.
            if not (
                masks := bucket_stats.filter("is_crowded")
                .select("mask")
                .distinct()
                .collect()
            ):
                return union_all(edge_dfs)
            refinements = [
                (mask, _refine_masks(mask, self.max_distance)) for (mask,) in masks
            ]
            refinements_df = F.broadcast(
                create_small_df(
                    fingerprints.sparkSession,
                    refinements,
                    "mask bigint, finer array<bigint>",
                )
            )
            oversized_df = candidates.filter("is_crowded").join(refinements_df, "mask")
            exploded_df = oversized_df.selectExpr(
                "doc", "fingerprint", "explode(finer) AS mask"
            ).distinct()

    def _numbered(self, docs: DataFrame) -> DataFrame:
        text = F.col(self.text_col).cast("string").cast("binary")
        return assign_doc_index(docs, self.id_col, id=F.col(self.id_col), text=text)

    def _fingerprints(self, indexed_docs: DataFrame) -> DataFrame:
        shingle_words = self.shingle_words

        @F.arrow_udf("bigint")
        def fingerprint_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                [fingerprint(text or b"", shingle_words) for text in texts.to_pylist()],
                pa.int64(),
            )

        limit_arrow_batch_size(indexed_docs)
        return store(
            indexed_docs.select(
                "doc", "id", fingerprint_texts("text").alias("fingerprint")
            )
        )

    def _leaders(self, fingerprints: DataFrame) -> DataFrame:
        """Return each distinct ``fingerprint`` with its first ``doc``, and its component's first as ``leader``."""
        distinct_df = store(summarize(fingerprints, ["fingerprint"], "min(doc) AS doc"))
        roots = connected_components(self.links(distinct_df)).withColumnRenamed(
            "node", "doc"
        )
        return distinct_df.join(roots, "doc", "left").selectExpr(
            "fingerprint", "doc", "coalesce(root, doc) AS leader"
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Compare candidates within each bucket, and return a spanning tree per cluster instead of all matching pairs."""
        max_distance = self.max_distance

        def build_spanning_edges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bucket_ids = pc.list_parent_indices(batch["members"]).to_numpy()
                doc_ids, fingerprints = (
                    field.to_numpy() for field in batch["members"].flatten().flatten()
                )
                indices = np.arange(len(doc_ids))
                remaining_in_bucket = (
                    np.cumsum(np.bincount(bucket_ids))[bucket_ids] - indices - 1
                )
                roots = left = indices
                for offset in range(1, remaining_in_bucket.max(initial=0) + 1):
                    left = left[remaining_in_bucket[left] >= offset]
                    matches = left[
                        np.bitwise_count(
                            (fingerprints[left] ^ fingerprints[left + offset]).view(
                                np.uint64
                            )
                        )
                        <= max_distance
                    ]
                    roots = union_edges(roots, matches, matches + offset)
                yield pa.record_batch(
                    [doc_ids[roots != indices], doc_ids[roots[roots != indices]]],
                    names=["a", "b"],
                )

        # Sort the members so that a retried task produces the same trees.
        buckets = summarize(
            candidates,
            ["mask", "key"],
            "sort_array(collect_list(struct(doc, fingerprint))) AS members",
        )
        return buckets.select("members").mapInArrow(
            build_spanning_edges, "a bigint, b bigint"
        )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _refine_masks(mask: int, max_distance: int) -> list[int]:
    """Return masks with more bits, such that near-duplicates that match under ``mask`` match under at least one."""
    unused_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    n_blocks = max_distance + _BLOCKS_IN_KEY
    blocks = [sum(unused_bits[i::n_blocks]) for i in range(n_blocks)]
    unsigned_masks = (
        mask & _FULL_MASK | sum(key_blocks)
        for key_blocks in combinations(blocks, _BLOCKS_IN_KEY)
    )
    return [bits - (bits >> 63 << 64) for bits in unsigned_masks]
