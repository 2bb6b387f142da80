"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitmart.llm.rows import expand_struct
from visitmart.llm.runtime import limit_arrow_batch_size

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Boundaries where a SPLIT_PATTERN match always ends and no lookahead crosses: between non-whitespace
# and whitespace, and between a letter and punctuation. These are safe in every Unicode version.
_SAFE_SPLIT_PATTERN = r"(?r)\S(?=[\x20\x09-\x0D])|[A-Za-zぁ-ゖ一-龥](?=[!-@、。，！？])"


class BytePairCodec:
    """A BPE tokenizer whose ranks are read from a file on the driver and broadcast.

    Special tokens are treated as ordinary text. Texts longer than ``segment_chars`` are encoded
    in segments, producing the same ids as encoding the whole text at once. Rows are processed
    independently, so ties and duplicates need no special handling and empty input gives empty output.
    """

    def __init__(
        self, spark: SparkSession, rank_file: str | Path, segment_chars: int = 1 << 16
    ):
        if segment_chars < 1:
            raise ValueError("segment_chars must be positive")
        lines = map(
            bytes.split, filter(None, Path(rank_file).read_bytes().splitlines())
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"{rank_file} has no rank for {len(missing)} of the 256 single bytes"
            )
        self._ranks = spark.sparkContext.broadcast(ranks)
        tokens = {rank: token for token, rank in ranks.items()}
        # The extra entry after the highest id is a null sentinel for all unknown ids.
        self._spellings = spark.sparkContext.broadcast(
            pa.array(map(tokens.get, range(max(tokens) + 2)), pa.binary())
        )
        self._segment_chars = segment_chars

    def encode(
        self, docs: DataFrame, text_col: str = "text", ids_col: str = "token_ids"
    ) -> DataFrame:
        """Add or replace a token ids column. Null or empty text gives no tokens; invalid UTF-8 becomes U+FFFD."""
        ranks = self._ranks
        segment_chars = self._segment_chars

        @F.arrow_udf("array<int>")
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(_make_encoder(ranks.value, segment_chars), batches)

        limit_arrow_batch_size(docs)
        return docs.withColumn(
            ids_col, encode_texts(F.col(text_col).cast("string").cast("binary"))
        )

    def decode(
        self, df: DataFrame, ids_col: str = "token_ids", bytes_col: str = "decoded"
    ) -> DataFrame:
        """Add or replace a column of raw bytes decoded from token ids. The bytes may end mid-character.

        The result is null if the id array is null or contains a null or unknown id.
        """
        token_bytes = self._spellings

        @F.arrow_udf("binary")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return _decode_batch(id_lists, token_bytes.value)

        limit_arrow_batch_size(df)
        return df.withColumn(bytes_col, decode_ids(F.col(ids_col)))

    def encode_verified(
        self,
        docs: DataFrame,
        text_col: str = "text",
        ids_col: str = "token_ids",
        check_col: str = "decodes_to_text",
    ) -> DataFrame:
        """Like ``encode``, but also add or replace a column flagging whether the ids round-trip to the original bytes.

        This uses one Python worker per task, whereas ``encode`` followed by ``decode`` uses two.
        """
        ranks = self._ranks
        token_bytes = self._spellings
        segment_chars = self._segment_chars

        @F.arrow_udf("ids array<int>, is_exact boolean")
        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = _make_encoder(ranks.value, segment_chars)
            for texts in batches:
                ids = encode(texts)
                is_exact = pc.equal(
                    _decode_batch(ids, token_bytes.value), texts.fill_null(b"")
                )
                yield pa.StructArray.from_arrays([ids, is_exact], ["ids", "is_exact"])

        limit_arrow_batch_size(docs)
        results = encode_and_decode(F.col(text_col).cast("string").cast("binary"))
        return expand_struct(
            docs,
            results.cast(f"struct<`{ids_col}`: array<int>, `{check_col}`: boolean>"),
        )


def pack_token_ids(ids: Column) -> Column:
    """Pack token ids as little-endian uint32 values, the training shard format. Nulls are preserved."""

    @F.arrow_udf("binary")
    def pack_ids(id_lists: pa.Array) -> pa.Array:
        packed = [
            row.values.to_numpy().astype("<u4").tobytes() if row.is_valid else None
            for row in id_lists
        ]
        return pa.array(packed, pa.binary())

    return pack_ids(ids)


def split_into_segments(text: str, max_chars: int) -> Iterator[tuple[str, bool]]:
    """Split text at ``SPLIT_PATTERN`` boundaries, yielding each segment and whether it is known to be a single match.

    A span with no safe boundary is split here match by match, because tiktoken's regex engine fails on
    very long runs of whitespace.
    """
    start = 0
    while len(text) - start > max_chars:
        limit = start + max_chars
        if boundary := regex.search(
            _SAFE_SPLIT_PATTERN, text, pos=start, endpos=limit + 1
        ):
            yield text[start : boundary.end()], False
            start = boundary.end()
            continue
        for match in regex.finditer(SPLIT_PATTERN, text, pos=start):
            yield match[0], True
            if (start := match.end()) >= limit:
                break
    yield text[start:], False


def _make_encoder(
    ranks: dict[bytes, int], segment_chars: int
) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that encodes a batch of UTF-8 texts to token ids, reusing tiktoken encodings across calls."""

    @cache
    def get_encoding(is_single_match: bool) -> tiktoken.Encoding:
        pattern = r"(?s).+" if is_single_match else SPLIT_PATTERN
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(texts: pa.Array) -> pa.ListArray:
        id_chunks, offsets = [np.empty(0, np.int32)], [0]
        for raw in texts.to_pylist():
            offsets.append(offsets[-1])
            for segment, is_single_match in split_into_segments(
                (raw or b"").decode(errors="replace"), segment_chars
            ):
                id_chunks.append(
                    np.array(
                        get_encoding(is_single_match).encode_ordinary(segment), np.int32
                    )
                )
                offsets[-1] += len(id_chunks[-1])
        return pa.ListArray.from_arrays(offsets, np.concatenate(id_chunks))

    return encode


def _decode_batch(id_lists: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    ids = id_lists.values.fill_null(-1).to_numpy()
    unknown_id = len(token_bytes) - 1
    tokens = token_bytes.take(
        np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
    )
    decoded = pc.binary_join(pa.ListArray.from_arrays(id_lists.offsets, tokens), b"")
    return pc.if_else(id_lists.is_valid(), decoded, None)
