"""Prefilter the input of the suffix sort without changing its result.

A chunk covers ``strings`` consecutive substrings of the target length in one ``doc``, from offset ``start``.
Texts are chunked by minimizer (Roberts et al., "Reducing Storage Requirements for Biological Sequence
Comparison", 2004), so equal substrings always fall in chunks with the same ``core`` hash. As a result:

- a chunk that is byte-identical to an earlier one is a duplicate, and only the first needs sorting;
- a chunk that shares its core with no different chunk contains no other duplicates and can skip the sort.

The remaining candidates are split into smaller chunks and filtered again. Identical chunks are detected
by two 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitmart.llm.expressions import let
from visitmart.llm.runtime import limit_arrow_batch_size, store
from visitmart.operators.frames import summarize
from visitmart.operators.sizing import get_shuffle_partitions
from visitmart.storage.scratch import materialize_with_metric

# Maximum number of substrings per chunk in each refinement pass.
_REFINEMENT_WIDTHS = (16, 4)
_SUBSTRINGS_PER_FIXED_CHUNK = 1024
_SAMPLED_ROWS_PER_PARTITION = 100
_HOT_KEY_THRESHOLD = 16

# Hash 2 ** 15 substrings at a time so that each batch fits in the CPU cache.
_SUBSTRINGS_PER_BATCH = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_into_fixed_chunks(texts: DataFrame, length: int) -> DataFrame:
    """Split each text's ``bytes`` into fixed-size chunks that cover every substring, each with its own ``bytes``."""
    num_substrings_expr = f"length(bytes) - {length - 1}"
    chunk_expr = f"named_struct('start', start, 'strings', least({_SUBSTRINGS_PER_FIXED_CHUNK}, total - start), 'lead', 0)"
    chunk_array_expr = let(
        f"transform(sequence(0, total - 1, {_SUBSTRINGS_PER_FIXED_CHUNK}), start -> {chunk_expr})",
        total=num_substrings_expr,
    )
    return store(
        _explode_chunks(
            texts.filter(f"{num_substrings_expr} > 0").selectExpr(
                "*", f"{chunk_array_expr} AS pieces"
            ),
            length,
        )
    )


def find_candidate_chunks(
    texts: DataFrame, length: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the chunks that need sorting, with their ``bytes``, and a DataFrame of duplicate spans for each pass."""
    classified = _classify_chunks(texts, partial(_chunk_by_minimizer, length=length))
    candidates_by_doc = summarize(
        classified.filter("is_contested"),
        ["doc"],
        "collect_list(struct(start, strings, lead)) AS pieces",
    )
    candidates = store(_explode_chunks(texts.join(candidates_by_doc, "doc"), length))
    pass_results = [classified]
    for width in (width for width in _REFINEMENT_WIDTHS if 2 * width < length):
        pass_results.append(
            _classify_chunks(
                candidates, partial(_refine_chunks, length=length, width=width)
            )
        )
        candidates = pass_results[-1].filter("is_contested")
    span_exprs = (
        "start + IF(is_copy, 0, strings) AS start",
        f"start + strings * times + {length - 1} AS stop",
    )
    return candidates, [
        df.filter("is_copy OR times > 1").selectExpr("doc", *span_exprs)
        for df in pass_results
    ]


def _classify_chunks(
    df: DataFrame, chunk_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Chunk the rows and materialize the duplicates, sort candidates and consecutive repeats, in one shuffle.

    Hot ``core`` keys are salted across many tasks. Any salted chunk that its task cannot identify as a duplicate
    becomes a candidate (``is_contested``), which is always safe because the suffix sort resolves it.
    """
    num_partitions = get_shuffle_partitions(df)
    sample = df.sample(
        min(1.0, _SAMPLED_ROWS_PER_PARTITION * num_partitions / max(df.count(), 1)),
        seed=0,
    )
    core_counts, num_sampled = materialize_with_metric(
        chunk_fn(sample).groupBy("core").count(), "coalesce(sum(count), 0)"
    )
    # Each hot key would fill at least a quarter of a partition, so there are at most four per partition.
    hot_keys = core_counts.filter(
        f"count >= {max(num_sampled / (4 * num_partitions), _HOT_KEY_THRESHOLD)}"
    )
    salt_counts = F.broadcast(
        hot_keys.selectExpr(
            "core",
            f"int(ceil(count * {4 * num_partitions} / {max(num_sampled, 1)})) AS tasks",
        )
    )
    salted = (
        chunk_fn(df)
        .join(salt_counts, "core", "left")
        .selectExpr("* EXCEPT (tasks)", "pmod(hash(doc), tasks) AS salt")
    )

    window_spec = "PARTITION BY core, salt ORDER BY digest, doc, start"
    last_digest_expr = f"last(digest) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    windowed = salted.selectExpr(
        "*",
        f"lag(digest) OVER ({window_spec}) AS previous",
        f"{last_digest_expr} AS last_digest",
    )
    may_share_core = "previous IS NOT NULL OR last_digest <> digest OR salt IS NOT NULL"
    flag_exprs = (
        "previous <=> digest AS is_copy",
        f"NOT is_copy AND ({may_share_core}) AS is_contested",
    )
    classified = windowed.selectExpr("*", *flag_exprs)
    bytes_exprs = (
        ["IF(is_contested, bytes, NULL) AS bytes"]
        if "bytes" in classified.columns
        else []
    )
    flagged = classified.filter("is_copy OR is_contested OR times > 1")
    return store(
        flagged.selectExpr(
            "doc",
            "start",
            "strings",
            "lead",
            "times",
            "is_copy",
            "is_contested",
            *bytes_exprs,
        )
    )


def _explode_chunks(texts: DataFrame, length: int) -> DataFrame:
    """Explode each text's ``pieces`` array into one row per chunk, with the chunk's ``bytes``."""
    chunk_bytes_expr = (
        f"substring(whole, piece.start + 1, piece.strings + {length - 1})"
    )
    chunk_array_expr = let(
        f"transform(pieces, piece -> named_struct('piece', piece, 'bytes', {chunk_bytes_expr}))",
        whole="bytes",
    )
    return texts.selectExpr("doc", f"inline({chunk_array_expr})").select(
        "doc", "piece.*", "bytes"
    )


def _refine_chunks(chunks: DataFrame, length: int, width: int) -> DataFrame:
    """Split chunks into bands by minimizer offset. The new ``core`` hashes the bytes all substrings in a band share."""
    bands = chunks.selectExpr(
        "*",
        f"explode(sequence((lead - strings + 1) div {width}, lead div {width})) AS band",
    )
    subchunks = bands.selectExpr(
        "*",
        f"int(lead - band * {width}) AS band_end",
        f"greatest(band_end - {width - 1}, 0) AS skipped",
        "least(band_end + 1, strings) - skipped AS own_strings",
        f"substring(bytes, skipped + 1, own_strings + {length - 1}) AS own_bytes",
    )
    return subchunks.selectExpr(
        "doc",
        "start + skipped AS start",
        "own_strings AS strings",
        "lead - skipped AS lead",
        "1 AS times",
        f"xxhash64(band, substring(bytes, band_end + 1, {length - width + 1})) AS core",
        "xxhash64(own_bytes) AS digest",
        "own_bytes AS bytes",
    )


def _chunk_by_minimizer(texts: DataFrame, length: int) -> DataFrame:
    """Split texts into chunks whose substrings share a minimizer, located ``lead`` bytes into the chunk.

    Consecutive identical chunks, as in a long run of one character, collapse into one row with a ``times`` count.
    Chunk boundaries depend only on each text, so a retried task produces the same chunks.
    """

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments, buffered_bytes = [], 0
        for batch in batches:
            for doc, text in zip(
                batch["doc"].to_pylist(), batch["bytes"].fill_null(b"").to_pylist()
            ):
                for start in range(0, len(text) - length + 1, _SUBSTRINGS_PER_BATCH):
                    segment = text[start : start + _SUBSTRINGS_PER_BATCH + length - 1]
                    segments.append((doc, start, segment))
                    if (
                        buffered_bytes := buffered_bytes + len(segment)
                    ) >= _SUBSTRINGS_PER_BATCH:
                        yield _chunk_segments(*zip(*segments), length)
                        segments, buffered_bytes = [], 0
        if segments:
            yield _chunk_segments(*zip(*segments), length)

    limit_arrow_batch_size(texts)
    return texts.mapInArrow(
        chunk_partition,
        "doc long, start int, strings int, lead int, times int, core long, digest long",
    )


def _chunk_segments(
    docs: Sequence[int], offsets: Sequence[int], segments: Sequence[bytes], length: int
) -> pa.RecordBatch:
    """Chunk a batch of segments, hashing them as one buffer. ``offsets`` are their start positions in their documents."""
    buffer = b"".join(segments)
    boundaries = np.cumsum([0, *map(len, segments)])
    minimizer_length = max(length // 3, 1) if length < 24 else length // 24 * 8
    hashes = _rolling_hashes(buffer, minimizer_length)
    minimizers = _sliding_argmin(hashes, length - minimizer_length + 1)

    is_chunk_start = np.ones(len(minimizers), bool)
    np.not_equal(minimizers[1:], minimizers[:-1], out=is_chunk_start[1:])
    for positions in (boundaries, boundaries - length + 1):
        is_chunk_start[
            positions[(positions >= 0) & (positions < len(is_chunk_start))]
        ] = True
    starts = np.flatnonzero(is_chunk_start)
    substring_counts = np.diff(starts, append=len(is_chunk_start))
    segment_ids = np.searchsorted(boundaries, starts, side="right") - 1
    in_bounds = starts + length <= boundaries[segment_ids + 1]
    starts = starts[in_bounds]
    substring_counts = substring_counts[in_bounds]
    segment_ids = segment_ids[in_bounds]

    chunk_bytes = map(
        buffer.__getitem__,
        map(slice, starts.tolist(), (starts + substring_counts + length - 1).tolist()),
    )
    digests = np.fromiter(
        map(xxhash.xxh3_64_intdigest, chunk_bytes), np.uint64, len(starts)
    ).view(np.int64)
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (digests[1:] != digests[:-1]) | (
        segment_ids[1:] != segment_ids[:-1]
    )
    run_starts = np.flatnonzero(is_run_start)
    run_minimizers = minimizers[starts[run_starts]]
    int_columns = {
        "start": starts[run_starts]
        + (offsets - boundaries[:-1])[segment_ids[run_starts]],
        "strings": substring_counts[run_starts],
        "lead": run_minimizers - starts[run_starts],
        "times": np.diff(run_starts, append=len(starts)),
    }
    columns = {name: values.astype(np.int32) for name, values in int_columns.items()}
    core_hashes = hashes[run_minimizers].view(np.int64)
    return pa.record_batch(
        {
            "doc": np.take(docs, segment_ids[run_starts]),
            **columns,
            "core": core_hashes,
            "digest": digests[run_starts],
        }
    )


def _rolling_hashes(buffer: bytes, window_size: int) -> np.ndarray:
    """Hash every sliding window of ``window_size`` bytes. Collisions affect performance but not correctness."""
    span = 8 if window_size >= 8 else 1
    hashes = np.ndarray(len(buffer) - span + 1, f"<u{span}", buffer, strides=1).astype(
        np.uint64
    )
    hashes *= _HASH_MULTIPLIER
    while span < window_size:
        step = min(span, window_size - span)
        hashes = (
            (hashes[:-step] ^ hashes[:-step] >> np.uint64(29)) + hashes[step:]
        ) * _HASH_MULTIPLIER
        span += step
    return hashes


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, comparing hashes by their upper 32 bits."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & index_mask).view(np.int64)
