"""Byte-level exact substring deduplication, using suffix sorting with prefix doubling.

The deduplication follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022).
The sort is doubling with discarding, from Dementiev et al., "Better External Memory Suffix Array
Construction" (2008). ``visitmart.llm.pieces`` first prunes the suffixes that can't affect the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitmart.llm.expressions import let
from visitmart.llm.pieces import split_into_fixed_chunks, find_candidate_chunks
from visitmart.llm.rows import (
    find_duplicate_rows,
    assign_doc_index,
    restore_input_columns,
    with_text,
)
from visitmart.llm.runtime import store
from visitmart.llm.spans import span_gaps_sql, merge_spans
from visitmart.operators.frames import summarize, union_all


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    *,
    seed_bytes: int = 32,
    thin_out: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove each UTF-8 byte covered by a substring of ``min_bytes`` that also occurs earlier.

    Earlier means starting in an earlier document or earlier in the same one, overlaps included, so among
    duplicate rows one keeps its text. Substrings are matched against the original input and never cross documents.

    Every row is retained and gets ``n_bytes``, ``n_removed``, the merged removed ``spans`` and the ``kept``
    bytes, overwriting columns of those names. A character is dropped from the text if its last byte is removed.
    Null text stays null and is otherwise treated as empty. The result does not depend on ``seed_bytes``,
    the maximum prefix length of the initial sort, or on ``thin_out``, which only prunes candidates to save work.
    """
    if min_bytes < 1 or seed_bytes < 1:
        raise ValueError("min_bytes and seed_bytes must be positive")
    indexed_docs = assign_doc_index(docs, id_col, text=F.col(text_col).cast("string"))
    texts = indexed_docs.selectExpr("doc", "binary(text) AS bytes")
    chunks, known_duplicates = (
        find_candidate_chunks(texts, min_bytes)
        if thin_out
        else (split_into_fixed_chunks(texts, min_bytes), [])
    )
    duplicates = find_duplicate_rows(
        store(rank_suffixes(chunks, min_bytes, seed_bytes)), ["rank"], ["doc", "start"]
    )
    duplicate_spans = merge_spans(
        union_all(
            [
                duplicates.selectExpr("doc", "start", f"start + {min_bytes} AS stop"),
                *known_duplicates,
            ]
        )
    )

    def retained_text_sql(offset_template: str) -> str:
        segment = let(
            "substring(bytes, low + 1, high - low)",
            low=offset_template.format("gap.start"),
            high=offset_template.format("gap.stop"),
        )
        concatenated = f"array_join(transform({span_gaps_sql('length(bytes)')}, gap -> string({segment})), '')"
        return f"IF(spans IS NULL, text, {let(concatenated, bytes='binary(text)')})"

    is_continuation_byte = "substring(bytes, place + 1, 1) BETWEEN X'80' AND X'BF'"
    char_start_template = f"aggregate(sequence(1, 3), {{}}, (place, step) -> place - int(place > 0 AND {is_continuation_byte}))"
    result_exprs = {
        text_col: retained_text_sql(char_start_template),
        "n_bytes": "bigint(coalesce(octet_length(text), 0))",
        "n_removed": "coalesce(n_covered, 0)",
        "spans": "coalesce(spans, array())",
        "kept": f"binary(coalesce({retained_text_sql('{}')}, ''))",
    }
    return restore_input_columns(
        with_text(indexed_docs.join(store(duplicate_spans), "doc", "left"), text_col),
        result_exprs,
    )


def rank_suffixes(chunks: DataFrame, depth: int, seed_bytes: int) -> DataFrame:
    """Return ``doc``, ``start`` and ``rank`` for each suffix that shares its first ``depth`` bytes with another.

    Equal prefixes get equal ranks, and ranks increase in byte order. The initial sort compares a short prefix.
    Each later round sorts by a suffix's rank and the rank of the suffix one step ahead, which doubles the
    prefix length that a rank represents. A suffix is discarded as soon as its prefix is unique.
    """
    steps, offsets = [], {0}
    while depth > seed_bytes:
        steps.insert(0, depth // 2)
        offsets |= {offset + depth // 2 for offset in offsets}
        depth -= depth // 2
    position_ranges = ", ".join(
        f"sequence({offset}, {offset} + strings - 1)" for offset in sorted(offsets)
    )
    seeds = chunks.selectExpr(
        "*", f"explode(array_distinct(concat({position_ranges}))) AS place"
    )
    ranked_df = _rank(
        seeds.selectExpr(
            "doc",
            "start + place AS start",
            f"substring(bytes, place + 1, {depth}) AS prefix",
        )
    )
    for step in steps:
        head_tail_sql = f"stack(2, start, rank, NULL, start - {step}, NULL, rank) AS (start, head, tail)"
        rank_pairs = summarize(
            ranked_df.selectExpr("doc", head_tail_sql),
            ["doc", "start"],
            "max(head) AS head",
            "max(tail) AS tail",
        )
        complete_pairs = rank_pairs.filter("head IS NOT NULL AND tail IS NOT NULL")
        ranked_df = _rank(store(complete_pairs))
    return ranked_df


def _rank(suffixes: DataFrame) -> DataFrame:
    """Rank suffixes by all non-position columns, discarding unique keys.

    Keys are aggregated first, so a frequent key is sorted only once.
    """
    key_cols = [name for name in suffixes.columns if name not in ("doc", "start")]
    duplicate_keys = suffixes.groupBy(*key_cols).count().filter("count > 1")
    ranks = store(
        duplicate_keys.orderBy(*key_cols).select(
            *key_cols, F.monotonically_increasing_id().alias("rank")
        )
    )
    return suffixes.join(ranks, key_cols).select("doc", "start", "rank")
