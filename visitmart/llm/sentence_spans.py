"""Sentence-level deduplication of repeated passages.

The method is the three-sentence span rule of Raffel et al., "Exploring the Limits of Transfer Learning
with a Unified Text-to-Text Transformer" (2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitmart.functions.text import quoted
from visitmart.llm.expressions import let
from visitmart.llm.rows import (
    find_duplicate_rows,
    assign_doc_index,
    restore_input_columns,
    with_text,
)
from visitmart.llm.runtime import store
from visitmart.llm.spans import span_gaps_sql, merge_spans

_CLOSING_PUNCTUATION = r"""["'”’»)\]]*+"""
# The first alternative is redundant with the second, but Java matches a simple character class twice as fast.
_SENTENCE_BODY = rf"[\x20,A-Za-z\xC0-\xFF]+|[^.!?。！？\r\n]|[.!?]++(?!{_CLOSING_PUNCTUATION}(?:\s|\z))"
# A sentence ends at a line break, at a full-width terminator, or at '.', '!' or '?' followed by whitespace.
# The matches cover the whole text, and group 1 excludes the whitespace around a sentence.
SENTENCE_PATTERN = (
    rf"(?!\z)\s*+((?:{_SENTENCE_BODY})*+(?:[.!?。！？]++{_CLOSING_PUNCTUATION})?)\s*+"
)

# A clause ends between a long word and a short one, or else after twelve words. The first rule is content-defined,
# so boundaries in copies of a passage realign wherever they start. Capture groups are as in SENTENCE_PATTERN.
_CLAUSE_BOUNDARY = r"\S{5,}+\s++\S{1,3}+(?!\S)"
CLAUSE_PATTERN = rf"\s*+((?:(?!{_CLAUSE_BOUNDARY})\S++\s++(?=\S)){{0,11}}+\S++)\s*+"


def remove_repeated_spans(
    docs: DataFrame,
    *,
    span_sentences: int = 3,
    min_chars: int = 50,
    enough_chars: int = 150,
    run_on_words: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sentence covered by a span that also occurs earlier, and add ``n_sentences`` and ``n_removed``.

    A span starts at every sentence. It is ``span_sentences`` long, but ends early on reaching
    ``enough_chars``, so that passages of a few long sentences are detected too. A span under ``min_chars``
    can repeat by chance, so it is extended to that length, or ignored if the text ends first. Sentences
    longer than ``run_on_words``, as in unpunctuated transcripts, are split into clauses that each count as
    a sentence. Spans are compared by a 128-bit hash of their sentences, ignoring the whitespace between
    them. They are matched against the original input and never cross document boundaries.

    Earlier means in an earlier document or earlier in the same one, so among duplicate rows one keeps its
    text. The remaining text is unchanged, null text stays null, and no row is dropped, even if emptied.
    Null and empty texts have no sentences. Result columns overwrite input columns of the same name.
    """
    if span_sentences < 1 or run_on_words < 1:
        raise ValueError("span_sentences and run_on_words must be positive")
    indexed_docs = assign_doc_index(docs, id_col, text=F.col(text_col).cast("string"))
    span_sql = let(
        "named_struct('start', start, 'n', n, 'wording', array_join(slice(sentences, start + 1, n), '\\n'))",
        n=_span_length_sql(span_sentences, min_chars, enough_chars),
    )
    all_spans_sql = let(
        f"transform(sentences, (sentence, start) -> {span_sql})",
        sentences=f"transform({_split_sentences_sql(run_on_words, group=1)}, sentence -> rtrim(sentence))",
        sizes="transform(sentences, sentence -> length(sentence))",
    )
    spans = indexed_docs.selectExpr("doc", f"inline({all_spans_sql})").filter(
        f"length(wording) >= {min_chars}"
    )
    hash_exprs = "xxhash64(wording) AS high", "xxhash64(n, wording) AS low"
    hashed_spans = store(
        spans.selectExpr("doc", "start", "start + n AS stop", *hash_exprs)
    )
    duplicate_spans = merge_spans(
        find_duplicate_rows(hashed_spans, ["high", "low"], ["doc", "start"])
    )

    sentences_sql = f"{_split_sentences_sql(run_on_words, group=0)} AS sentences"
    annotated_docs = with_text(
        indexed_docs.join(duplicate_spans, "doc", "left"), text_col
    ).selectExpr("*", sentences_sql)
    retained_sql = f"transform({span_gaps_sql('size(sentences)')}, gap -> slice(sentences, gap.start + 1, gap.stop - gap.start))"
    result_exprs = {
        text_col: f"IF(spans IS NULL, text, array_join(flatten({retained_sql}), ''))",
        "n_sentences": "bigint(size(sentences))",
        "n_removed": "coalesce(n_covered, 0)",
    }
    return restore_input_columns(annotated_docs, result_exprs)


def _split_sentences_sql(run_on_words: int, group: int) -> str:
    """Build SQL to split ``text`` into sentences, and run-on ones into clauses. Group 0 keeps surrounding whitespace."""
    run_on_pattern = quoted(rf"^\s*+(?:\S++\s++){{{run_on_words}}}+\S")
    is_run_on = (
        f"octet_length(whole) > {2 * run_on_words} AND whole RLIKE {run_on_pattern}"
    )
    segments = f"IF({is_run_on}, regexp_extract_all(whole, {quoted(CLAUSE_PATTERN)}, {group}), array(whole))"
    return f"flatten(transform(regexp_extract_all(coalesce(text, ''), {quoted(SENTENCE_PATTERN)}, {group}), whole -> {segments}))"


def _span_length_sql(span_sentences: int, min_chars: int, enough_chars: int) -> str:
    """Build SQL for the sentence count of the span at ``start``, given sentence ``sizes``, or null if too few remain."""

    def char_count_sql(count: int) -> str:
        return " + 1 + ".join(
            f"get(sizes, start + {offset})" for offset in range(count)
        )

    early_stop_cases = " ".join(
        f"WHEN {char_count_sql(count)} >= {enough_chars} THEN {count}"
        for count in range(1, span_sentences)
    )
    extend_step = f"IF(run.chars >= {min_chars}, run, named_struct('n', run.n + 1, 'chars', run.chars + 1 + size))"
    lookahead_sizes = f"slice(sizes, start + 1, {min_chars + 1})"
    extended_length = f"aggregate({lookahead_sizes}, named_struct('n', 0, 'chars', -1), (run, size) -> {extend_step}).n"
    has_min_chars = f"{char_count_sql(span_sentences)} >= {min_chars}"
    return f"CASE {early_stop_cases} WHEN {has_min_chars} THEN {span_sentences} WHEN NOT {has_min_chars} THEN {extended_length} END"
