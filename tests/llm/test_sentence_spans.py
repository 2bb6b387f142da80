from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise

from tests.comparison import sample_dir
from tests.llm.corpora import (
    collect_by_id,
    documents,
    random_text,
    uses_python_udf,
    read_sample_rows,
    with_conflicting_columns,
)
from visitmart.llm.queries import sentence_span_dedup
from visitmart.llm.sentence_spans import remove_repeated_spans

A, B, C, D, E = (
    random_text(seed, 5) + terminator
    for seed, terminator in enumerate([".", "!", '?"', "...", "."])
)


def split_clauses(sentence: str) -> list[str]:
    words = re.findall(r"\s*\S+\s*", sentence)
    if len(words) <= 50:
        return [sentence]
    clauses = [[words[0]]]
    for prev_word, word in pairwise(words):
        if len(clauses[-1]) == 12 or (
            len(prev_word.strip()) >= 5 and len(word.strip()) <= 3
        ):
            clauses.append([])
        clauses[-1].append(word)
    return ["".join(clause) for clause in clauses]


def brute_force_dedup(texts: dict[int, str]) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        raw_sentences = re.findall(
            r"""(?s)\s*.+?(?:(?<=[.!?])["')\]]*\s+|\n\s*|\Z)""", texts[doc_id]
        )
        sentences, removed_indices = [
            clause for sentence in raw_sentences for clause in split_clauses(sentence)
        ], set()
        for start in range(len(sentences)):
            for stop in range(start + 1, len(sentences) + 1):
                span_text = "\n".join(
                    sentence.strip() for sentence in sentences[start:stop]
                )
                if len(span_text) >= (50 if stop - start >= 3 else 150):
                    if span_text in seen:
                        removed_indices.update(range(start, stop))
                    seen.add(span_text)
                    break
        deduplicated_text = "".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed_indices
        )
        results[doc_id] = (
            doc_id,
            deduplicated_text,
            len(sentences),
            len(removed_indices),
        )
    return results


def deduplicate_texts(spark, texts: list[str | None], **options) -> list[str | None]:
    rows_by_id = collect_by_id(
        remove_repeated_spans(documents(spark, enumerate(texts)), **options)
    )
    return [rows_by_id[doc_id].text for doc_id in range(len(texts))]


def test_sample_matches_brute_force_without_python_udf(spark):
    result_df = sentence_span_dedup(spark, sample_dir("sf0.01"))
    expected = brute_force_dedup(
        {row["doc_id"]: row["text"] for row in read_sample_rows("documents", "sf0.01")}
    )
    assert {
        doc_id: tuple(row) for doc_id, row in collect_by_id(result_df).items()
    } == expected
    assert not uses_python_udf(result_df)


def test_removes_duplicate_spans_and_keeps_first_occurrence(large_scale):
    long_sentence = random_text(9, 40) + "."
    cases = {
        f"{A} {B} {C} {D} {long_sentence}": f"{A} {B} {C} {D} {long_sentence}",
        f"{E} {A}\n{B}  {C}\r\n{D} {E}": f"{E} {E}",
        f"{A} {B} {E}": f"{A} {B} {E}",
        f"{C} {A} {E} {C} {A} {E} {C}": f"{C} {A} {E} ",
        f"Before. {long_sentence} After 3.5 days": "Before. After 3.5 days",
        "Yes. No. Yes. No. Yes. No.": "Yes. No. Yes. No. Yes. No.",
        f"{B} {C}": f"{B} {C}",
        D: D,
    }
    assert deduplicate_texts(large_scale, list(cases)) == list(cases.values())


def test_detects_unpunctuated_duplicate_at_any_offset(spark):
    passage = random_text(7, 120)
    texts = [
        f" {random_text(20 + offset, 20 + offset)} {passage} {random_text(40 + offset, 20)}\t\n"
        for offset in range(13)
    ]
    actual = deduplicate_texts(spark, texts)
    assert actual == [
        expected_text
        for _, expected_text, _, _ in brute_force_dedup(dict(enumerate(texts))).values()
    ]
    assert actual[0] == texts[0]
    for offset, text in enumerate(actual[1:], 1):
        assert (
            random_text(20 + offset, 20 + offset) in text
            and random_text(40 + offset, 20) in text
        )
        assert len(texts[offset].split()) - len(text.split()) > 90


def test_deduplicates_long_run_of_short_sentences(spark):
    menu = "".join(f"Item {i}\n" for i in range(12))
    assert deduplicate_texts(spark, [menu, f"{A}\n{menu}{B}", menu[:35]]) == [
        menu,
        f"{A}\n{B}",
        menu[:35],
    ]


def test_handles_edge_case_and_long_texts(spark):
    long_text = " ".join(random_text(seed, 4) + "." for seed in range(10, 20_000))
    cjk_text = "一二三。四五六！七八九？"
    unchanged_texts = [
        None,
        "",
        " \n ",
        "...",
        "x" * 300_000,
        "1.2" * 50_000,
        random_text(8, 50_000),
        long_text,
        cjk_text,
    ]
    actual = deduplicate_texts(
        spark, [*unchanged_texts, f"{long_text} The end.", cjk_text + "十"], min_chars=5
    )
    assert actual == [*unchanged_texts, "The end.", "十"]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = f"{A} {B} {C}"
    docs = with_conflicting_columns(
        documents(spark, [(None, text), *[(4, text)] * 3])
    ).selectExpr("*", "'x' AS n_removed")
    actual = Counter(
        (row.doc_id, row.text, row.n_removed, row.spans)
        for row in remove_repeated_spans(docs).collect()
    )
    assert actual == {
        (4, text, 0, "mine"): 1,
        (4, "", 3, "mine"): 2,
        (None, "", 3, "mine"): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_texts(spark, []) == []
