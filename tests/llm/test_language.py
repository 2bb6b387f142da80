from __future__ import annotations

import math
import zlib
from collections import Counter

import pytest
import regex

from tests.comparison import sample_dir
from tests.llm.corpora import (
    collect_by_id,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from visitmart.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language_score,
)
from visitmart.llm.queries import language_id, read_corpus_table
from visitmart.operators.frames import create_small_df

SCHEMA = "doc_id bigint, text string, lang string"
LABELLED_DOCS = [
    (1, "The weather is thawing, and the thing is nothing.", "en"),
    (2, "Die Zeitung schreibt, die Wohnung ist schön.", "de"),
    (None, "Привет, это простой текст", "ru"),
    (4, "unlabelled words teach nothing", None),
    (5, None, "fr"),
]


def extract_features(word: str, length: int) -> list[str]:
    ngrams = [
        f" {word} "[start : start + length] for start in range(len(word) + 3 - length)
    ]
    return [ngram for ngram in ngrams if ngram != " "] if length else [word]


def brute_force_predict(text: str) -> tuple[str, float]:
    feature_counts = {
        lang: {
            length: Counter(
                f
                for word in regex.findall(r"\pL+", sample.lower())
                for f in extract_features(word, length)
            )
            for length in range(6)
        }
        for _, sample, lang in sorted(LABELLED_DOCS[:3], key=lambda row: row[2])
    }
    log_scores = dict.fromkeys(feature_counts, 0.0)
    words = regex.findall(r"\pL+", text.lower())
    scored_words = []
    for word in words:
        for length in (0, 5, 4, 3, 2, 1):
            if known_features := [
                f
                for f in extract_features(word, length)
                if any(f in counts[length] for counts in feature_counts.values())
            ]:
                for lang, counts in feature_counts.items():
                    probabilities = (
                        counts[length][f] / counts[length].total() or 1e-7
                        for f in known_features
                    )
                    log_scores[lang] += sum(map(math.log, probabilities)) / len(
                        known_features
                    )
                scored_words.append(word)
                break
    best_lang = max(log_scores, key=log_scores.get)
    normalizer = sum(
        math.exp((score - log_scores[best_lang]) / math.sqrt(len(scored_words) or 1))
        for score in log_scores.values()
    )
    return best_lang, len("".join(scored_words)) / len("".join(words)) / normalizer


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        with_conflicting_columns(create_small_df(spark, LABELLED_DOCS, SCHEMA))
    )


def test_held_out_accuracy(spark):
    predictions = collect_by_id(language_id(spark, sample_dir("sf0.01")))
    rows = read_sample_rows("documents", "sf0.01")
    held_out = [row for row in rows if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2]
    assert {row["doc_id"] for row in held_out} == {
        row.doc_id for row in predictions.values() if row.held_out
    }
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions.values()
    )
    assert sum(
        predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out
    ) >= 0.97 * len(held_out)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    labels = {
        doc_id: "leak" if zlib.crc32(str(doc_id).encode()) % 4 == 2 else "en"
        for doc_id in range(40)
    }
    rows = [(doc_id, f"{lang} words", lang) for doc_id, lang in labels.items()]
    create_small_df(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert {row.lang_pred for row in language_id(spark, str(tmp_path)).collect()} == {
        "en"
    }


def test_word_and_ngram_backoff_scores_match_brute_force(spark, model):
    texts = [
        "THE",
        "die",
        "Ordnung",
        "thinking",
        "прости",
        "e",
        "qqh",
        "is ist 漢字",
        "漢字",
        "wohn" * 20_000,
    ]
    predictions = collect_by_id(
        identify_language(documents(spark, enumerate(texts)), model)
    )
    assert [predictions[doc_id].lang_pred for doc_id in range(5)] == [
        "en",
        "de",
        "de",
        "en",
        "ru",
    ]
    for doc_id, text in enumerate(texts):
        lang, score = brute_force_predict(text)
        assert (predictions[doc_id].lang_pred, predictions[doc_id].score) == (
            lang,
            pytest.approx(score, rel=1e-4),
        )


def test_long_text_is_scored_without_truncation(spark, model):
    text = "the " * 50_000 + "die " * 60_000
    assert (
        identify_language(documents(spark, [(1, text)]), model).first().lang_pred
        == "de"
    )


def test_texts_without_letters_are_undetermined_and_rejected(spark, model):
    texts = [None, "", "12 + 3!", "\u0301", "漢字", "the thing", "the thing"]
    docs = with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    predictions = {
        row.text: (row.lang_pred, row.score)
        for row in identify_language(docs, model).collect()
    }
    assert [predictions[text] for text in texts[:5]] == [("und", 0)] * 4 + [("de", 0)]
    assert (
        filter_by_language_score(docs, model).collect()
        == docs.filter("text = 'the thing'").collect()
    )


@pytest.mark.parametrize("languages", [["en"], ["en", "de"]])
def test_rejects_text_mostly_in_unseen_script(spark, model, languages):
    texts = [
        "Привет, это простой текст",
        "Это простой текст: the thing",
        "The weather is thawing: привет",
    ]
    filtered_df = filter_by_language_score(
        documents(spark, enumerate(texts)), model.filter(model.lang.isin(languages))
    )
    assert [row.text for row in filtered_df.collect()] == texts[2:]


def test_model_respects_max_features(spark):
    docs = read_corpus_table(spark, sample_dir("sf0.001"), "documents")
    counts_df = (
        fit_language_model(docs, docs_per_language=10, max_features=2400)
        .groupBy("lang", "gram_length")
        .count()
    )
    counts = [row["count"] for row in counts_df.collect()]
    assert len(counts) == 24 and 90 < max(counts) <= 100


def test_handles_empty_input_and_empty_model(spark, model):
    assert identify_language(documents(spark, []), model).collect() == []
    empty_model = fit_language_model(create_small_df(spark, [], SCHEMA))
    assert tuple(
        identify_language(documents(spark, [(1, "the")]), empty_model).first()
    ) == (1, "the", "und", 0)
