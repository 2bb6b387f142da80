"""Word-based language identification with backoff to progressively shorter character n-grams.

Implements Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language
Identification" (2016). A word is a lowercased sequence of Unicode letters and marks.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitmart.llm.arrays import expand_ranges
from visitmart.llm.rows import expand_struct
from visitmart.llm.runtime import limit_arrow_batch_size, store
from visitmart.operators.frames import summarize

UNDETERMINED = "und"
MAX_MODEL_FEATURES = 4_000_000

# Sentinel value of the gram_length column for whole-word features.
_WORD_GRAM_LENGTH = 0
# Longer words contribute only their n-grams to the model, which bounds the size of a feature.
_MAX_WORD_LENGTH = 40
# A language's default score for a feature seen only in other languages.
_UNSEEN_LOG_FREQUENCY = math.log(1e-7)


def fit_language_model(
    labelled_docs: DataFrame,
    *,
    docs_per_language: int = 5_000,
    max_features: int = 1_200_000,
    max_ngram_length: int = 5,
    text_col: str = "text",
    lang_col: str = "lang",
    id_col: str = "doc_id",
) -> DataFrame:
    """Fit a model with columns ``lang``, ``gram_length`` (0 for words), ``feature`` and ``log_frequency``.

    Training uses about ``docs_per_language`` rows per language, sampled by a hash of the id and
    the text. Rows with a null text or language are ignored. Each language and n-gram length
    keeps its most frequent features, up to an equal share of ``max_features``.
    """
    docs = labelled_docs.select(
        F.col(id_col).alias("id"),
        F.col(lang_col).alias("lang"),
        F.col(text_col).alias("text"),
    )
    docs = docs.selectExpr("id", "string(lang) AS lang", "string(text) AS text").filter(
        "lang IS NOT NULL"
    )
    fractions = summarize(docs, ["lang"], f"{docs_per_language} / count(*) AS share")
    fraction_by_lang = dict(fractions.take(max_features // (max_ngram_length + 1) + 1))
    quota = max_features // ((max_ngram_length + 1) * max(len(fraction_by_lang), 1))
    if not quota:
        raise ValueError(f"{max_features} features are too few for so many languages")
    fraction_map = F.map_from_arrays(
        F.lit(list(fraction_by_lang)).cast("array<string>"),
        F.lit(list(fraction_by_lang.values())),
    )
    sample = docs.filter(
        F.expr("pmod(xxhash64(id, text), 1e12D) / 1e12D")
        < F.try_element_at(fraction_map, "lang")
    )

    @F.arrow_udf("array<string>")
    def split_words(texts: pa.Array) -> pa.Array:
        return _split_words(texts)

    limit_arrow_batch_size(labelled_docs)
    words = sample.select(
        "lang", F.explode(split_words(F.make_valid_utf8("text"))).alias("word")
    ).filter("word <> ''")
    word_counts = summarize(words, ["lang", "word"], "count(*) AS n")
    ngram_exprs = (
        f"regexp_extract_all(concat(' ', word, ' '), '(?=(.{{{n}}})).')"
        for n in range(1, max_ngram_length + 1)
    )
    features_expr = f"posexplode(array(array(word), {', '.join(ngram_exprs)})) AS (gram_length, features)"
    features = word_counts.selectExpr("lang", "n", features_expr).selectExpr(
        "*", "explode(features) AS feature"
    )
    valid_features = features.filter(
        f"feature <> ' ' AND length(feature) <= {_MAX_WORD_LENGTH}"
    )
    return _select_top_features(
        store(
            summarize(valid_features, ["lang", "gram_length", "feature"], "sum(n) AS n")
        ),
        quota,
    )


def identify_language(
    docs: DataFrame, model: DataFrame, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, based only on the words of each full text.

    A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary
    word gets the mean over its known n-grams, at the longest length that has a match. The score is the highest
    softmax probability of the totals divided by the square root of the word count, so short texts get lower
    confidence. It is scaled by the fraction of letters in scored words, so an unknown script scores 0.

    A text that is null or has no letters gets 'und' with score 0, as does every text if the model is empty.
    Ties, such as for an unknown script, go to the first language in code point order. Duplicate rows get
    identical results, and existing columns with the output names are overwritten.
    """
    return expand_struct(docs, _build_prediction_column(docs, model, text_col))


def filter_by_language_score(
    docs: DataFrame, model: DataFrame, min_score: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Return the rows, unchanged, for which ``identify_language`` detects a language with at least ``min_score``."""
    predictions = docs.select(
        F.struct("*").alias("row"),
        _build_prediction_column(docs, model, text_col).alias("found"),
    )
    return predictions.filter(
        f"found.lang_pred <> '{UNDETERMINED}' AND found.score >= {min_score}"
    ).select("row.*")


def _select_top_features(counts: DataFrame, quota: int) -> DataFrame:
    """Keep at most ``quota`` of the most frequent features per language and n-gram length.

    Thresholds come from a histogram of the counts, so no task sorts a language's features. A hash breaks ties.
    """
    partition_clause = "PARTITION BY lang, gram_length"
    scored = counts.selectExpr("*", "n * 16 + pmod(hash(feature), 16) AS grade")
    histogram = summarize(
        scored, ["lang", "gram_length", "grade"], "count(*) AS features", "sum(n) AS n"
    ).selectExpr(
        "*",
        f"sum(features) OVER ({partition_clause} ORDER BY grade DESC) AS so_far",
        f"sum(n) OVER ({partition_clause}) AS total",
    )
    within_quota = histogram.filter(f"so_far <= {quota}")
    # Safe to broadcast: the number of thresholds is below the model's feature limit.
    thresholds = F.broadcast(
        summarize(
            within_quota,
            ["lang", "gram_length"],
            "min(grade) AS cut",
            "max(total) AS total",
        )
    )
    top_features = scored.join(thresholds, ["lang", "gram_length"]).filter(
        "grade >= cut"
    )
    return top_features.selectExpr(
        "lang", "gram_length", "feature", "ln(n / total) AS log_frequency"
    )


class _Lexicon(NamedTuple):
    """Lookup tables for a model. Feature ids are consecutive across all n-gram lengths."""

    # N-gram length -> (first feature id, vocabulary).
    features: dict[int, tuple[int, pa.Array]]
    # Language -> (feature ids, log frequency gains over an unseen feature).
    gains: dict[str, tuple[np.ndarray, np.ndarray]]
    size: int


def _build_prediction_column(
    docs: DataFrame, model: DataFrame, text_col: str
) -> Column:
    model_table = (
        model.select("lang", "gram_length", "feature", "log_frequency")
        .limit(MAX_MODEL_FEATURES + 1)
        .toArrow()
    )
    if model_table.num_rows > MAX_MODEL_FEATURES:
        raise ValueError(
            f"a model of more than {MAX_MODEL_FEATURES} features is too large to broadcast"
        )
    lexicon = docs.sparkSession.sparkContext.broadcast(
        tuple(_build_lexicon(model_table))
    )

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return _predict(texts, _Lexicon(*lexicon.value))

    limit_arrow_batch_size(docs)
    # Marked nondeterministic only to stop Spark from evaluating the UDF a second time for a filter.
    return predict_language.asNondeterministic()(
        F.make_valid_utf8(F.col(text_col).cast("string"))
    )


def _build_lexicon(model: pa.Table) -> _Lexicon:
    lengths = model["gram_length"].to_numpy()
    feature_ids = np.zeros(model.num_rows, np.int32)
    features, num_features = {}, 0
    for length in np.unique(lengths).tolist():
        encoded = (
            model["feature"]
            .filter(lengths == length)
            .combine_chunks()
            .dictionary_encode()
        )
        features[length] = num_features, encoded.dictionary
        feature_ids[lengths == length] = num_features + encoded.indices.to_numpy()
        num_features += len(encoded.dictionary)
    gains = np.maximum(
        model["log_frequency"].to_numpy() - _UNSEEN_LOG_FREQUENCY, 0
    ).astype(np.float32)
    rows_by_lang = {
        lang: pc.indices_nonzero(pc.equal(model["lang"], lang)).to_numpy()
        for lang in sorted(model["lang"].unique().to_pylist())
    }
    return _Lexicon(
        features,
        {lang: (feature_ids[rows], gains[rows]) for lang, rows in rows_by_lang.items()},
        num_features,
    )


def _split_words(texts: pa.Array) -> pa.ListArray:
    return pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\pL\pM]+")


def _predict(texts: pa.Array, lexicon: _Lexicon) -> pa.StructArray:
    word_lists = _split_words(texts)
    text_indices = pc.list_parent_indices(word_lists).to_numpy()
    encoded_words = word_lists.flatten().dictionary_encode()
    word_ids = encoded_words.indices.to_numpy()
    unique_words = encoded_words.dictionary
    matched_word_ids, matched_feature_ids = _lookup_features(unique_words, lexicon)
    match_counts = np.bincount(matched_word_ids, minlength=len(unique_words))
    scored_word_counts = np.bincount(
        text_indices, match_counts[word_ids] > 0, len(texts)
    )

    totals = np.zeros((max(len(lexicon.gains), 1), len(texts)))
    for lang_totals, (feature_ids, gains) in zip(totals, lexicon.gains.values()):
        dense_gains = np.zeros(lexicon.size, np.float32)
        dense_gains[feature_ids] = gains
        gain_sums = np.bincount(
            matched_word_ids, dense_gains[matched_feature_ids], len(unique_words)
        )
        lang_totals[:] = np.bincount(
            text_indices,
            (gain_sums / np.maximum(match_counts, 1))[word_ids],
            len(texts),
        )

    odds = np.exp(
        (totals - totals.max(axis=0)) / np.sqrt(np.maximum(scored_word_counts, 1))
    )
    word_lengths = pc.utf8_length(unique_words).to_numpy()
    letter_counts = np.bincount(text_indices, word_lengths[word_ids], len(texts))
    scored_letter_counts = np.bincount(
        text_indices, (word_lengths * (match_counts > 0))[word_ids], len(texts)
    )
    scores = scored_letter_counts / np.maximum(letter_counts, 1) / odds.sum(axis=0)

    has_letter = (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    has_prediction = has_letter & bool(lexicon.gains)
    predicted_langs = pa.array([UNDETERMINED, *lexicon.gains]).take(
        np.where(has_prediction, totals.argmax(axis=0) + 1, 0)
    )
    return pa.StructArray.from_arrays(
        [predicted_langs, np.where(has_prediction, scores, 0)], ["lang_pred", "score"]
    )


def _lookup_features(
    words: pa.Array, lexicon: _Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    """Return paired word indices and feature ids, backing off from an unknown word to its longest known n-grams."""
    unmatched = pc.binary_length(words).to_numpy() > 0
    matched_word_ids = [np.empty(0, int)]
    matched_feature_ids = [np.empty(0, int)]
    for length in sorted(
        lexicon.features, key=lambda length: (length != _WORD_GRAM_LENGTH, -length)
    ):
        first_feature_id, vocabulary = lexicon.features[length]
        word_ids = np.flatnonzero(unmatched)
        candidates = words.filter(unmatched)
        if length != _WORD_GRAM_LENGTH:
            parent_indices, candidates = _extract_ngrams(candidates, length)
            word_ids = word_ids[parent_indices]
        vocab_indices = pc.index_in(candidates, vocabulary).fill_null(-1).to_numpy()
        matched_word_ids.append(word_ids[vocab_indices >= 0])
        matched_feature_ids.append(first_feature_id + vocab_indices[vocab_indices >= 0])
        unmatched[matched_word_ids[-1]] = False
    return np.concatenate(matched_word_ids), np.concatenate(matched_feature_ids)


def _extract_ngrams(words: pa.Array, length: int) -> tuple[np.ndarray, pa.Array]:
    """Return parent word indices and character n-grams, after padding each word with a space on both sides."""
    padded_lengths = pc.utf8_length(words).to_numpy() + 2
    code_points = np.frombuffer(
        f" {'  '.join(words.to_pylist())} ".encode("utf-32-le"), "<u4"
    )
    parent_indices, starts = expand_ranges(
        np.cumsum(padded_lengths) - padded_lengths,
        np.maximum(padded_lengths - length + 1, 0),
    )
    ngrams = np.stack(
        [code_points[starts + offset] for offset in range(length)], axis=1
    )
    return parent_indices, pa.array(ngrams.view(f"<U{length}").ravel(), pa.string())
