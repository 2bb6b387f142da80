"""Five-stage pipeline from raw documents to token IDs. Each stage consumes the previous stage's output.

Every stage except the last preserves its input columns. See the operators in ``visitmart.llm`` for how
nulls, empty and very long texts, ties and duplicate rows are handled. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitmart.llm.language import fit_language_model, filter_by_language_score
from visitmart.llm.pseudonyms import pseudonymize
from visitmart.llm.queries import (
    NEAR_DUPLICATES,
    read_corpus_table,
    get_session_secret,
    load_default_codec,
    build_default_mixture,
)
from visitmart.llm.runtime import store


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no match to a trained language. If none are labelled, all are dropped."""
    return filter_by_language_score(docs, fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return NEAR_DUPLICATES.deduplicate(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms without dropping any documents."""
    return _recompute_n_chars(
        pseudonymize(docs, get_session_secret(spark), kinds_col=None)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit each document once per epoch that samples it, keeping its ID. Documents with no words are dropped."""
    return _recompute_n_chars(build_default_mixture(docs).apply(docs, epoch_col=None))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs and whether they decode back to its text. Null text is treated as empty."""
    encoded_df = load_default_codec(spark).encode_verified(docs)
    n_tokens_expr = "bigint(size(token_ids)) AS n_tokens"
    return encoded_df.selectExpr(
        "doc_id", "lang", "source", "token_ids", n_tokens_expr, "decodes_to_text"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", drop_near_duplicates),
    ("pii_pseudonyms", replace_personal_data),
    ("source_mix", mix_sources),
    ("bpe_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))
