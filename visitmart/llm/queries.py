"""Queries that run the corpus operators with production parameters on a directory of ``NAME.parquet`` tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitmart.llm.bpe import BytePairCodec, pack_token_ids
from visitmart.llm.cover_tree import top_inner_products
from visitmart.llm.hnsw import build_index, nearest_neighbours
from visitmart.llm.language import fit_language_model, identify_language
from visitmart.llm.mixing import Mixture, assign_cyclic_weights
from visitmart.llm.pseudonyms import pseudonymize
from visitmart.llm.sentence_spans import remove_repeated_spans
from visitmart.llm.simhash import SimHash
from visitmart.llm.suffix_array import remove_repeated_bytes
from visitmart.llm.urls import UrlRule, classify_urls

SECRET_CONFIG_KEY = "spark.visitmart.pseudonyms.secret"

NEAR_DUPLICATES = SimHash(shingle_words=3, max_distance=2)

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

# DuckDB equivalent of exact_top_k, used as the reference in tests.
TOP_INNER_PRODUCTS_SQL = """
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS components
    FROM embeddings
    WHERE len(embedding) > 0 AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.components, c.components)::BIGINT AS score
    FROM whole q JOIN whole c ON q.vec_id <> c.vec_id AND len(q.components) = len(c.components)
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_default_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture with cyclic source weights 5, 2, 1, a budget of 150% of all words and at most two epochs per source."""
    return Mixture(assign_cyclic_weights(docs, (5, 2, 1)), volume=1.5, max_epochs=2)


def load_default_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairCodec:
    """Load the 50k byte-level BPE vocabulary from ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    if not (vocab_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(
            "set TOKENIZER_DIR to the folder that holds byte_bpe_50k.tiktoken"
        )
    return BytePairCodec(spark, Path(vocab_dir) / "byte_bpe_50k.tiktoken")


def get_session_secret(spark: SparkSession) -> str:
    """Return the pseudonymization secret. The default is public, so anyone can reverse pseudonyms until one is configured."""
    return spark.conf.get(SECRET_CONFIG_KEY, "for trials only")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the default mixture takes from each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return (
        build_default_mixture(docs)
        .allot(docs)
        .select("doc_id", "size", "source_size", "target", "taken", "source")
    )


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded bytes."""
    codec = load_default_codec(spark)
    round_trip_df = codec.decode(
        codec.encode(read_corpus_table(spark, data_dir, "documents"))
    )
    return round_trip_df.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(pack_token_ids(F.col("token_ids")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by inner product for every 50th vector, quantized to steps of 1/256."""
    # Map non-finite components to null, which excludes the vector. Otherwise floor would turn them into numbers.
    quantized = "transform(embedding, x -> IF(abs(x) < double('inf'), floor(256 * double(x)), NULL)) AS embedding"
    vectors = read_corpus_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", quantized
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    folds = docs.selectExpr(
        "doc_id", "text", "lang", "crc32(binary(string(doc_id))) % 4 <=> 2 AS held_out"
    )
    model = fit_language_model(folds.filter("NOT held_out"))
    return identify_language(folds, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, with the number and kinds of PII values replaced."""
    docs = pseudonymize(
        read_corpus_table(spark, data_dir, "documents"), get_session_secret(spark)
    )
    return docs.selectExpr(
        "doc_id", "text", "bigint(size(pii_kinds)) AS n_replaced", "pii_kinds"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rule, falling back to its host's trust and distrust scores."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten approximate nearest neighbours for every 50th vector, using a sharded HNSW index."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors.filter("vec_id % 100 = 0"), build_index(vectors), k=10
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that also occur earlier, and return per-document counts and a digest of the rest."""
    docs = remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=100
    )
    summary_exprs = "bigint(size(spans)) AS n_spans", "sha2(kept, 256) AS kept_sha256"
    return docs.selectExpr("doc_id", "n_bytes", "n_removed", *summary_exprs)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its connected component of near-duplicates."""
    return NEAR_DUPLICATES.components(read_corpus_table(spark, data_dir, "documents"))


def sentence_span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the sentence spans that occur earlier in the corpus."""
    docs = remove_repeated_spans(read_corpus_table(spark, data_dir, "documents"))
    return docs.select("doc_id", "text", "n_sentences", "n_removed")
