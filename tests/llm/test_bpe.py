from __future__ import annotations

import base64
import hashlib
import os
import struct
from pathlib import Path

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import sample_dir
from tests.llm.corpora import (
    collect_by_id,
    documents,
    get_physical_plan,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from visitmart.llm.bpe import SPLIT_PATTERN, BytePairCodec, split_into_segments
from visitmart.llm.queries import bpe_digests, load_default_codec
from visitmart.operators.frames import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's   they'll \n\n  x<|endoftext|>  ",
    "漢字だけ。空白なし、" * 40,
    "👩‍👩‍👧 e\u0301\x00\x1c\x85\u2028 ",
    "a" * 500 + " " * 500 + "1" * 500,
    random_text(1, 30_000),
]


@pytest.fixture(scope="module")
def rank_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken"


@pytest.fixture(scope="module")
def whole(rank_file) -> tiktoken.Encoding:
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_sample_digests_match_tiktoken(spark, whole):
    actual = collect_by_id(bpe_digests(spark, sample_dir("sf0.001")))
    for row in read_sample_rows("documents"):
        token_ids = whole.encode_ordinary(row["text"])
        packed_ids = struct.pack(f"<{len(token_ids)}I", *token_ids)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (packed_ids, row["text"].encode())
        )
        assert tuple(actual[row["doc_id"]]) == (row["doc_id"], len(token_ids), *digests)


@pytest.mark.parametrize("segment_chars", [7, 1 << 16])
def test_segmented_encoding_matches_unsegmented_and_round_trips(
    spark, rank_file, whole, segment_chars
):
    codec = BytePairCodec(spark, rank_file, segment_chars)
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    )
    rows = codec.decode(codec.encode(docs.selectExpr("*", "0 AS token_ids"))).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        assert row.token_ids == whole.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode() and row.size == "mine"


@settings(max_examples=500, deadline=None, database=None)
@given(st.text("ab's tl \n\t1.!漢。é\u00a0\x1c", max_size=60), st.integers(1, 12))
def test_segmentation_preserves_regex_matches(text, max_chars):
    matches = [
        match
        for segment, is_single_match in split_into_segments(text, max_chars)
        for match in (
            [segment] if is_single_match else regex.findall(SPLIT_PATTERN, segment)
        )
    ]
    assert matches == regex.findall(SPLIT_PATTERN, text)


def test_long_runs_without_safe_split_point_round_trip(spark):
    codec = load_default_codec(spark)
    decoded_df = codec.decode(
        codec.encode(
            documents(spark, [(1, " " * 1_500_000 + "x"), (2, "ab" * 500_000)])
        )
    )
    assert decoded_df.filter("decoded = binary(text)").count() == 2


def test_decode_returns_raw_bytes_or_null(spark, whole):
    partial_char_ids = whole.encode_ordinary("𝄞")[:1]
    token_id_lists = [partial_char_ids, None, [], [1, None], [50_256], [-1], [64, 65]]
    tokens_df = create_small_df(
        spark, enumerate(token_id_lists), "doc_id int, token_ids array<int>"
    )
    actual = collect_by_id(load_default_codec(spark).decode(tokens_df))
    expected = [
        whole.decode_bytes(partial_char_ids),
        None,
        b"",
        None,
        None,
        None,
        b"ab",
    ]
    assert [actual[doc_id].decoded for doc_id in range(len(token_id_lists))] == expected


def test_empty_input_returns_no_rows(spark):
    codec = load_default_codec(spark)
    assert codec.decode(codec.encode(documents(spark, []))).collect() == []


def test_rejects_vocabulary_missing_byte_tokens(spark, tmp_path):
    (tmp_path / "short.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="255 of the 256"):
        BytePairCodec(spark, tmp_path / "short.tiktoken")


def test_encode_verified_flags_invalid_utf8_without_extra_udf(spark):
    codec = load_default_codec(spark)
    texts = [None, "", "naïve 😀 text", "naïve 😀 text", "a long text. " * 20_000]
    # Add a synthetic row containing invalid UTF-8.
    docs = documents(spark, enumerate(texts)).union(
        spark.sql("SELECT 9L, string(X'61FF')")
    )
    verified_df = codec.encode_verified(
        with_conflicting_columns(docs).selectExpr("*", "0 AS token_ids")
    )
    assert get_physical_plan(verified_df).count("ArrowEvalPython") == get_physical_plan(
        codec.encode(docs)
    ).count("ArrowEvalPython")
    expected = {
        doc_id: (row.token_ids, doc_id != 9)
        for doc_id, row in collect_by_id(codec.encode(docs)).items()
    }
    assert {
        doc_id: (row.token_ids, row.decodes_to_text)
        for doc_id, row in collect_by_id(verified_df).items()
    } == expected
    assert codec.encode_verified(documents(spark, [])).collect() == []
