import base64
import os
import sys
from hashlib import sha256
from pathlib import Path
from random import Random

import pytest
import tiktoken
from pyspark.sql import functions as F

from forecourt.llm.byte_pairs import SPLIT_PATTERN, BytePairCodec
from forecourt.llm.jobs import RANK_FILE, load_default_codec, tokenize_documents
from forecourt.llm.perfect_hash import MinimalPerfectHash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import make_df, get_physical_plan, collect_sorted_rows

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def codec():
    return load_default_codec()


@pytest.fixture(scope="module")
def public_encoder():
    lines = (Path(os.environ["TOKENIZER_DIR"]) / RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "public", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("size", [1, 2, 3, 5000])
def test_hash_is_minimal_and_perfect(size):
    keys = [b"", *(str(i).encode() for i in range(1, size))]
    perfect_hash = MinimalPerfectHash(keys)
    assert (
        sorted(map(perfect_hash.slot, keys)) == list(range(size))
        and 0 <= perfect_hash.slot(b"stranger") < size
    )


def test_encoding_matches_tiktoken_for_edge_case_random_and_long_texts(
    spark, codec, public_encoder
):
    rng = Random(0)
    fragments = [
        *"aAe1٣ \n\t\r.'\x1c\x85\u00a0\u2003\u200b\u0301語🚗",
        "'s",
        "'LL",
        "  ",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2000)]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        prose(rng, 300_000),
        "a" * 20_001,
        prose(rng, 4000).replace(" ", ""),
    ]
    docs_df = with_clashing_columns(documents(spark, texts))
    token_ids = codec.encode(F.col("text"))
    rows = (
        docs_df.select("doc_id", token_ids, codec.decode(token_ids))
        .orderBy("doc_id")
        .collect()
    )
    assert [row[1] for row in rows] == [public_encoder(text or "") for text in texts]
    assert [row[2] for row in rows] == [(text or "").encode() for text in texts]


def test_pre_tokenization_matches_tiktoken_for_every_code_point(
    spark, codec, public_encoder
):
    # The apostrophe is only split off as part of the contraction when it follows a letter or number.
    samples = [
        f"{chr(code_point)}'s"
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(samples[start : start + 4096]) for start in range(0, len(samples), 4096)
    ]
    encoded = (
        documents(spark, texts)
        .select("doc_id", codec.encode(F.col("text")).alias("ids"))
        .toArrow()
        .to_pylist()
    )
    assert len(encoded) == len(texts)
    assert [
        row["doc_id"]
        for row in encoded
        if row["ids"] != public_encoder(texts[row["doc_id"]])
    ] == []


def test_whole_pre_token_matches_vocab_without_merge_path(spark):
    small_codec = BytePairCodec({**BYTE_VOCAB, b"abc": 256, b"aa": 300})
    rows = (
        documents(spark, ["abc", "abcd", "aaa"])
        .select(small_codec.encode(F.col("text")))
        .collect()
    )
    assert [token_ids for (token_ids,) in rows] == [[256], [97, 98, 99, 100], [300, 97]]


def test_invalid_token_ids_decode_to_null(spark):
    token_id_lists = [
        [104, 105],
        [],
        [0xC3],
        None,
        [104, None],
        [-1],
        [299],
        [301],
        [300],
    ]
    df = make_df(
        spark, "ids ARRAY<INT>", [(token_ids,) for token_ids in token_id_lists]
    )
    decoded = df.select(
        BytePairCodec({**BYTE_VOCAB, b"aa": 300}).decode(F.col("ids"))
    ).collect()
    assert [text for (text,) in decoded] == [
        b"hi",
        b"",
        b"\xc3",
        None,
        None,
        None,
        None,
        None,
        b"aa",
    ]


def test_invalid_utf8_bytes_become_replacement_characters(spark, codec):
    # The malformed text is synthetic test data.
    (result,) = (
        spark.range(1)
        .select(codec.round_trip(F.unhex(F.lit("61FF")).cast("string")))
        .first()
    )
    assert result.decoded == "a\ufffd".encode()


def test_empty_input_returns_no_rows(spark, codec):
    assert documents(spark, []).select(codec.round_trip(F.col("text"))).collect() == []


def test_job_digests_match_tiktoken_in_single_udf_pass(
    spark, sample_dir, public_encoder
):
    def build_expected_row(doc):
        token_ids = public_encoder(doc["text"])
        texts = (" ".join(map(str, token_ids)), doc["text"])
        return (
            doc["doc_id"],
            len(token_ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )

    result_df = tokenize_documents(spark, sample_dir)
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
    assert collect_sorted_rows(result_df) == sorted(
        map(build_expected_row, read_sample_rows(sample_dir, "documents"))
    )
