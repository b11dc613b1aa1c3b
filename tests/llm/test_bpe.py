"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import hashlib
from itertools import product

import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from barflow.llm import queries
from barflow.llm.bpe import BytePairCodec
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_edge_case_documents_df,
    to_multiset,
    read_sample_table,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
PIECES = [
    "".join(letters).encode()
    for n in range(2, 6)
    for letters in product("ab", repeat=n)
]


def make_tiktoken_encoder(codec):
    options = {
        "pat_str": codec.pattern,
        "mergeable_ranks": codec.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("same ranks", **options).encode_ordinary


@pytest.fixture(scope="module")
def codec():
    return queries.load_production_codec()


@pytest.fixture(scope="module")
def expected_ids(codec):
    return make_tiktoken_encoder(codec)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(st.text("aeilst' \n\t\x1c\x85 019!.éß日本😀"), min_size=1))
@example(
    texts=["a" * 5001, " " * 300 + "x", "<|endoftext|>", "They'll've 1,000s\r\n\r\n"]
)
def test_token_ids_match_tiktoken(codec, expected_ids, texts):
    encoded = codec.encode_block([text.encode() for text in texts])
    assert encoded.to_pylist() == list(map(expected_ids, texts))


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(st.permutations(PIECES), st.integers(0, 60), st.lists(st.text("ab"), min_size=1))
def test_arbitrary_merge_ranks_match_tiktoken(pieces, num_merges, texts):
    codec = BytePairCodec(
        BYTE_RANKS
        | {piece: 256 + rank for rank, piece in enumerate(pieces[:num_merges])}
    )
    texts = [*texts, "ab" * 20, "a" * 21, "aab" * 9]
    encoded = codec.encode_block([text.encode() for text in texts])
    assert encoded.to_pylist() == list(map(make_tiktoken_encoder(codec), texts))


def test_query_hashes_token_ids_and_decoded_bytes(spark, sample_dir, expected_ids):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = set()
    for doc_id, text in read_sample_table(sample_dir, "documents")[
        ["doc_id", "text"]
    ].values:
        ids = expected_ids(text)
        expected.add(
            (doc_id, len(ids), hash_text(",".join(map(str, ids))), hash_text(text))
        )
    assert to_multiset(queries.token_round_trips(spark, sample_dir)) == dict.fromkeys(
        expected, 1
    )


def test_edge_case_rows_round_trip(spark, codec):
    docs = make_edge_case_documents_df(spark)
    round_trip = codec.decode(codec.encode("text"))
    assert [text for (text,) in docs.select(round_trip).collect()] == [
        (row[1] or "").encode() for row in EDGE_CASE_ROWS
    ]
    assert not docs.limit(0).select(round_trip).collect()
    # This text is deliberately invalid UTF-8.
    invalid_utf8_df = spark.range(1).select(
        lit(b"ab\xff\xc3 cd").cast("string").alias("text")
    )
    assert invalid_utf8_df.select(round_trip).first()[0] == b"ab\xff\xc3 cd"


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([104, None, -1, 999, 105],)], "ids array<int>"
    )
    assert ids_df.select(BytePairCodec(BYTE_RANKS).decode("ids")).collect() == [
        (b"",),
        (b"hi",),
    ]


def test_rejects_incomplete_vocabulary():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec({b"a": 0})
