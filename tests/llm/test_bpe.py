"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import struct
import sys
import unicodedata
from itertools import product

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import get_physical_plan, collect_dicts, values
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, read_sample_rows
from tickweave.llm import bpe, queries


def build_reference_encoding(vocabulary: list[bytes]) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module", params=["byte_bpe_50k", "byte_bpe_multi_50k"])
def both(request) -> tuple[bpe.Encoder, tiktoken.Encoding]:
    vocabulary = bpe.read_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], f"{request.param}.tiktoken")
    )
    return bpe.Encoder(vocabulary), build_reference_encoding(vocabulary)


def assert_encodings_match(
    encoder: bpe.Encoder, reference: tiktoken.Encoding, texts: list[str]
) -> None:
    for text, token_ids in zip(
        texts, encoder.encode(pa.array(texts, pa.string())).to_pylist()
    ):
        assert token_ids == reference.encode_ordinary(text), text[:80]


@settings(max_examples=300, deadline=None)
@given(
    st.text(
        st.characters(exclude_categories=["Cs"])
        | st.sampled_from(" \n\t'stelrv0.=\x1c\x85\xa0")
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(both, text):
    assert_encodings_match(*both, [text])


def test_pretokenization_matches_tiktoken_for_assigned_characters(both):
    characters = [
        chr(code_point)
        for code_point in range(0x3400)
        if unicodedata.category(chr(code_point)) != "Cn"
    ]
    assert_encodings_match(
        *both,
        [
            f"a{character}'s 1{character}{character}  .\n\n{character}"
            for character in characters
        ],
    )


def test_pretokenization_matches_tiktoken_for_recent_unicode_letters_and_numbers(both):
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    recent_characters = [
        character
        for character in alphanumerics
        if unicodedata.category(character) == "Cn"
    ]
    assert_encodings_match(
        *both, [f"a{character}'s 1{character}" for character in recent_characters]
    )


def test_encodes_long_pieces_that_require_backtracking(both):
    letters = "".join(random.Random(3).choices("ethaon", k=20_000))
    assert_encodings_match(
        *both, ["a" * 20_001, "=" * 5003, "-" * 777 + "=" * 99, " " * 999, letters]
    )


@pytest.mark.parametrize("seed", range(20))
def test_handles_vocabularies_with_unreachable_tokens_and_unordered_ranks(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(letters)
        for length in range(2, 6)
        for letters in product(b"ab", repeat=length)
    ]
    vocabulary = [
        *(bytes([byte]) for byte in range(256)),
        *rng.sample(multibyte_tokens, 30),
    ]
    texts = ["".join(rng.choices("ab", k=rng.randrange(1, 40))) for _ in range(200)]
    assert_encodings_match(
        bpe.Encoder(vocabulary), build_reference_encoding(vocabulary), texts
    )


def test_rejects_vocabulary_missing_single_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_bytes(base64.b64encode(b"a") + b" 0\n")
    with pytest.raises(ValueError, match="every single byte"):
        bpe.read_vocabulary(str(tmp_path / "ranks"))


@pytest.mark.parametrize(
    "texts",
    [[], [*EDGE_CASE_TEXTS, "<|endoftext|>", "again", "again", "long text " * 200_000]],
)
def test_round_trip_restores_text_and_preserves_other_columns(spark, texts):
    vocabulary = bpe.read_vocabulary()
    docs = create_documents_df(spark, [(None, text) for text in texts])
    decoded_df = bpe.decode(
        bpe.encode(docs.withColumn("token_ids", docs["row"]), vocabulary), vocabulary
    )
    assert decoded_df.columns == [*docs.columns, "token_ids", "decoded"]
    assert [row["decoded"].decode() for row in collect_dicts(decoded_df)] == [
        text or "" for text in texts
    ]
    assert collect_dicts(bpe.round_trip(docs, vocabulary)) == collect_dicts(decoded_df)


def test_unknown_ids_decode_to_null(spark):
    token_ids_df = spark.createDataFrame(
        [(None,), ([None],), ([0, -1],), ([10**6],), ([],), ([0],)],
        "token_ids array<int>",
    )
    assert [
        row["decoded"]
        for row in collect_dicts(bpe.decode(token_ids_df, bpe.read_vocabulary()))
    ] == [*[None] * 4, b"", b"!"]


def test_query_digests_match_tiktoken_with_single_udf_pass(spark, sample_dir):
    encoding = build_reference_encoding(bpe.read_vocabulary())
    expected = []
    for row in read_sample_rows(sample_dir):
        token_ids = encoding.encode_ordinary(row["text"])
        packed_ids = struct.pack(f"<{len(token_ids)}I", *token_ids)
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (packed_ids, row["text"].encode())
        ]
        expected.append((row["doc_id"], len(token_ids), *digests))
    digests_df = queries.token_digests(spark, sample_dir)
    assert get_physical_plan(digests_df).count(") ArrowEvalPython") == 1
    assert "Exchange" not in get_physical_plan(digests_df)
    assert values(digests_df) == sorted(expected)
