"""Tests that BPE encoding matches tiktoken and round-trips through decoding."""

import base64
import os
import random
from pathlib import Path

import pytest
import tiktoken

from tallyhouse.llm import bpe
from tallyhouse.llm.inputs import RANK_FILE, load_multilingual_vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def build_reference_encoder() -> tiktoken.Encoding:
    lines = (Path(os.environ["TOKENIZER_DIR"]) / RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def round_trip(spark, vocabulary):
    rng = random.Random(1)
    fragments = [*"    \n\t\r'stdaé日🙂.1½  　 \x85\x1c​", "'ll", "aaa"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        " " * 5_000 + "end",
        generate_text(rng, 500_000),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(500)]
    texts += [
        "a".join(map(chr, range(start, start + 64))) for start in range(0, 0x3100, 64)
    ]
    encoded_df = bpe.encode(
        with_conflicting_columns(documents(spark, texts)), vocabulary, offsets=True
    )
    rows = bpe.decode(encoded_df, vocabulary).toArrow().sort_by("doc_id").to_pylist()
    assert [row["text"] for row in rows] == texts
    return rows


def test_token_ids_match_tiktoken(round_trip):
    encoder = build_reference_encoder()
    for row in round_trip:
        assert row["token_ids"] == encoder.encode_ordinary(row["text"] or ""), row[
            "doc_id"
        ]


def test_decoding_restores_every_text(round_trip):
    for row in round_trip:
        text = row["text"] or ""
        assert (row["decoded_text"], row["decoded_bytes"]) == (text, text.encode())


def test_offsets_match_full_text_tokenization(round_trip, vocabulary):
    tokenizer = vocabulary.tokenizer()
    for row in round_trip:
        if len(row["token_ids"]) < 50_000:
            offsets = list(zip(row["token_starts"], row["token_ends"]))
            assert offsets == tokenizer.encode(row["text"] or "").offsets


def test_decode_handles_truncated_utf8_and_unknown_ids(spark, vocabulary):
    encoder = build_reference_encoder()
    byte_token_ids = [
        encoder.encode_single_token(bytes([byte])) for byte in "a日".encode()
    ]
    sequences = [
        byte_token_ids,
        byte_token_ids[:-1],
        [],
        None,
        [10**6],
        [-1],
        [1, None],
    ]
    tokens_df = spark.createDataFrame(
        list(enumerate(sequences)), "id int, token_ids array<int>"
    )
    decoded_rows = bpe.decode(tokens_df.coalesce(1), vocabulary).orderBy("id").collect()
    assert [(row.decoded_bytes, row.decoded_text) for row in decoded_rows] == [
        ("a日".encode(), "a日"),
        ("a日".encode()[:-1], "a\N{REPLACEMENT CHARACTER}"),
        *[(b"", "")] * 2,
        *[(None, None)] * 3,
    ]


def test_vocabulary_must_cover_every_byte():
    assert len(set(bpe.bytes_to_unicode().values())) == 256
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary.from_ranks({b"a": 0})
