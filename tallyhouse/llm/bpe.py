"""Byte-level byte-pair encoding and decoding, with the ``tokenizers`` library."""

from __future__ import annotations

import base64
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyhouse.llm.frames import sliced_udf, sanitize_text, with_struct_fields
from tallyhouse.llm.ragged import WHITE_SPACE, RaggedArray, byte_class

# The first bytes of all whitespace characters: ASCII, and the UTF-8 lead bytes of the others.
_WHITESPACE_LEAD_BYTES = WHITE_SPACE | byte_class(b"\xc2\xe1\xe2\xe3")
_SLICE_BYTES = 2 << 20
_WORD_CACHE_SIZE = 500_000
_WORDS_PER_CALL = 2_000


def bytes_to_unicode() -> dict[int, int]:
    """Map each byte to the printable code point that represents it in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = [byte for byte in range(256) if byte not in printable]
    return {byte: byte for byte in printable} | {
        byte: 256 + n for n, byte in enumerate(unprintable)
    }


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from byte-level token strings to ids. Lower ids have higher merge priority."""

    ids: Mapping[str, int]

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> Vocabulary:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        table = bytes_to_unicode()
        return cls(
            {token.decode("latin-1").translate(table): n for token, n in ranks.items()}
        )

    @classmethod
    def from_rank_file(cls, path: str | Path) -> Vocabulary:
        """Load a file with one base64 token and rank per line. Only the driver needs the file."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    def tokenizer(self) -> Tokenizer:
        """Build a BPE tokenizer, deriving the merge rules from the token ranks.

        Ranks don't list merges explicitly, so any two tokens that concatenate to a third merge at
        that token's rank. The byte-level pre-tokenizer splits text into contractions and runs of
        letters, digits, symbols or whitespace, and tokens never cross those boundaries.
        """
        merges = [
            (token[:split], token[split:])
            for token in sorted(self.ids, key=self.ids.get)
            for split in range(1, len(token))
            if token[:split] in self.ids and token[split:] in self.ids
        ]
        tokenizer = Tokenizer(models.BPE(dict(self.ids), merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return tokenizer

    def token_bytes(self) -> pa.Array:
        """Return each token's raw bytes, indexed by id. Unassigned ids are null."""
        byte_decoder = {
            character: byte for byte, character in bytes_to_unicode().items()
        }
        bytes_by_id = {
            n: token.translate(byte_decoder).encode("latin-1")
            for token, n in self.ids.items()
        }
        return pa.array(
            map(bytes_by_id.get, range(max(bytes_by_id) + 1)), pa.large_binary()
        )


def encode(docs: DataFrame, vocabulary: Vocabulary, offsets: bool = False) -> DataFrame:
    """Tokenize each full text into ``token_ids``, without special tokens.

    Null and empty texts produce no tokens. With ``offsets``, also add ``token_starts`` and
    ``token_ends``: each token's span in code points, end exclusive. If a character's bytes are
    split across tokens, each of their spans includes the whole character.
    """
    fields = ["token_ids", "token_starts", "token_ends"] if offsets else ["token_ids"]
    encoder = _CachingEncoder(vocabulary)

    def encode_batch(texts: pa.Array) -> pa.Array:
        data = RaggedArray.of_bytes(texts)
        tokens = encoder.tokens(data)
        columns = [tokens, *encoder.offsets(data, tokens)] if offsets else [tokens]
        return pa.StructArray.from_arrays(
            [column.to_lists() for column in columns], fields
        )

    result_type = ", ".join(f"{field} array<int>" for field in fields)
    return with_struct_fields(
        docs, sliced_udf(encode_batch, result_type, _SLICE_BYTES)(sanitize_text())
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded_bytes`` and ``decoded_text`` from ``token_ids``.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored.
    A truncated character becomes U+FFFD in the text, while its raw bytes are preserved.
    A null list is treated as empty. A list containing a null or unknown id produces nulls.
    """
    token_bytes = vocabulary.token_bytes()
    decode_udf = sliced_udf(
        lambda ids: _decode_tokens(RaggedArray.of_lists(ids), token_bytes), "binary"
    )
    df = df.withColumn("decoded_bytes", decode_udf("token_ids"))
    return df.withColumn(
        "decoded_text", make_valid_utf8(col("decoded_bytes").cast("string"))
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in a single Python worker to validate a vocabulary against a corpus.

    Adds ``packed_ids``, the ids as little-endian unsigned 32-bit integers, and ``decoded_bytes``.
    """
    encoder = _CachingEncoder(vocabulary)
    token_bytes = vocabulary.token_bytes()

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        tokens = encoder.tokens(RaggedArray.of_bytes(texts))
        packed = RaggedArray(tokens.values.astype("<u4"), tokens.bounds).to_binary()
        columns = [packed, _decode_tokens(tokens, token_bytes)]
        return pa.StructArray.from_arrays(columns, ["packed_ids", "decoded_bytes"])

    round_trip_udf = sliced_udf(
        encode_and_decode, "packed_ids binary, decoded_bytes binary", _SLICE_BYTES
    )
    return with_struct_fields(docs, round_trip_udf(sanitize_text()))


def _decode_tokens(tokens: RaggedArray, token_bytes: pa.Array) -> pa.Array:
    in_range = (tokens.values >= 0) & (tokens.values < len(token_bytes))
    ids = pa.array(
        np.where(in_range, tokens.values, 0).astype(np.int32), mask=~in_range
    )
    pieces = token_bytes.take(ids)
    has_invalid_id = tokens.sums(pieces.is_null().to_numpy(zero_copy_only=False)) > 0
    data = RaggedArray.of_bytes(pieces.fill_null(b""))
    return pc.if_else(
        has_invalid_id,
        None,
        RaggedArray(data.values, data.bounds[tokens.bounds]).to_binary(),
    )


class _CachingEncoder:
    """Encodes batches of texts with a per-task word cache, tokenizing only the cache misses."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._words = pa.array([], pa.binary())
        self._word_tokens = pa.array([], pa.list_(pa.int32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return self._vocabulary.tokenizer()

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        return pc.binary_length(self._vocabulary.token_bytes()).fill_null(0).to_numpy()

    def tokens(self, texts: RaggedArray) -> RaggedArray:
        words = _pretokenize(texts)
        n_cached = len(self._words)
        dict_array = pa.concat_arrays(
            [self._words, words.to_binary()]
        ).dictionary_encode()
        word_tokens = pa.concat_arrays(
            [self._word_tokens, self._encode(dict_array.dictionary[n_cached:])]
        )
        self._words = dict_array.dictionary[:_WORD_CACHE_SIZE]
        self._word_tokens = word_tokens[:_WORD_CACHE_SIZE]
        tokens = RaggedArray.of_lists(word_tokens.take(dict_array.indices[n_cached:]))
        return RaggedArray(
            tokens.values, tokens.bounds[np.searchsorted(words.bounds, texts.bounds)]
        )

    def offsets(
        self, texts: RaggedArray, tokens: RaggedArray
    ) -> tuple[RaggedArray, RaggedArray]:
        sizes = self._token_sizes[tokens.values]
        byte_ends = np.cumsum(sizes)
        char_offsets = np.concatenate([[0], np.cumsum(texts.values & 0xC0 != 0x80)])
        text_starts = np.repeat(char_offsets[texts.bounds[:-1]], tokens.lengths)
        starts = char_offsets[byte_ends - sizes + 1] - 1 - text_starts
        ends = char_offsets[byte_ends] - text_starts
        return tuple(
            RaggedArray(pos.astype(np.int32), tokens.bounds) for pos in (starts, ends)
        )

    def _encode(self, words: pa.Array) -> pa.Array:
        """Return the list of token ids for each word."""
        ids = [np.empty(0, np.int32)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].cast(pa.string())
            word_list = batch.to_numpy(zero_copy_only=False).tolist()
            encoding = self._tokenizer.encode(
                word_list, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(ids)
        byte_ends = np.cumsum(self._token_sizes[ids])
        bounds = np.searchsorted(
            byte_ends, RaggedArray.of_bytes(words).bounds, side="right"
        )
        return RaggedArray(ids, bounds).to_lists()


def _pretokenize(texts: RaggedArray) -> RaggedArray:
    """Split before each space not followed by whitespace, where the tokenizer would also split."""
    data = texts.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_WHITESPACE_LEAD_BYTES[data[1:]]
    is_boundary[texts.bounds] = True
    return RaggedArray(data, np.flatnonzero(is_boundary))
