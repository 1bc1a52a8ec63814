"""Ragged arrays: batches of texts, words or tokens stored flat for vectorized NumPy operations."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def byte_class(members: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table marking the byte values in ``members``."""
    return np.isin(np.arange(256), list(members))


WHITE_SPACE = byte_class(b" \t\n\x0b\x0c\r")


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Create a zero-copy byte view of a string or binary array that contains no nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        values = np.frombuffer(data or b"", np.uint8)
        return cls(values[bounds[0] : bounds[-1]], bounds - bounds[0])

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        """Create a ragged array from an Arrow list array, treating null lists as empty."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls.of_lengths(lists.flatten().to_numpy(zero_copy_only=False), lengths)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in zip(self.bounds, self.bounds[1:])
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self), dtype=np.int32), self.lengths)

    @property
    def places(self) -> np.ndarray:
        """The index of each value within its row."""
        return ranges(np.zeros(len(self), np.int64), self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sums of ``weights``, which has one entry per value."""
        dtype = np.float64 if weights.dtype.kind == "f" else np.int64
        totals = np.zeros((len(self), *weights.shape[1:]), dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.bounds[:-1][non_empty], dtype=dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> RaggedArray:
        return RaggedArray.of_lengths(self.values[mask], self.sums(mask))

    def take(self, rows: np.ndarray) -> RaggedArray:
        starts = self.bounds[rows]
        lengths = self.bounds[rows + 1] - starts
        return RaggedArray.of_lengths(self.values[ranges(starts, lengths)], lengths)

    def distinct(self) -> RaggedArray:
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = RaggedArray(self.values.copy(), self.bounds)
        for row in sorted_rows:
            row.sort()
        is_first = run_starts(sorted_rows.values)
        is_first[self.bounds[:-1][self.lengths > 0]] = True
        return sorted_rows.where(is_first)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array containing the raw bytes of each row."""
        buffers = [
            None,
            *map(pa.py_buffer, (self.bounds * self.values.itemsize, self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts + lengths - np.cumsum(lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def position_in_run(is_start: np.ndarray) -> np.ndarray:
    """Return each element's offset from the most recent run start marked in ``is_start``."""
    positions = np.arange(len(is_start))
    return positions - np.maximum.accumulate(np.where(is_start, positions, 0))


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode hashes as dense codes in sort order; return one index per code and each hash's code.

    ``sort`` is several times faster than ``argsort``, so indices are packed into the low bits. A
    second sort of the nearly sorted result resolves the rare ties in the high bits.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
    order = (packed & index_mask).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        tiebreak_order = np.argsort(sorted_hashes, kind="stable")
        order = order[tiebreak_order]
        sorted_hashes = sorted_hashes[tiebreak_order]
    is_first = run_starts(sorted_hashes)
    codes = np.empty(len(hashes), np.int32)
    codes[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return order[is_first], codes


def hash_words(texts: RaggedArray, separators: np.ndarray = WHITE_SPACE) -> RaggedArray:
    """Split each text on ``separators`` and return a 64-bit hash of each token."""
    data = texts.values.tobytes()
    is_word_byte = np.frombuffer(data.translate((~separators).tobytes()), bool)
    word_bytes = data.translate(None, delete=bytes(np.flatnonzero(separators).tolist()))
    edges = np.append(run_starts(is_word_byte), True)
    edges[texts.bounds] = True
    edges = np.flatnonzero(edges)
    is_word = is_word_byte[edges[:-1]]
    words = RaggedArray.of_lengths(
        np.frombuffer(word_bytes, np.uint8), np.diff(edges)[is_word]
    )
    encoded = words.to_binary().dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    bounds = np.searchsorted(edges[:-1][is_word], texts.bounds)
    return RaggedArray(hashes[encoded.indices.to_numpy()], bounds)


def hash_lowercase_words(texts: pa.Array) -> RaggedArray:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each word."""
    return hash_words(RaggedArray.of_bytes(pc.ascii_lower(texts)))


def combine_hashes(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Compute each sequence's hash from the hashes of its prefix and its last element."""
    # The shifts and multipliers come from the SplitMix64 generator.
    mixed = prefix_hashes + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ mixed >> np.uint64(31)) + next_hashes


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each shingle of ``width`` words. A shorter, non-empty row produces a single shingle."""
    counts = np.where(words.lengths > 0, np.maximum(words.lengths - width + 1, 1), 0)
    starts = ranges(words.bounds[:-1], counts)
    row_lengths = np.repeat(words.lengths, counts)
    hashes = words.values[starts]
    for offset in range(1, width):
        extended_hashes = combine_hashes(
            hashes, words.values.take(starts + offset, mode="clip")
        )
        hashes = np.where(offset < row_lengths, extended_hashes, hashes)
    return RaggedArray.of_lengths(hashes, counts)
