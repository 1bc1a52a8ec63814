"""Compute corpus-wide counts for the n-grams in each block of texts.

One row per n-gram would shuffle many times the corpus size. Instead, each block pre-aggregates its
hashes and sends each hash range, sorted and packed, to the reducer for that range. The reducer sums
the counts and responds in request order, so responses don't need to include the hashes. No task
exchanges data with more than ``fan_out`` others: with more blocks than that, reducers forward their
partial sums in a multi-level tree aggregation. This bounds skew, since even the most frequent word
costs a reducer at most ``fan_out`` entries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length, pmod, xxhash64

from tallyhouse.llm.frames import release_memory, sliced_udf, sanitize_text
from tallyhouse.llm.ragged import factorize_hashes, run_starts

BLOCK_BYTES = 6 << 20

_MIN_BLOCK_BYTES = 1 << 20
_ROW_BYTES = 32
_REDUCER_KEYS = ("series", "hash_range", "receiver")
_REQUEST_SCHEMA = "series long, hash_range long, receiver long, sender long, hashes binary, counts binary"
_RESPONSE_SCHEMA = (
    "series long, hash_range long, sender long, totals binary, uses long, kinds double"
)


@dataclass(frozen=True)
class Blocks:
    """Rows with a ``block`` id in ``[0, count)``. Their ``text`` stays compressed between tasks."""

    rows: DataFrame
    count: int


def compress_texts(df: DataFrame) -> DataFrame:
    """Compress ``text`` better than a shuffle would, and add its raw size as ``text_bytes``."""
    compressed = sliced_udf(_compress_text_array, "binary")(sanitize_text())
    return df.withColumns(
        {"text_bytes": octet_length(sanitize_text()), "text": compressed}
    )


def decompress_texts(compressed: pa.Array | pa.ChunkedArray) -> pa.Array:
    decompress = zstandard.ZstdDecompressor().decompress
    texts = pa.array(map(decompress, compressed.to_pylist()), pa.large_binary())
    return texts.cast(pa.large_string())


def partition_into_blocks(
    df: DataFrame, *keys: str, block_bytes: int = BLOCK_BYTES
) -> Blocks:
    """Assign ``compress_texts`` rows to blocks by hashing ``keys``, for deterministic retries."""
    total_bytes = df.agg(F.sum(col("text_bytes") + _ROW_BYTES)).first()[0] or 0
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = max(
        total_bytes // block_bytes + 1,
        min(n_partitions, total_bytes // _MIN_BLOCK_BYTES),
    )
    return Blocks(
        df.withColumn("block", pmod(xxhash64(*keys), lit(n_blocks))), n_blocks
    )


def count_hashes(
    blocks: Blocks,
    count_block: Callable[[pa.Table], Iterable[tuple[np.ndarray, np.ndarray]]],
    fan_out: int = 1_024,
) -> DataFrame:
    """Sum hash counts across all blocks, and return the responses for ``apply_with_totals``.

    ``count_block`` returns one pair per independent series: sorted, distinct hashes and their
    counts. Summed over a ``series``, the ``uses`` column gives its total count and ``kinds`` the
    number of distinct hashes with a positive count.
    """
    n_levels = 1
    while fan_out**n_levels < blocks.count:
        n_levels += 1
    arity = math.floor(blocks.count ** (1 / n_levels))
    arity += arity**n_levels < blocks.count

    def build_block_requests(block: pa.Table) -> pa.Table:
        sender = block["block"][0].as_py()
        series = enumerate(count_block(_decompress_block(block)))
        return pa.concat_tables(
            _build_requests(i, sender, *hash_counts, arity, 1)
            for i, hash_counts in series
        )

    return _compute_responses(
        blocks.rows.groupBy("block").applyInArrow(
            build_block_requests, _REQUEST_SCHEMA
        ),
        arity,
        1,
        n_levels,
    )


def apply_with_totals(
    blocks: Blocks,
    responses: DataFrame,
    function: Callable[[pa.Table, Callable[[int], np.ndarray]], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``function(block, get_totals)`` on each block.

    ``get_totals(series)`` returns corpus-wide counts aligned with the block's own hashes.
    """

    def process_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        def get_totals(series: int) -> np.ndarray:
            return _unpack_totals(
                block_responses.filter(block_responses["series"].to_numpy() == series)
            )

        result = function(_decompress_block(block), get_totals)
        release_memory()
        return result

    cogrouped = blocks.rows.groupBy("block").cogroup(responses.groupBy("sender"))
    return cogrouped.applyInArrow(process_block, schema)


def _compute_responses(
    requests: DataFrame, arity: int, level: int, n_levels: int
) -> DataFrame:
    reducers = requests.groupBy(*_REDUCER_KEYS)
    if level == n_levels:
        return reducers.applyInArrow(
            lambda asked: _build_response(asked, None), _RESPONSE_SCHEMA
        )

    def forward_requests(asked: pa.Table) -> pa.Table:
        hashes, inverse, counts, _ = _merge_requests(asked)
        series, sender = (asked[name][0].as_py() for name in ("series", "receiver"))
        return _build_requests(
            series, sender, hashes, np.bincount(inverse, counts), arity, level + 1
        )

    parent_responses = _compute_responses(
        reducers.applyInArrow(forward_requests, _REQUEST_SCHEMA),
        arity,
        level + 1,
        n_levels,
    )
    parent_responses = parent_responses.withColumn(
        "wider_range", expr(f"hash_range DIV {arity}")
    )
    cogrouped = reducers.cogroup(
        parent_responses.groupBy("series", "wider_range", "sender")
    )
    return cogrouped.applyInArrow(_build_response, _RESPONSE_SCHEMA)


def _build_requests(
    series: int,
    sender: int,
    hashes: np.ndarray,
    counts: np.ndarray,
    arity: int,
    level: int,
) -> pa.Table:
    hash_ranges = ((hashes >> 32) * arity**level >> 32).astype(np.int64)
    starts = np.flatnonzero(run_starts(hash_ranges))
    deltas = np.diff(hashes, prepend=np.uint64(0))
    deltas[starts] = hashes[starts]
    return pa.table(
        {
            "series": np.full(len(starts), series),
            "hash_range": hash_ranges[starts],
            "receiver": np.full(len(starts), sender // arity),
            "sender": np.full(len(starts), sender),
            "hashes": _pack_runs(deltas, starts),
            "counts": _pack_runs(counts, starts),
        }
    )


def _merge_requests(
    asked: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct hashes, per-entry inverse indices and counts, and request start offsets."""
    hash_runs = [
        np.cumsum(deltas, dtype=np.uint64) for deltas in _unpack_runs(asked["hashes"])
    ]
    hashes = np.concatenate(hash_runs)
    first_indices, inverse = factorize_hashes(hashes)
    counts = np.concatenate(_unpack_runs(asked["counts"])).astype(np.int64)
    return (
        hashes[first_indices],
        inverse,
        counts,
        np.cumsum([0, *map(len, hash_runs[:-1])]),
    )


def _build_response(asked: pa.Table, above: pa.Table | None) -> pa.Table:
    _, inverse, counts, starts = _merge_requests(asked)
    totals = (np.bincount(inverse, counts) if above is None else _unpack_totals(above))[
        inverse
    ]
    return pa.table(
        {
            **{name: asked[name] for name in ("series", "hash_range", "sender")},
            "totals": _pack_runs(totals, starts),
            "uses": np.add.reduceat(counts, starts),
            "kinds": np.add.reduceat(counts / np.maximum(totals, 1), starts),
        }
    )


def _unpack_totals(responses: pa.Table) -> np.ndarray:
    runs = _unpack_runs(responses.sort_by("hash_range")["totals"])
    return np.concatenate([np.empty(0, np.uint64), *runs]).astype(np.int64)


def _pack_runs(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Encode each run as its integer width in bytes, then its byte planes compressed one by one."""
    width = np.min_scalar_type(int(values.max(initial=0))).itemsize
    planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.copy()
    compressor = zstandard.ZstdCompressor(level=1)

    def pack(run: np.ndarray) -> bytes:
        frame = compressor.compressobj(run.size)
        flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
        parts = [frame.compress(plane) + frame.flush(flush_mode) for plane in run]
        return b"".join([bytes([width]), *parts, frame.flush()])

    return pa.array(map(pack, np.split(planes, starts, axis=1)[1:]), pa.binary())


def _unpack_runs(runs: pa.ChunkedArray) -> list[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress

    def unpack(run: bytes) -> np.ndarray:
        planes = np.frombuffer(decompress(run[1:]), np.uint8).reshape(run[0], -1)
        return planes.T.copy().view(f"<u{run[0]}").ravel()

    return list(map(unpack, runs.to_pylist()))


def _compress_text_array(texts: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(map(compress, texts.cast(pa.binary()).to_pylist()), pa.binary())


def _decompress_block(block: pa.Table) -> pa.Table:
    return block.drop_columns("text").append_column(
        "text", decompress_texts(block["text"])
    )
