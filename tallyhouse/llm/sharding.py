"""Partition a corpus into shards, minimizing the largest shard, using built-in Spark functions.

Identical texts form a group that is never split across shards, and groups are ordered by text
digest. The boundary search uses only aggregate sizes of digest ranges. It first assumes that a
range can be split at any byte, which gives a lower bound on the required capacity, then has Spark
refine only the ranges that contain a boundary. Once every boundary falls between groups, the
capacity is exact.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    octet_length,
    pmod,
    substring,
    when,
    xxhash64,
)

from tallyhouse.llm.frames import text_key
from tallyhouse.storage import materialize

_DIGITS_PER_LEVEL = 2
_DIGEST_UPPER_BOUND = "G"
_ROWS_PER_BUCKET = 500_000
_MIN_BUCKETS = 64


class _DigestRange(NamedTuple):
    """Size statistics for the groups whose hex digests start with ``prefix``."""

    prefix: str
    size: int
    largest_group: int


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Return a manifest of ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` per row.

    ``size`` is the text's UTF-8 byte length plus one for a separator; null text counts as empty.
    ``slot`` is the zero-based index within a shard, in an order that spreads out duplicate texts.
    Duplicate rows and null IDs each get their own slot. A shard is empty only if there are too few
    groups or their sizes are too skewed.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    text = coalesce(col("text").cast("string"), lit(""))
    metadata_df = docs.select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        F.hex(text_key()).alias("digest"),
    )
    metadata_df = materialize(metadata_df, "shard-rows")
    groups_df = materialize(
        metadata_df.groupBy("digest").agg(F.sum("size").alias("size")), "shard-groups"
    )
    shard = _lookup_shard(col("digest"), _find_shard_boundaries(groups_df, shards))
    return _with_slots(
        metadata_df.withColumn("shard", shard), metadata_df.count()
    ).drop("digest")


def _find_shard_boundaries(groups_df: DataFrame, shards: int) -> list[str]:
    """Return the starting digest prefix of every shard except the first.

    Each pass collects up to 256 subrange totals per unresolved boundary.
    """
    ranges, prefixes_to_refine = [], {""}
    while prefixes_to_refine:
        unchanged_ranges = [r for r in ranges if r.prefix not in prefixes_to_refine]
        ranges = sorted(
            unchanged_ranges + _collect_subranges(groups_df, prefixes_to_refine)
        )
        layout = _RangeLayout(ranges)
        capacity = layout.least_capacity(shards)
        lower_bounds = layout.earliest_cuts(shards, capacity)
        cuts = layout.even_cuts(lower_bounds, capacity)
        prefixes_to_refine = layout.ranges_cut_at([*lower_bounds, *cuts])
    prefixes = [*(r.prefix for r in ranges), _DIGEST_UPPER_BOUND]
    return [prefixes[bisect_left(layout.edges, cut)] for cut in cuts]


def _collect_subranges(groups_df: DataFrame, prefixes: set[str]) -> list[_DigestRange]:
    child_prefix_exprs = [
        when(
            substring("digest", 1, length).isin(
                [p for p in prefixes if len(p) == length]
            ),
            substring("digest", 1, length + _DIGITS_PER_LEVEL),
        )
        for length in sorted(set(map(len, prefixes)))
    ]
    matched_df = groups_df.select(
        coalesce(*child_prefix_exprs).alias("prefix"), "size"
    ).dropna()
    totals_df = matched_df.groupBy("prefix").agg(F.sum("size"), F.max("size"))
    return [_DigestRange(*row) for row in totals_df.collect()]


class _RangeLayout:
    """Cumulative byte offsets of consecutive digest ranges.

    A cut is a candidate shard boundary: a byte offset that is not known to split a group.
    """

    def __init__(self, ranges: Sequence[_DigestRange]) -> None:
        self.ranges = ranges
        self.edges = list(accumulate((r.size for r in ranges), initial=0))
        self.total = self.edges[-1]

    def least_capacity(self, shards: int) -> int:
        """Binary search for the minimum shard capacity at which greedy packing fits all data."""

        def is_feasible(capacity: int) -> bool:
            position = 0
            for _ in range(shards):
                position, _ = self._cuts_around(position + capacity)
            return position == self.total

        max_group_size = max((r.largest_group for r in self.ranges), default=0)
        return bisect_left(
            range(self.total + 1), True, lo=max_group_size, key=is_feasible
        )

    def earliest_cuts(self, shards: int, capacity: int) -> list[int]:
        """Return a lower bound for each cut by packing greedily from the end.

        Any earlier cut would push a later shard over capacity.
        """
        cuts = [self.total]
        for _ in range(shards - 1):
            cuts.append(self._cuts_around(cuts[-1] - capacity)[1])
        return cuts[:0:-1]

    def even_cuts(self, lower_bounds: Sequence[int], capacity: int) -> list[int]:
        """Return cuts that balance shard sizes without exceeding ``capacity``.

        Greedy packing would leave all the spare capacity in a single shard.
        """
        mean_shard_size = self.total // (len(lower_bounds) + 1)
        oversized_groups = [
            (end, r.largest_group)
            for r, end in zip(self.ranges, self.edges[1:])
            if r.largest_group > mean_shard_size
        ]
        cuts, position = [], 0
        for shard_index, lower_bound in enumerate(lower_bounds):
            remaining_oversized = [
                size for end, size in oversized_groups if end > position
            ]
            regular_shards = max(
                len(lower_bounds) + 1 - shard_index - len(remaining_oversized), 1
            )
            target_size = max(
                (self.total - position - sum(remaining_oversized)) // regular_shards, 1
            )
            target_cut = max(position + min(target_size, capacity), lower_bound)
            floor_cut, ceil_cut = self._cuts_around(target_cut)
            round_up = (
                floor_cut == position or ceil_cut - target_cut < target_cut - floor_cut
            )
            position = (
                ceil_cut if round_up and ceil_cut - position <= capacity else floor_cut
            )
            cuts.append(position)
        return cuts

    def ranges_cut_at(self, cuts: Sequence[int]) -> set[str]:
        indexed_cuts = ((bisect_right(self.edges, cut) - 1, cut) for cut in cuts)
        return {
            self.ranges[idx].prefix
            for idx, cut in indexed_cuts
            if self.edges[idx] != cut
        }

    def _cuts_around(self, position: int) -> tuple[int, int]:
        """Return the nearest cut at or before ``position`` and the nearest at or after it."""
        position = min(max(position, 0), self.total)
        idx = bisect_right(self.edges, position) - 1
        if (
            self.edges[idx] == position
            or self.ranges[idx].largest_group < self.ranges[idx].size
        ):
            return position, position
        return self.edges[idx], self.edges[idx + 1]


def _lookup_shard(
    digest: Column, boundaries: Sequence[str], first_shard: int = 0
) -> Column:
    """Build a nested CASE expression that finds a digest's shard by binary search."""
    if not boundaries:
        return lit(first_shard)
    middle = len(boundaries) // 2
    left = _lookup_shard(digest, boundaries[:middle], first_shard)
    right = _lookup_shard(digest, boundaries[middle + 1 :], first_shard + middle + 1)
    return when(digest < boundaries[middle], left).otherwise(right)


def _with_slots(df: DataFrame, row_count: int) -> DataFrame:
    """Add ``slot``, numbering rows by hash bucket so that no task sorts a whole shard or group."""
    num_buckets = max(row_count // _ROWS_PER_BUCKET, _MIN_BUCKETS)
    df = df.withColumn("lane", pmod(xxhash64("doc_id", "digest"), lit(num_buckets)))
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("lane"))
    offsets_df = df.groupBy("shard", "lane").count()
    offsets_df = offsets_df.select(
        "shard", "lane", (running_count - col("count")).alias("start")
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "lane").orderBy("doc_id", "digest")
    )
    numbered_df = df.withColumn("place", row_number).join(offsets_df, ["shard", "lane"])
    return numbered_df.select(
        *df.drop("lane").columns, expr("start + place - 1 AS slot")
    )
