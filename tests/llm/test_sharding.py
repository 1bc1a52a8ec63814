"""Tests for shard assignment against optimal contiguous partitioning by dynamic programming."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyhouse.llm.sharding import assign_shards
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns


def minimize_max_shard_size(sizes, num_shards):
    prefix_sums = np.cumsum([0, *sizes])
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = np.maximum(
            best[:, None], np.abs(prefix_sums - prefix_sums[:, None])
        ).min(0)
    return best[-1]


def corpus(name):
    rng = random.Random(10)
    texts = [f"{i}" + "é" * int(rng.paretovariate(1.5) * 20) for i in range(1_200)]
    return {
        "varied": texts,
        "hot": texts[:600] + ["copy" * 30] * 300,
        "odd": EDGE_CASE_TEXTS,
    }[name]


@pytest.mark.parametrize(
    "name, shards", [("varied", 16), ("varied", 1), ("hot", 8), ("odd", 16)]
)
def test_max_shard_size_matches_optimal_contiguous_partitioning(spark, name, shards):
    texts = [(text or "").encode() for text in corpus(name)]
    manifest = collect_sorted_rows(
        assign_shards(with_conflicting_columns(documents(spark, corpus(name))), shards)
    )
    assert [row[:3] for row in manifest] == [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in enumerate(texts)
    ]
    group_sizes = Counter()
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    assignments = set()
    for doc_id, size, _, shard, slot in manifest:
        digest = hashlib.sha256(texts[doc_id]).digest()
        group_sizes[digest] += size
        shard_sizes[shard] += size
        slots_by_shard[shard].append(slot)
        assignments.add((digest, shard))
    shards_in_digest_order = [shard for _, shard in sorted(assignments)]
    assert len(assignments) == len(group_sizes) and shards_in_digest_order == sorted(
        shards_in_digest_order
    )
    assert max(shard_sizes.values()) == minimize_max_shard_size(
        [group_sizes[d] for d in sorted(group_sizes)], shards
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert set(shard_sizes) <= set(range(shards))
    assert name == "odd" or len(shard_sizes) == shards


def test_duplicate_rows_and_null_ids_get_distinct_slots(spark):
    docs = documents(spark, [(1, "same"), (1, "same"), (None, "same"), (None, "same")])
    assert collect_sorted_rows(assign_shards(docs, 3).select("shard", "slot")) == [
        (0, slot) for slot in range(4)
    ]
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(docs, 0)
