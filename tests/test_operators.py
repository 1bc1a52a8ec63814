"""Check generic operators against brute force, with low thresholds to exercise skew handling."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, permutations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from tallyhouse.operators.cooccurrence import find_top_cooccurrences
from tallyhouse.operators.delimited import (
    RecordFormat,
    get_invalid_lines,
    parse_valid_records,
)
from tallyhouse.operators.graphs import (
    connected_components,
    find_roots,
    bipartite_pagerank,
)
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.sequences import with_running_aggregate
from tallyhouse.operators.similarity import jaccard_similarity_join
from tests.helpers import make_df, lines, collect_sorted_rows


def generate_item_sets(seed: int) -> dict[int, set[int]]:
    """Generate item sets of varying size, with duplicates, near-duplicates and one hot item."""
    rng = random.Random(seed)
    item_sets = [
        set(rng.sample(range(60), rng.choice([1, 2, 3, 5, 6, 8, 25])))
        for _ in range(50)
    ]
    item_sets += [set(range(90)), set(range(90)), set(range(70, 100))]
    for items in rng.choices(item_sets, k=30):
        item_sets.append(items ^ set(rng.sample(range(60), rng.randint(0, 3))))
    return {
        owner: items | ({0} if owner % 3 else set())
        for owner, items in enumerate(item_sets)
    }


def make_memberships_df(spark, item_sets):
    rows = [(owner, item) for owner, items in item_sets.items() for item in items]
    return make_df(spark, rows, "owner int, item int")


def test_invalid_lines_get_first_matching_rejection_reason(spark):
    cases = {
        "1|a|2": None,
        " +1 |\ta|007|extra": None,
        "x||0": "missing_field",
        "1|a": "missing_field",
        "": "missing_field",
        "0|a|1.5": "bad_number",
        "1|a|-1": "not_positive",
    }
    record_format = RecordFormat(
        ("id", "label", "size"), text_fields=("label",), separator="|"
    )
    lines_df = lines(spark, *cases)
    actual = (
        parse_valid_records(lines_df, record_format)
        .selectExpr("line_text", "NULL")
        .collect()
    )
    actual += (
        get_invalid_lines(lines_df, record_format)
        .select("line_text", "reason")
        .collect()
    )
    assert len(actual) == len(cases) and dict(actual) == cases


@pytest.mark.parametrize("separator", [",", "\t", "]"])
def test_parsing_random_lines_matches_python_split_and_strip(spark, separator):
    rng = random.Random(6)
    trim_chars = "".join(map(chr, range(0x21)))
    tokens = [
        "7",
        "7",
        "+5",
        "007",
        "2147483647",
        "2147483648",
        "-3",
        "0",
        "1.0",
        "é x",
        "",
        "+",
    ]
    padding = [*[""] * 60, *trim_chars, "\x7f", "\x85", "\xa0"]
    texts = [
        separator.join(
            rng.choice(padding) + token + rng.choice(padding)
            for token in rng.choices(tokens, k=rng.randint(2, 4))
        )
        for _ in range(6000)
    ]

    def parse_with_python(text):
        fields = [field.strip(trim_chars) for field in text.split(separator)[:3]]
        if len(fields) < 3 or "" in fields:
            return "missing_field"
        numbers = [
            int(field) for field in fields[::2] if re.fullmatch("[+-]?[0-9]+", field)
        ]
        if len(numbers) < 2 or max(numbers) >= 2**31:
            return "bad_number"
        return (
            (numbers[0], fields[1], numbers[1]) if min(numbers) > 0 else "not_positive"
        )

    record_format = RecordFormat(("id", "label", "size"), ("label",), separator)
    lines_df = lines(spark, *texts)
    actual = collect_sorted_rows(
        parse_valid_records(lines_df, record_format).select(*record_format.fields)
    )
    actual += [
        row.reason for row in get_invalid_lines(lines_df, record_format).collect()
    ]
    assert Counter(actual) == Counter(map(parse_with_python, texts))


@pytest.mark.parametrize("include_current", [True, False])
@pytest.mark.parametrize("combine", [F.max, F.sum])
def test_running_aggregate_matches_window_function(spark, combine, include_current):
    rng = random.Random(4)
    positions = rng.sample(range(-300, 300), 200)
    rows = [
        (rng.choice("aaab"), pos, rng.choice([None, rng.randint(-9, 99)]))
        for pos in positions
    ]
    df = make_df(spark, rows, "key string, at int, value int")
    window = Window.partitionBy("key").orderBy("at")
    window = window.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    actual_df = with_running_aggregate(
        df,
        "running",
        combine,
        col("value"),
        keys=["key"],
        position=col("at"),
        block=shiftright("at", 3),
        include_current=include_current,
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        df.withColumn("running", combine("value").over(window))
    )


def test_salted_join_matches_unsalted_join(spark):
    keys = [1] * 90 + [2, 3, None]
    left_df = make_df(
        spark, [(key, n % 7) for n, key in enumerate(keys)], "k int, a int"
    )
    right_df = make_df(
        spark, [(1, 1), (1, 1), (1, 2), (2, 3), (4, 4), (None, 5)], "k int, b int"
    )
    salted_df = salted_join(left_df, right_df, "k", rows_per_shard=10)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        left_df.join(right_df, "k")
    )


@pytest.mark.parametrize("short_list", [1, 6, 30, 1000])
def test_top_cooccurrences_are_exact_for_any_list_size_threshold(spark, short_list):
    item_sets = generate_item_sets(short_list)
    pair_counts = Counter(
        pair for items in item_sets.values() for pair in permutations(items, 2)
    )
    cooccurrences = defaultdict(list)
    for (item, other_item), count in pair_counts.items():
        if count >= 2:
            cooccurrences[item].append((-count, other_item))
    expected = [
        (item, rank, other_item, -neg_count)
        for item, candidates in sorted(cooccurrences.items())
        for rank, (neg_count, other_item) in enumerate(sorted(candidates)[:3], 1)
    ]
    assert (
        collect_sorted_rows(
            find_top_cooccurrences(make_memberships_df(spark, item_sets), 3, short_list)
        )
        == expected
    )


@pytest.mark.parametrize(
    ("threshold", "min_size", "rows_per_shard"),
    [
        (Fraction(3, 5), 5, 1000),
        (Fraction(3, 5), 1, 4),
        (Fraction(1, 4), 3, 4),
        (Fraction(1), 1, 1000),
    ],
)
def test_jaccard_join_matches_brute_force(spark, threshold, min_size, rows_per_shard):
    item_sets = generate_item_sets(min_size)
    eligible = [
        (owner, items) for owner, items in item_sets.items() if len(items) >= min_size
    ]
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(eligible, 2)
        if len(x & y) >= threshold * len(x | y)
    ]
    actual_df = jaccard_similarity_join(
        make_memberships_df(spark, item_sets), threshold, min_size, rows_per_shard
    )
    assert collect_sorted_rows(actual_df) == expected


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(8)
    shuffled = rng.sample(range(1000, 1100), 100)
    edges = [(n, n + 1) for n in range(200, 330)] + list(zip(shuffled, shuffled[1:]))
    edges += [(999, n) for n in range(900, 950)] + [(7, 7), (200, 201)]
    edges += [(rng.randrange(150), rng.randrange(150)) for _ in range(90)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_sorted_rows(connected_components(make_df(spark, edges, "a int, b int")))
        == expected
    )


def test_find_roots_resolves_long_chains_and_returns_null_for_cycles(spark):
    parents = {n: n - 1 for n in range(1, 300)} | dict.fromkeys(range(400, 450), 7)
    cycles = {
        500: 500,
        501: 500,
        600: 601,
        601: 602,
        602: 600,
        603: 602,
        700: 701,
        701: 700,
    }
    expected = [(n, 0, n) for n in range(1, 300)] + [(n, 0, 8) for n in range(400, 450)]
    expected += [(n, None, None) for n in cycles]
    edges_df = make_df(
        spark, list((parents | cycles).items()), "node bigint, parent bigint"
    )
    assert collect_sorted_rows(find_roots(edges_df)) == expected


@pytest.mark.parametrize("steps", [0, 3, 8])
def test_pagerank_with_sharded_high_degree_nodes(spark, steps):
    item_sets = generate_item_sets(9)
    adjacency = defaultdict(list)
    for owner, items in item_sets.items():
        for item in items:
            adjacency["owner", owner].append(("item", item))
            adjacency["item", item].append(("owner", owner))
    scores = dict.fromkeys(adjacency, 1.0)
    for _ in range(steps):
        scores = {
            node: 0.15
            + 0.85
            * sum(scores[neighbor] / len(adjacency[neighbor]) for neighbor in neighbors)
            for node, neighbors in adjacency.items()
        }
    expected = [
        pytest.approx((node[1], len(adjacency[node]), score))
        for node, score in sorted(scores.items())
        if node[0] == "item"
    ]
    assert (
        collect_sorted_rows(
            bipartite_pagerank(
                make_memberships_df(spark, item_sets), steps, rows_per_shard=10
            )
        )
        == expected
    )
