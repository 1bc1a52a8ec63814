"""Tests for containment search against a brute-force comparison of texts and benchmark items."""

import random
import re

import pytest

from tallyhouse.llm import decontamination, frames
from tallyhouse.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    mark_contaminated,
)
from tallyhouse.llm.frames import text_key
from tests.helpers import make_df, collect_sorted_rows, settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def shingles(text, width):
    tokens = re.findall(r"[^\W_]+", text.lower())
    return {tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)}


@pytest.mark.parametrize(
    ("width", "percent", "broadcast"), [(5, 80, True), (3, 50, False)]
)
def test_find_leaks_matches_brute_force(spark, monkeypatch, width, percent, broadcast):
    rng = random.Random(11)
    items = [
        generate_text(rng, length) for length in (6, 9, 14, 20, 21, 36, 37, 70, 300)
    ]
    texts = [generate_text(rng, 20_000) + " " + items[0]]
    for _ in range(200):
        leaked_text = replace_random_words(rng, rng.choice(items), rng.randrange(4))
        texts.append(
            f"{generate_text(rng, rng.randrange(80))} {leaked_text[rng.randrange(30) :]}"
        )
    item_shingle_sets = [shingles(item, width) for item in items]
    expected = [
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in enumerate(shingles(text, width) for text in texts)
        for item_id, item_shingles in enumerate(item_shingle_sets)
        if 100 * len(item_shingles & doc_shingles) >= percent * len(item_shingles)
    ]
    if not broadcast:
        monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    docs_df = documents(spark, texts)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        leaks_df = find_leaks(
            docs_df,
            make_df(spark, list(enumerate(items)), ITEMS_SCHEMA),
            width,
            percent,
        )
        actual_df = docs_df.withColumn("text_key", text_key()).join(
            leaks_df, "text_key"
        )
        assert (
            collect_sorted_rows(actual_df.select("doc_id", "item_id", "containment"))
            == expected
        )
    assert 20 < len(expected) < 180


def test_shared_boilerplate_does_not_generate_candidates(spark, monkeypatch):
    rng = random.Random(12)
    captured_dfs = {}
    original_materialize = decontamination.materialize

    def materialize_spy(df, purpose):
        captured_dfs[purpose] = original_materialize(df, purpose)
        return captured_dfs[purpose]

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    boilerplate = "which one of the following statements about the passage above is most likely true"
    items = [f"{boilerplate} {generate_text(rng, 22)}" for _ in range(200)]
    texts = [
        items[7],
        *(f"{boilerplate} {generate_text(rng, 100)}" for _ in range(200)),
    ]
    marked_df = mark_contaminated(
        documents(spark, texts), make_df(spark, list(enumerate(items)), ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(
        marked_df.where("contaminated").select("doc_id", "item_id")
    ) == [(0, 7)]
    assert captured_dfs["leak-candidates"].count() < 10


def test_handles_edge_case_items_and_texts(spark):
    question = "Which of the seven moons rises first over the bay?"
    items = [
        (5, question),
        (2, question),
        (2, question),
        (3, "red fox jumps"),
        (4, "one"),
    ]
    items = make_df(spark, [*items, (6, None), (7, "")], ITEMS_SCHEMA)
    reformatted_question = "So: " + question.upper().replace(" ", "!! ")
    contaminated_rows = [
        (100, reformatted_question),
        (100, reformatted_question),
        (None, "The red fox, jumps."),
    ]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (100, "the red fox never jumps"),
        (101, question[:34]),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*contaminated_rows, *clean_rows])
    )
    output_cols = ["doc_id", "contaminated", "n_items", "item_id", "containment"]
    assert collect_sorted_rows(
        mark_contaminated(docs_df, items).select(output_cols)
    ) == [
        (None, True, 1, 3, 1.0),
        *((doc_id, False, 0, None, 0.0) for doc_id, _ in clean_rows[:-1]),
        *[(100, True, 2, 2, 1.0)] * 2,
        (101, False, 0, None, 0.0),
    ]
    clean_df = drop_contaminated(docs_df, items)
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        with_conflicting_columns(documents(spark, clean_rows))
    )
    assert not re.search(
        "Python|Arrow", clean_df._jdf.queryExecution().executedPlan().toString()
    )
    assert drop_contaminated(docs_df, items.limit(0)).count() == docs_df.count()
