"""Tests that each pipeline stage affects only the documents it targets. All data is synthetic."""

import random

import corpus_pipeline
from tallyhouse.llm.inputs import read_corpus_table
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tests.llm.test_bpe import build_reference_encoder


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(17)
    question = generate_text(rng, 30)
    original = generate_text(rng, 300)
    texts = {
        doc_id: generate_text(rng, 60) + " nincompoop" * (doc_id < 20)
        for doc_id in range(200)
    }
    texts |= {
        200: f"{generate_text(rng, 80)} NINCOMPOOP!",
        201: original,
        202: original,
        203: replace_random_words(rng, original, 2),
        204: f"{generate_text(rng, 500)} {question} {generate_text(rng, 500)}",
        205: "write to pat@example.org today",
        **dict(enumerate(EDGE_CASE_TEXTS, 300)),
    }
    labels = [(doc_id, 1, int(doc_id < 20)) for doc_id in range(150)]
    rows = [*texts.items(), (201, original), (None, None)]
    data_dir = write_tables(tmp_path, rows, labels, [(1, question)])
    docs = with_conflicting_columns(read_corpus_table(spark, data_dir, "documents"))
    input_dtypes, remaining_ids = docs.dtypes, set(texts)

    removed_ids_by_stage = [{*range(20), 200}, {202, 203}, {204}, set(), set()]
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, removed_ids_by_stage, strict=True
    ):
        assert docs.dtypes == input_dtypes
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs, remaining_ids = (
            spark.read.parquet(str(tmp_path / name)),
            remaining_ids - removed_ids,
        )
        assert {row.doc_id for row in docs.select("doc_id").collect()} == {
            None,
            *remaining_ids,
        }

    texts |= {205: "write to <EMAIL> today", None: None}
    expected_docs = [
        (doc_id, texts[doc_id] or "") for doc_id in [None, *sorted(remaining_ids)]
    ]
    encode = build_reference_encoder().encode_ordinary
    assert collect_sorted_rows(
        docs.select("doc_id", "n_chars", "n_tokens", "token_ids")
    ) == [
        (doc_id, len(text), len(encode(text)), encode(text))
        for doc_id, text in expected_docs
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(tmp_path))
    assert result.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        "n_tokens",
    ]
    assert result.collect() == []
