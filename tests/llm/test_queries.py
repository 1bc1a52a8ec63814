"""Tests for the named queries on sample tables and empty tables."""

import hashlib
import struct
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.__main__ import main
from tallyhouse.sources.tables import table_path
from tests.helpers import assert_results_equal, collect_sorted_rows, get_reference_sql
from tests.llm.corpora import write_tables
from tests.llm.test_bpe import build_reference_encoder
from tests.llm.test_neighbours import compute_recall
from tests.llm.test_pii import find_reference_spans

PREDICTIONS_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
EXPECTED_SCHEMAS = {
    "bpe_round_trip": "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    "quality_scores": PREDICTIONS_SCHEMA,
    "personal_data_spans": (
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
        "base_sha256 string, spans string"
    ),
    "language_model_scores": (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double"
    ),
    "shard_manifest": (
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
        "grown_shard int"
    ),
    "warc_round_trip": (
        "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
        "refers_to bigint"
    ),
    "benchmark_contamination": (
        "doc_id bigint, contaminated boolean, n_items bigint, item_id bigint, containment double"
    ),
    "nearest_embeddings": "query_id bigint, rank int, vec_id bigint, score double",
    "toxicity_scores": PREDICTIONS_SCHEMA,
    "near_duplicate_groups": "doc_id bigint, n_shingles bigint, component_id bigint",
}


def read_column_by_id(data_dir, table, column):
    rows = pq.read_table(table_path(data_dir, table))
    return dict(sorted(zip(rows[0].to_pylist(), rows[column].to_pylist())))


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_column_by_id(sample_dir, "documents", "text")


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_empty_tables_return_expected_schema_and_no_rows(spark, tmp_path, name):
    result = getattr(queries, name)(spark, write_tables(tmp_path))
    assert ", ".join(map(" ".join, result.dtypes)) == EXPECTED_SCHEMAS[name]
    assert result.collect() == []


@pytest.mark.parametrize(
    "name",
    [name for name in EXPECTED_SCHEMAS if get_reference_sql(getattr(queries, name))],
)
def test_query_matches_sql(spark, sample_dir, name):
    query = getattr(queries, name)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(table_path(sample_dir, table)).create_view(table)
        assert_results_equal(
            query(spark, sample_dir),
            connection.sql(get_reference_sql(query)).to_arrow_table(),
        )


def test_token_digests(spark, sample_dir, texts):
    encoded = map(build_reference_encoder().encode_ordinary, texts.values())
    assert collect_sorted_rows(queries.bpe_round_trip(spark, sample_dir)) == [
        (
            doc_id,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(text.encode()),
        )
        for (doc_id, text), ids in zip(texts.items(), encoded)
    ]


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds"),
    [
        (queries.quality_scores, "quality", 2, 4),
        (queries.toxicity_scores, "toxic", 0, 5),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, texts, query, label, fold, folds
):
    labels = read_column_by_id(sample_dir, "labels", label)
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in texts
    }
    predictions = collect_sorted_rows(query(spark, sample_dir))
    assert [row[:2] for row in predictions] == list(held_out.items())
    is_correct = [
        row[3] == labels[row[0]] for row in predictions if row[1] and row[0] in labels
    ]
    assert np.mean(is_correct) >= 0.95

    flipped_labels = [
        (doc_id, *[value ^ held_out[doc_id]] * 2) for doc_id, value in labels.items()
    ]
    assert (
        collect_sorted_rows(
            query(spark, write_tables(tmp_path, texts.items(), flipped_labels))
        )
        == predictions
    )


def test_pattern_spans_are_preserved_and_tagger_adds_only_numeric_spans(
    spark, sample_dir, texts
):
    tagger_values = []
    for doc_id, *counts, digest, spans in collect_sorted_rows(
        queries.personal_data_spans(spark, sample_dir)
    ):
        reference_spans = find_reference_spans(texts[doc_id])
        expected_spans = [":".join(map(str, span)) for span in reference_spans]
        kinds = [kind for kind, *_ in reference_spans]
        assert counts == [
            kinds.count(kind) for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == sha256(",".join(expected_spans).encode())
        actual_spans = spans.split(",") if spans else []
        assert [
            span for span in actual_spans if span in expected_spans
        ] == expected_spans
        tagger_spans = (
            span.split(":") for span in actual_spans if span not in expected_spans
        )
        tagger_values += [
            texts[doc_id][int(start) : int(end)] for _, start, end in tagger_spans
        ]
    assert tagger_values and all(
        sum(map(str.isdigit, value)) >= 9 for value in tagger_values
    )


def test_ngram_model_beats_unigram_baseline_on_held_out_texts(spark, sample_dir):
    scores = queries.language_model_scores(spark, sample_dir).where("held_out")
    assert np.mean([row.score > row.base_score for row in scores.collect()]) > 0.8


def test_nearest_embeddings(spark, sample_dir):
    matrix = np.array(
        list(read_column_by_id(sample_dir, "embeddings", "embedding").values())
    )
    assert (
        compute_recall(
            collect_sorted_rows(queries.nearest_embeddings(spark, sample_dir)), matrix
        )
        >= 0.9
    )


def test_cli_writes_query_result(spark, sample_dir, tmp_path, texts):
    main(["shard_manifest", sample_dir, str(tmp_path / "manifest")])
    shard_sizes = (
        pq.read_table(tmp_path / "manifest").to_pandas().groupby("shard")["size"].sum()
    )
    assert shard_sizes.sum() == sum(len(text.encode()) + 1 for text in texts.values())
    assert len(shard_sizes) == 16 and shard_sizes.max() < 1.2 * shard_sizes.min()
