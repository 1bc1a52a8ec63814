"""Queries that run each operator on its full input table and return a compact, auditable result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    lit,
    sha2,
    size,
    transform,
)

from tallyhouse.llm import bpe, warc
from tallyhouse.llm.decontamination import mark_contaminated
from tallyhouse.llm.inputs import load_multilingual_vocabulary, read_corpus_table
from tallyhouse.llm.jaccard_join import find_similarity_components
from tallyhouse.llm.language_model import score_texts
from tallyhouse.llm.learning import in_fold
from tallyhouse.llm.neighbours import find_nearest_neighbours
from tallyhouse.llm.pii import find_pii
from tallyhouse.llm.pii_patterns import KINDS
from tallyhouse.llm.pii_training import fit_pii_tagger
from tallyhouse.llm.quality import fit_quality, score_quality
from tallyhouse.llm.sharding import assign_shards
from tallyhouse.llm.toxicity import fit_toxicity, score_toxicity
from tallyhouse.storage import create_scratch_folder


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded bytes."""
    return bpe.round_trip(
        _read_documents(spark, data_dir), load_multilingual_vocabulary()
    ).select(
        "doc_id",
        expr("octet_length(packed_ids) DIV 4").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    model = fit_quality(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    return _select_predictions(
        score_quality(docs, model, "score"), held_out, threshold=0.7
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the regex matches only."""
    docs = _read_documents(spark, data_dir)
    pii_df = find_pii(docs, fit_pii_tagger(docs))
    pattern_spans = F.filter("pii", lambda span: ~span["learned"])

    def count_pattern_spans(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return pii_df.select(
        "doc_id",
        *(count_pattern_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 6/7 of the corpus."""
    return score_texts(_read_documents(spark, data_dir), held_out=in_fold(2, 7))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 byte-balanced shards, co-locating duplicates."""
    return assign_shards(_read_documents(spark, data_dir), shards=16).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives with deduplicated payloads and read back each page's record."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archives = warc.write_archives(pages, create_scratch_folder(spark, "warc"))
    records = warc.resolve_revisits(warc.read_records(archives))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item and report the item with highest containment."""
    items = read_corpus_table(spark, data_dir, "benchmark")
    return mark_contaminated(_read_documents(spark, data_dir), items).drop("text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each with an ID divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, queries=vectors.where("vec_id % 50 = 0"), k=5
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    return _select_predictions(
        score_toxicity(docs, model, "score"), held_out, threshold=0.5
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs with at least 85% Jaccard similarity on 4-word shingles."""
    return find_similarity_components(
        _read_documents(spark, data_dir), width=4, percent=85
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _select_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)
