"""Corpus preprocessing: filter toxicity, deduplicate, decontaminate, mask PII and tokenize.

Each stage takes the Spark session, the previous stage's output and the directory containing the
other input tables. Every stage except the last preserves the input columns. Rows with null or
empty text pass through all stages and produce no tokens.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tallyhouse.llm import bpe
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.frames import freeing_shuffles
from tallyhouse.llm.inputs import load_multilingual_vocabulary, read_corpus_table
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.pii import mask_pii
from tallyhouse.llm.pii_training import fit_pii_tagger
from tallyhouse.llm.toxicity import drop_toxic, fit_toxicity
from tallyhouse.session import build_session
from tallyhouse.storage import IterationCheckpointer


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled data in ``sf_dir``."""
    training_dfs = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, fit_toxicity(*training_dfs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (80% Jaccard similarity on 5-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain 80% of a benchmark item's 5-word shingles."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars`` for modified documents."""
    length_column = "n_chars" if "n_chars" in docs.columns else None
    return mask_pii(docs, fit_pii_tagger(docs), length_column=length_column)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, replacing ``text`` with ``token_ids`` and the count ``n_tokens``."""
    encoded_df = bpe.encode(docs, load_multilingual_vocabulary()).drop("text")
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing after each stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer("corpus")
    for _, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        with freeing_shuffles(spark):
            docs = checkpointer.write(stage_df)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with the documents, labels and benchmark"
    )
    parser.add_argument("output", help="a folder that doesn't exist yet")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
