"""Loaders for the corpus tables and vocabulary used by the named queries and the pipeline."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.bpe import Vocabulary
from tallyhouse.sources.tables import table_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {RANK_FILE}")
    return Vocabulary.from_rank_file(Path(tokenizer_dir) / RANK_FILE)
