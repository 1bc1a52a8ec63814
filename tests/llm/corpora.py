"""Small test corpora. All words, addresses and numbers in these tests are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.tables import table_path
from tests.helpers import make_arrow_table, make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "naïve Ünïcode 日本語 🙂🙂 é",
    "no break wide　space   \x85\x1c\x00",
    "it's  they'll\n\n  we'd   ",
    "x" * 30_000,
]
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "block size words text_key copies label terms signature component hash shingle digest lane "
    "start count kept first_id pii toxicity item_id token_ids"
).split()

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]


def words(rng: random.Random, num_words: int, vocabulary: int = 3_000) -> list[str]:
    ranks = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return [_SYLLABLES[rank % 60] + _SYLLABLES[rank // 60 % 60] for rank in ranks]


def generate_text(rng: random.Random, num_words: int) -> str:
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        word + rng.choice(separators) for word in words(rng, num_words)
    ).strip()


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words with new ones."""
    tokens = text.split(" ")
    for i in rng.sample(range(len(tokens)), num_replacements):
        tokens[i] = f"new{rng.randrange(10**9):x}"
    return " ".join(tokens)


def split_on_whitespace(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())


def documents(spark: SparkSession, texts: list) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` pairs, or from texts using their index as the ID."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return make_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.selectExpr(
        "*", *(f"'{name}' AS {name}" for name in CONFLICTING_COLUMNS)
    )


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Return the column's values ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def write_tables(
    output_dir, docs=(), labels=(), benchmark=(), pages=(), embeddings=()
) -> str:
    """Write all five corpus tables to ``output_dir`` as Parquet and return its path."""
    document_rows = [
        (doc_id, text, None, "web", text and len(text) or 0) for doc_id, text in docs
    ]
    embeddings_schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    )
    embeddings = [dict(zip(embeddings_schema.names, row)) for row in embeddings]
    tables = {
        "documents": make_arrow_table(document_rows, DOCUMENTS_SCHEMA),
        "labels": make_arrow_table(labels, "doc_id bigint, quality int, toxic int"),
        "benchmark": make_arrow_table(benchmark, "item_id bigint, text string"),
        "pages": make_arrow_table(pages, "page_id bigint, url string, html string"),
        "embeddings": pa.Table.from_pylist(embeddings, embeddings_schema),
    }
    for name, table in tables.items():
        pq.write_table(table, table_path(output_dir, name))
    return str(output_dir)
