"""Find benchmark items inside documents by MinHash containment search, with built-in functions.

An item is contained in a document that has at least ``percent`` of its distinct word shingles.
Words are runs of letters, marks and digits in lower case, so punctuation hides nothing.

Comparing two MinHash sketches of one size fails when one set is a thousand times the other. So an
item's sketch, its smallest shingle hashes, is looked up among all of a document's hashes that are
small enough to be in a sketch. Items are partitioned by size, and a partition's sketches hold one
hash more than its largest item may lose: no contained item is missed. Every candidate is then
verified on the shingles themselves.

Shingles that several items share enter a sketch last. Otherwise a stock phrase, such as the opening
of a multiple-choice question, would pair every text that has it with every item that does.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    explode,
    floor,
    get,
    least,
    lit,
    log2,
    lower,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.llm.frames import (
    join_by_text_key,
    broadcast_if_small,
    is_broadcastable,
    text_key,
    temp_column_name,
    sanitize_text,
)
from tallyhouse.operators.joins import lookup_join, salted_join
from tallyhouse.storage import materialize

_WORD = r"[\p{L}\p{M}\p{N}]+"


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    width: int = 5,
    percent: int = 80,
    min_words: int = 3,
) -> DataFrame:
    """``text_key``, ``item_id`` and ``containment`` for each distinct text and item inside it.

    An item of fewer than ``width`` words is one shingle, and must appear whole. One of fewer than
    ``min_words``, or without text, is evidence of nothing and never matches. Rows that repeat an
    ``item_id`` are searched separately, and the best containment is reported.
    """
    if not 0 < percent <= 100 or min(width, min_words) < 1:
        raise ValueError(
            "percent must be from 1 to 100, and width and min_words at least 1"
        )
    sets = materialize(_build_item_shingle_sets(items, width, min_words), "benchmark")
    distinct_sets = sets.drop("item_id").dropDuplicates(["item_key"])
    sketches = materialize(
        _build_sketches(distinct_sets, percent), "benchmark-sketches"
    )
    ceilings = dict(sketches.groupBy("width").agg(F.max("hash")).collect()) or {
        width: 0
    }
    texts = docs.select(text_key().alias("text_key"), "text")
    candidates = materialize(
        _find_candidate_pairs(texts, sketches, ceilings), "leak-candidates"
    )
    suspects = _get_candidate_texts(docs, candidates)
    shared = _count_shared_shingles(suspects, candidates, distinct_sets, list(ceilings))
    shared = materialize(shared, "leak-overlaps")
    return (
        salted_join(shared, sets.select("item_key", "item_id", "size"), "item_key")
        .where(100 * col("shared") >= percent * col("size"))
        .groupBy("text_key", "item_id")
        .agg(F.max(col("shared") / col("size")).alias("containment"))
    )


def mark_contaminated(docs: DataFrame, items: DataFrame, **search: int) -> DataFrame:
    """Add ``contaminated``, ``n_items``, and the best item's ``item_id`` and ``containment``.

    Ties go to the smallest ``item_id``. Clean, null and empty texts get false, 0, null and 0.
    """
    best = F.min(struct((-col("containment")).alias("negated"), "item_id"))
    found = find_leaks(docs, items, **search).groupBy("text_key")
    found = materialize(
        found.agg(F.count("*").alias("n_items"), best.alias("best")), "leaks"
    )
    name = temp_column_name()
    leak = col(name)
    marks = {
        "contaminated": leak.isNotNull(),
        "n_items": coalesce(leak["n_items"], lit(0)),
        "item_id": leak["best"]["item_id"],
        "containment": coalesce(-leak["best"]["negated"], lit(0.0)),
    }
    return join_by_text_key(docs, found, name).withColumns(marks).drop(name)


def drop_contaminated(docs: DataFrame, items: DataFrame, **search: int) -> DataFrame:
    """The rows, unchanged, whose text contains no item. Null and empty texts stay."""
    found = materialize(
        find_leaks(docs, items, **search).select("text_key").distinct(), "leaks"
    )
    name = temp_column_name()
    return join_by_text_key(docs, found, name).where(col(name).isNull()).drop(name)


def _words() -> Column:
    return regexp_extract_all(lower(sanitize_text()), lit(_WORD), 0).alias("words")


def _build_item_shingle_sets(items: DataFrame, width: int, min_words: int) -> DataFrame:
    shingles = transform(
        sequence(lit(1), F.size("words") - col("width") + 1),
        lambda start: array_join(F.slice("words", start, "width"), " "),
    )
    return (
        items.select("item_id", text_key().alias("item_key"), _words())
        .where(F.size("words") >= min_words)
        .withColumn("width", least(F.size("words"), lit(width)))
        .select(
            "item_id", "item_key", "width", array_distinct(shingles).alias("shingles")
        )
        .withColumn("size", F.size("shingles").cast("long"))
    )


def _build_sketches(sets: DataFrame, percent: int) -> DataFrame:
    """A row per sketched hash, with the hits and the shingles that a containing text must have."""

    def may_lose(size: Column) -> Column:
        return floor(size * (100 - percent) / 100)

    size = col("size")
    largest_in_partition = F.pow(lit(2), ceil(log2(size)))
    sketch_size = least(may_lose(largest_in_partition) + 1, size).cast("int")
    shingles = sets.select(
        "item_key", "width", "size", explode("shingles").alias("shingle")
    )
    hashes = shingles.withColumn("hash", xxhash64("shingle")).drop("shingle")
    sharing = hashes.groupBy("hash").agg(F.count("*").alias("n_items"))
    place = row_number().over(Window.partitionBy("item_key").orderBy("n_items", "hash"))
    ranked = lookup_join(hashes, sharing, "hash").withColumn("place", place)
    return ranked.where(col("place") <= sketch_size).select(
        "item_key",
        "width",
        "hash",
        (sketch_size - may_lose(size)).alias("least_hits"),
        (size - may_lose(size)).alias("least_shingles"),
    )


def _explode_shingles(texts: DataFrame, width: int) -> DataFrame:
    """A row per shingle, made in generated code and never gathered into an array."""
    starts = texts.select("text_key", _words()).select(
        "*", posexplode_outer("words").alias("start", "first")
    )
    following = [get("words", col("start") + step) for step in range(1, width)]
    count = F.size("words") - width + 1
    shingle = concat_ws(" ", "first", *following).alias("shingle")
    whole = starts.where(col("start") < count)
    return whole.select("text_key", count.alias("n_shingles"), shingle)


def _find_candidate_pairs(
    texts: DataFrame, sketches: DataFrame, ceilings: dict[int, int]
) -> DataFrame:
    probes = [
        _explode_shingles(texts, width)
        .select("text_key", "n_shingles", xxhash64("shingle").alias("hash"))
        .where(col("hash") <= ceiling)
        for width, ceiling in ceilings.items()
    ]
    return (
        reduce(DataFrame.union, probes)
        .join(broadcast_if_small(sketches), "hash")
        .where("n_shingles >= least_shingles")
        .groupBy("text_key", "item_key", "least_hits")
        .agg(count_distinct("hash").alias("hits"))
        .where("hits >= least_hits")
        .select("text_key", "item_key")
    )


def _get_candidate_texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """``text_key`` and ``text`` of one copy of each text that is a candidate for any item."""
    keys = materialize(candidates.select("text_key").distinct(), "leak-suspects")
    marked = join_by_text_key(docs.select("text"), keys, "suspect").where(
        "suspect IS NOT NULL"
    )
    return marked.select("suspect.text_key", "text").dropDuplicates(["text_key"])


def _count_shared_shingles(
    suspects: DataFrame, candidates: DataFrame, sets: DataFrame, widths: list[int]
) -> DataFrame:
    """How many of the item's shingles the text has. A candidate costs as many rows as its item."""
    digest = text_key("shingle").alias("shingle")
    wanted = sets.select("item_key", explode("shingles").alias("shingle"))
    wanted = materialize(wanted.select("item_key", digest), "benchmark-shingles")
    present = reduce(
        DataFrame.union, (_explode_shingles(suspects, width) for width in widths)
    )
    present = present.select("text_key", digest)
    if is_broadcastable(wanted):
        present = present.join(broadcast(wanted), "shingle", "left_semi")
    return (
        salted_join(candidates, wanted, "item_key")
        .join(present, ["text_key", "shingle"], "left_semi")
        .groupBy("text_key", "item_key")
        .agg(F.count("*").alias("shared"))
    )
