"""Parsing and data quality reports for the delivered user, product and wish files."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, when

from tallyhouse.functions.aggregates import sum_or_zero
from tallyhouse.operators.delimited import (
    RecordFormat,
    get_invalid_lines,
    parse_valid_records,
)
from tallyhouse.operators.joins import lookup_join

USER = RecordFormat(("id", "name", "age"), text_fields=("name",))
PRODUCT = RecordFormat(("id", "name", "quantity"), text_fields=("name",))
WISH = RecordFormat(("user_id", "product_id"))


@dataclass(frozen=True)
class Deliveries:
    """The raw lines of the user, product and wish files."""

    user_lines: DataFrame
    product_lines: DataFrame
    wish_lines: DataFrame

    @property
    def users(self) -> DataFrame:
        return parse_valid_records(self.user_lines, USER)

    @property
    def products(self) -> DataFrame:
        return parse_valid_records(self.product_lines, PRODUCT)

    @property
    def wishes(self) -> DataFrame:
        return parse_valid_records(self.wish_lines, WISH)

    def by_source(self) -> dict[str, tuple[DataFrame, RecordFormat]]:
        return {
            "users": (self.user_lines, USER),
            "products": (self.product_lines, PRODUCT),
            "wishes": (self.wish_lines, WISH),
        }


def rejected_lines(deliveries: Deliveries) -> DataFrame:
    """Return every invalid line with its ``source``, file name and rejection ``reason``."""
    source_dfs = (
        get_invalid_lines(lines, record_format).select(
            lit(source).alias("source"), "file_name", "line_text", "reason"
        )
        for source, (lines, record_format) in deliveries.by_source().items()
    )
    return reduce(DataFrame.union, source_dfs)


def compute_file_quality(deliveries: Deliveries) -> DataFrame:
    """Count each file's total, valid and rejected lines, and the valid duplicates within it."""

    def count_lines(
        source: str, lines: DataFrame, record_format: RecordFormat
    ) -> DataFrame:
        parsed = when(
            record_format.is_valid, struct(*record_format.values.values())
        ).alias("record")
        is_valid = col("record").isNotNull()
        line_count = col("count")
        return (
            lines.groupBy("file_name", parsed)
            .count()
            .groupBy(lit(source).alias("source"), "file_name")
            .agg(
                F.sum(line_count).alias("total_lines"),
                sum_or_zero(when(is_valid, line_count)).alias("valid_lines"),
                sum_or_zero(when(~is_valid, line_count)).alias("rejected_lines"),
                sum_or_zero(when(is_valid, line_count - 1)).alias("repeated_lines"),
            )
        )

    source_dfs = (
        count_lines(source, *delivery)
        for source, delivery in deliveries.by_source().items()
    )
    return reduce(DataFrame.union, source_dfs)


def count_wishes(wishes: DataFrame) -> DataFrame:
    """Count ``wishes`` per ``user_id`` and ``product_id`` to collapse duplicates before joins."""
    return wishes.groupBy("user_id", "product_id").agg(count("*").alias("wishes"))


def count_records_by_id(
    records: DataFrame, key_col: str, count_col: str = "copies"
) -> DataFrame:
    """Count valid records per ``id``, naming the output columns ``key_col`` and ``count_col``."""
    return records.groupBy(col("id").alias(key_col)).agg(count("*").alias(count_col))


def orphan_wishes(
    wishes: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Return wish counts for pairs with no valid record for the ``user``, ``product`` or ``both``."""
    pairs = count_wishes(wishes)
    pairs = lookup_join(
        pairs, count_records_by_id(users, "user_id", "users"), "user_id", "left"
    )
    pairs = lookup_join(
        pairs,
        count_records_by_id(products, "product_id", "products"),
        "product_id",
        "left",
    )
    no_user = col("users").isNull()
    no_product = col("products").isNull()
    missing = (
        when(no_user & no_product, "both").when(no_user, "user").otherwise("product")
    )
    return pairs.where(no_user | no_product).select(
        "user_id", "product_id", missing.alias("missing"), "wishes"
    )


def find_duplicate_ids(
    wishes: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Return duplicate ids with counts of copies, versions and wishes that a join would fan out."""
    records = users.selectExpr(
        "'users' AS source", "id", "name", "age AS number"
    ).union(products.selectExpr("'products'", "id", "name", "quantity"))
    duplicates = (
        records.groupBy("source", "id")
        .agg(
            count("*").alias("copies"),
            count_distinct("name", "number").alias("versions"),
        )
        .where("copies > 1")
    )
    wish_counts = (
        wishes.selectExpr(
            "stack(2, 'users', user_id, 'products', product_id) AS (source, id)"
        )
        .groupBy("source", "id")
        .agg(count("*").alias("wishes"))
    )
    return duplicates.join(wish_counts, ["source", "id"], "left").fillna({"wishes": 0})


def get_latest_users(users: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Return the latest record for each ``id``, with its first and last seen timestamps.

    Ties are broken by greatest age, then name. Pass a previous result as ``stored`` to merge
    incrementally. The merge is idempotent and independent of delivery order.
    """
    records = users.selectExpr(
        "id", "name", "age", "file_ts AS first_seen", "file_ts AS last_seen"
    )
    if stored is not None:
        records = records.unionByName(stored)
    return (
        records.groupBy("id")
        .agg(
            F.max(struct("last_seen", "age", "name")).alias("last"),
            F.min("first_seen").alias("first_seen"),
        )
        .select("id", "last.name", "last.age", "first_seen", "last.last_seen")
    )
