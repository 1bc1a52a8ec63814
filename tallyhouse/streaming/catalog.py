"""Streaming job that keeps the product catalog in sync with the product change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.changelog import get_latest_changes
from tallyhouse.reports.catalog import product_changes
from tallyhouse.reports.trending import get_latest_records
from tallyhouse.sinks.keyed import KeyedTable, TableLayout
from tallyhouse.streaming.runs import Run

CATALOG_LAYOUT = TableLayout(
    {"id": "int"}, {"name": "string", "quantity": "int", "listed": "boolean"}
)


def start_catalog(
    messages: DataFrame, products: DataFrame, catalog: KeyedTable, run: Run
) -> StreamingQuery:
    """Maintain a ``CATALOG_LAYOUT`` table, initialized once from ``products``.

    Spark's state store holds the latest change per product, so stale or duplicate changes have no
    effect. Deletes are soft: the product stays in the table with ``listed`` set to false.
    """
    initial_products = get_latest_records(products, "quantity", "name")
    catalog.replace(initial_products.selectExpr("*", "true AS listed"), "delivered")
    updates = get_latest_changes(
        product_changes(messages), "product_id", "after"
    ).selectExpr(
        "product_id AS id",
        "after.name",
        "after.quantity",
        "after IS NOT NULL AS listed",
    )
    return run.write_batches(updates, catalog.merge, "update")
