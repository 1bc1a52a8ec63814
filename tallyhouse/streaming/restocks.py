"""Streaming job that combines wishes and product changes into per-user restock alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.concurrency import run_concurrently
from tallyhouse.operators.changelog import filter_identifiable_changes
from tallyhouse.operators.delimited import parse_valid_records
from tallyhouse.reports.catalog import product_changes, restock_alerts
from tallyhouse.reports.deliveries import WISH
from tallyhouse.sinks.folder_table import FolderTable
from tallyhouse.sinks.keyed import KeyedTable, TableLayout
from tallyhouse.storage import cached
from tallyhouse.streaming.runs import Run

RESTOCK_ALERTS_LAYOUT = TableLayout(
    {"product_id": "int", "user_id": "int", "restock_lsn": "bigint"},
    {
        "restocked_at": "timestamp",
        "quantity": "int",
        "wishes": "bigint",
        "first_wished_at": "timestamp",
    },
    remove_at_zero="wishes",
    lookup_key="product_id",
)
_WISHES_LAYOUT = TableLayout(
    {"product_id": "int", "user_id": "int", "file_ts": "timestamp"},
    {"wishes": "bigint"},
    additive=True,
    lookup_key="product_id",
)
_STOCK_LAYOUT = TableLayout(
    {"product_id": "int", "msg_partition": "int", "msg_offset": "bigint"},
    {
        "msg_ts": "timestamp",
        "lsn": "bigint",
        "committed_ms": "bigint",
        "quantity": "int",
    },
    append_only=True,
    lookup_key="product_id",
)


def start_restock_alerts(
    wish_lines: DataFrame, messages: DataFrame, alerts: KeyedTable, run: Run
) -> StreamingQuery:
    """Maintain a ``RESTOCK_ALERTS_LAYOUT`` table, regardless of which input stream is ahead.

    Wishes and stock changes are stored under the checkpoint folder. Each batch recomputes alerts
    for the affected products and writes only the resulting inserts, updates and deletes.
    """
    spark = messages.sparkSession
    wishes_table = FolderTable(spark, f"{run.checkpoint}/wishes", _WISHES_LAYOUT)
    stock_table = FolderTable(spark, f"{run.checkpoint}/stock", _STOCK_LAYOUT)

    def write_batch(events: DataFrame, label: str) -> None:
        grouped_wishes = events.where("user_id IS NOT NULL").groupBy(
            *_WISHES_LAYOUT.keys
        )
        wishes_table.merge(grouped_wishes.agg(count("*").alias("wishes")), label)
        stock_table.merge(events.where("user_id IS NULL"), label)
        with cached(events.select("product_id").distinct()) as affected_ids:
            reads = (
                lambda table=table: table.read(affected_ids)
                for table in (wishes_table, stock_table, alerts)
            )
            wishes, stock, stored_alerts = run_concurrently(events.sparkSession, *reads)
            alerts.merge(
                _get_alert_updates(stored_alerts, restock_alerts(wishes, stock)), label
            )

    changes = filter_identifiable_changes(product_changes(messages), "product_id")
    changes = _STOCK_LAYOUT.conform(
        changes.withColumn("quantity", col("after.quantity"))
    )
    wish_events = parse_valid_records(wish_lines, WISH).select(*_WISHES_LAYOUT.keys)
    return run.fan_out(
        wish_events.unionByName(changes, allowMissingColumns=True), write_batch
    )


def _get_alert_updates(
    stored_alerts: DataFrame, recomputed_alerts: DataFrame
) -> DataFrame:
    """Return new and changed alerts, plus tombstones (``wishes`` = 0) for obsolete ones."""
    join_keys = list(RESTOCK_ALERTS_LAYOUT.keys)
    value_struct = struct(*RESTOCK_ALERTS_LAYOUT.values)
    return (
        stored_alerts.select(*join_keys, value_struct.alias("old"))
        .join(
            recomputed_alerts.select(*join_keys, value_struct.alias("new")),
            join_keys,
            "full",
        )
        .where("NOT old <=> new")
        .select(*join_keys, "new.*")
        .fillna({"wishes": 0})
    )
