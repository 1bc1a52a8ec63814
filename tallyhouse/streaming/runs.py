"""Helpers for starting, triggering and awaiting streaming queries."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.sinks.console import PREVIEW_ROWS
from tallyhouse.storage import cached

_POLL_SECONDS = 2

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """Checkpoint, trigger and preview settings for a streaming job.

    Attributes:
        checkpoint: Checkpoint location on shared storage. Reusing it resumes the job.
        until_caught_up: Whether to stop after processing all data available at startup.
        interval: Processing-time trigger interval for a long-running job, e.g. ``"1 minute"``.
        preview_rows: Number of rows to print in console previews; 0 disables them.
    """

    checkpoint: str
    until_caught_up: bool = False
    interval: str = "0 seconds"
    preview_rows: int = PREVIEW_ROWS

    def stage(self, name: str) -> Run:
        """Return a copy with its own checkpoint subfolder, for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def append_to(self, stream: DataFrame, path: str) -> StreamingQuery:
        """Append a stream to a Parquet folder with exactly-once semantics."""
        return self._start(stream.writeStream.format("parquet").option("path", path))

    def write_batches(
        self,
        stream: DataFrame,
        write: Callable[[DataFrame, str], bool],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``write(batch, label)`` for each micro-batch.

        ``write`` must return False if it skips a label it has already processed. Labels are stable
        across retries and unique to this checkpoint.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if not write(batch, _make_batch_label(batch, batch_id)):
                # Force evaluation: Spark commits a batch's state only when the batch is consumed.
                batch.write.format("noop").mode("append").save()

        return self._start(
            stream.writeStream.outputMode(mode).foreachBatch(process_batch)
        )

    def fan_out(
        self, stream: DataFrame, write: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Call ``write(batch, label)`` per micro-batch to send a stateless stream to several sinks.

        The batch is cached. The first action reads the source and populates the cache, after which
        the remaining writes can run concurrently.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(batch):
                write(batch, _make_batch_label(batch, batch_id))

        return self._start(stream.writeStream.foreachBatch(process_batch))

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        if self.until_caught_up:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=self.interval)
        return writer.option("checkpointLocation", self.checkpoint).start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If any fails, stop the others and raise its error.

    Each completed batch is logged at ``INFO`` level while waiting.
    """
    active_queries = list(queries)
    last_logged_ids = {query.runId: -1 for query in queries}
    try:
        while active_queries:
            for query in tuple(active_queries):
                if query.awaitTermination(_POLL_SECONDS):
                    active_queries.remove(query)
                last_logged_ids[query.runId] = _log_batches_after(
                    query, last_logged_ids[query.runId]
                )
    finally:
        for query in active_queries:
            query.stop()


def _log_batches_after(query: StreamingQuery, batch_id: int) -> int:
    """Log progress for the batches after ``batch_id`` and return the last logged batch ID."""
    last_progress = query.lastProgress if _log.isEnabledFor(logging.INFO) else None
    if last_progress is None:
        return batch_id
    for progress in (
        query.recentProgress
        if last_progress.batchId > batch_id + 1
        else [last_progress]
    ):
        if progress.batchId > batch_id and "addBatch" in progress.durationMs:
            batch_id = progress.batchId
            _log.info(
                "stream=%s batch=%d rows=%d seconds=%.1f state_rows=%d dropped_late=%d",
                query.id,
                batch_id,
                progress.numInputRows,
                progress.durationMs["triggerExecution"] / 1000,
                sum(state.numRowsTotal for state in progress.stateOperators),
                sum(
                    state.numRowsDroppedByWatermark for state in progress.stateOperators
                ),
            )
    return batch_id


def _make_batch_label(batch: DataFrame, batch_id: int) -> str:
    query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    if query_id is None:
        raise RuntimeError("batches can't be labelled while PYSPARK_PIN_THREAD is off")
    return f"{query_id}-{batch_id:010d}"
