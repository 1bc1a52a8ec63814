"""Write web pages as WARC archives, and read archives of any size in parallel splits.

A task starting mid-file can't distinguish a real record from one embedded in a payload. Tasks
therefore emit only candidates: each magic number that starts a complete record, linked to its
successor's offset. Real records are those reachable from the start of the file along these links.
Pointer jumping finds them in O(log n) steps, first within each split and then across splits.

Tasks open files through ``pyarrow.fs``, so a folder may be on any filesystem it supports.
"""

from __future__ import annotations

import base64
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnull,
    lit,
    octet_length,
    sequence,
    sha1,
    sha2,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm import warc_format
from tallyhouse.llm.frames import sanitize_text, written
from tallyhouse.operators.joins import salted_join
from tallyhouse.session import get_task_slots
from tallyhouse.storage import Folder

SPLIT_BYTES = 16 << 20

_NODE_KEYS = ["path", "length", "offset"]
_LINKS_SCHEMA = pa.schema(
    {"path": "string", "length": "int64", "offset": "int64", "successor": "int64"}
)
_RECORDS_SCHEMA = pa.schema(
    {
        "path": "string",
        "offset": "int64",
        "record_id": "string",
        "record_type": "string",
        "refers_to_record": "string",
        "page_id": "int64",
        "url": "string",
        "payload_digest": "string",
        "payload_bytes": "int64",
        "payload": "binary",
    }
)
_BATCH_BYTES = 8 << 20
_ROWS_PER_SLICE = 256


def write_archives(
    pages: DataFrame, folder: str, min_revisit_bytes: int = 0, compress: bool = True
) -> DataFrame:
    """Write a record per ``page_id``, ``url``, ``html`` row; return file ``path`` and ``length``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: exactly one row with the lowest
    ``page_id`` becomes the response, and all others become revisits, even duplicates of that row.
    Null IDs sort last, null HTML is treated as empty, and a null URL is written as ``about:blank``.

    Each task commits a single file by renaming it, so a retry replaces the file without
    duplicating records. Files from earlier calls are left untouched.
    """
    run = uuid.uuid4()
    captured_at = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    folder = folder.rstrip("/")
    Folder(pages.sparkSession, folder).create()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _iter_rows(batches)
        first_row = next(rows, None)
        task = TaskContext.get()
        if first_row is None:
            return
        name = f"{run.hex}-{task.partitionId():05d}.warc{'.gz' if compress else ''}"
        fs, fs_path = _resolve_filesystem(folder)
        temp_path = f"{fs_path}/_{name}-{task.taskAttemptId()}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            for index, row in enumerate(chain([first_row], rows)):
                fields, block = _build_record(row, run, f"{name}#{index}", captured_at)
                file.write(warc_format.serialize_record(fields, block, compress))
        fs.move(temp_path, f"{fs_path}/{name}")
        yield pa.record_batch({"name": [name]})

    _plan_records(pages, min_revisit_bytes).mapInArrow(
        write_partition, "name string"
    ).count()
    return list_archives(pages.sparkSession, folder, f"{run.hex}-*")


def list_archives(
    spark: SparkSession, folder: str, pattern: str = "*.{warc,warc.gz}"
) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of the archives in a folder."""
    reader = spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)
    return reader.load(folder, "binaryFile").select("path", "length")


def read_records(
    archives: DataFrame, split_bytes: int = SPLIT_BYTES, allow_damage: bool = False
) -> DataFrame:
    """Read the listed archives into one row per record. ``.gz`` files are read as gzip members.

    The digest and size are computed from the payload; a revisit has its declared digest and no
    payload. A corrupt or truncated record raises an error unless ``allow_damage`` is set, in which
    case the rest of that file is skipped.
    """
    num_splits = expr(f"(length + {split_bytes - 1}) DIV {split_bytes}")
    archives = archives.where("length > 0").select("path", "length").distinct()
    archives = written(archives, "archives")
    total_splits, max_splits = archives.agg(
        F.sum(num_splits), F.max(num_splits)
    ).first()
    num_partitions = min(total_splits or 1, 64 * get_task_slots(archives.sparkSession))

    split_starts = explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    links = (
        archives.withColumn("start", split_starts)
        .repartition(num_partitions, "path", "start")
        .mapInArrow(
            lambda batches: _find_candidate_links(batches, split_bytes),
            from_arrow_schema(_LINKS_SCHEMA),
        )
    )
    links = written(links, "record-candidates")
    reachable = _find_reachable_nodes(
        archives.withColumn("offset", lit(0).cast("long")), links, max_splits or 0
    )
    runs = written(
        reachable.where("offset < length").join(links, _NODE_KEYS, "left"),
        "record-runs",
    )
    if not allow_damage and (corrupt_run := runs.where("successor IS NULL").first()):
        raise ValueError(
            f"no whole record begins at byte {corrupt_run.offset} of {corrupt_run.path}"
        )
    runs = runs.dropna().repartition(num_partitions, "path", "offset")
    return runs.mapInArrow(_read_runs, from_arrow_schema(_RECORDS_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Drop the payloads and add ``refers_to`` by joining revisits to their responses.

    A revisit gets the ``page_id`` and size of its response, or nulls if that isn't in the input.
    The join is salted to avoid skew from very common payloads.
    """
    index = written(records.drop("payload"), "record-index")
    responses = index.where("record_type = 'response'").selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", "payload_bytes"
    )
    revisits = index.where("record_type = 'revisit'").drop("payload_bytes")
    resolved = salted_join(revisits, responses, "refers_to_record", how="left")
    non_revisits = index.where("NOT record_type <=> 'revisit'")
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return one row per record to write.

    Only responses have ``html``; duplicate payloads are dropped before the shuffle.
    """
    html = sanitize_text("html")
    rows = pages.select(
        col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        html.cast("binary").alias("html"),
        octet_length(html).alias("size"),
        sha1(html).alias("sha1"),
        sha2(html, 256).alias("payload_key"),
    )
    payload_cols = ["payload_key", "sha1", "size"]
    dedup_candidates = rows.where(col("size") >= min_revisit_bytes)

    def select_first_per_payload(*columns: str) -> DataFrame:
        first = F.min(struct(isnull("page_id"), *columns)).alias("first")
        deduplicated = dedup_candidates.groupBy(*payload_cols).agg(first)
        return deduplicated.select(
            *payload_cols, *(f"first.{column}" for column in columns)
        )

    revisits = dedup_candidates.select(*payload_cols, "page_id", "url").exceptAll(
        select_first_per_payload("page_id", "url")
    )
    small_pages = rows.where(col("size") < min_revisit_bytes).drop("payload_key")
    planned = select_first_per_payload("page_id", "url", "html").unionByName(
        revisits, allowMissingColumns=True
    )
    return (
        planned.unionByName(small_pages, allowMissingColumns=True)
        if min_revisit_bytes
        else planned
    )


def _build_record(
    row: dict, run: uuid.UUID, location: str, captured_at: str
) -> tuple[dict, bytes]:
    """Build a record's header fields and content block.

    The response ID of a deduplicated payload is derived from its payload key, so that a revisit
    can refer to it without a join.
    """
    is_revisit = row["html"] is None
    response_id = f"<{uuid.uuid5(run, row['payload_key'] or location).urn}>"
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": (
            f"<{uuid.uuid5(run, location).urn}>" if is_revisit else response_id
        ),
        "WARC-Date": captured_at,
        "WARC-Target-URI": warc_format.escape_header_uri(row["url"] or "about:blank"),
        "WARC-Page-ID": row["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(row['sha1'])).decode()}",
        "WARC-Profile": warc_format.REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": response_id if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    return fields, warc_format.html_response_header(row["size"]) + (row["html"] or b"")


def _find_reachable_nodes(
    roots: DataFrame, links: DataFrame, max_chain_length: int
) -> DataFrame:
    """Find the nodes reachable from ``roots`` by pointer jumping.

    Each iteration doubles both the jump length and the number of nodes reached.
    """

    def get_targets(edges: DataFrame) -> DataFrame:
        return edges.selectExpr("path", "length", "successor AS offset")

    reachable = roots
    jumps = links.join(get_targets(links).union(roots), _NODE_KEYS, "left_semi")
    for _ in range(max_chain_length.bit_length()):
        jumps = written(jumps, "record-jumps")
        reachable = written(
            reachable.union(get_targets(reachable.join(jumps, _NODE_KEYS))),
            "record-starts",
        )
        next_jumps = jumps.toDF("path", "length", "successor", "beyond")
        jumps = jumps.join(next_jumps, ["path", "length", "successor"])
        jumps = jumps.selectExpr(*_NODE_KEYS, "beyond AS successor")
    return reachable


def _find_candidate_links(
    splits: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Link each candidate to the first offset in its chain that isn't a candidate in its split."""
    for split in _iter_rows(splits):
        path, length, start = split["path"], split["length"], split["start"]
        compressed = path.endswith(".gz")
        magic = warc_format.GZIP_MAGIC if compressed else warc_format.PLAIN_MAGIC
        size = split_bytes + len(magic) - 1
        with _open_reader(path, length, start, size) as read:
            magic_offsets = (
                start + m.start()
                for m in re.finditer(re.escape(magic), read(start, size))
            )
            links = [
                (pos, warc_format.successor(read, pos, compressed))
                for pos in magic_offsets
            ]
        valid_links = [link for link in links if link[1] is not None]
        offsets, successors = np.array(valid_links, np.int64).reshape(-1, 2).T
        for _ in range(len(offsets).bit_length()):
            next_idx = np.searchsorted(offsets, successors, side="right") - 1
            successors = np.where(
                offsets[next_idx] == successors, successors[next_idx], successors
            )
        columns = [[path] * len(offsets), [length] * len(offsets), offsets, successors]
        yield pa.record_batch(columns, schema=_LINKS_SCHEMA)


def _read_runs(runs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for run in _iter_rows(runs):
        path = run["path"]
        start = run["offset"]
        end = run["successor"]
        with _open_reader(path, run["length"], start, end - start) as read:
            for offset, record in warc_format.iter_records(
                read, start, end, path.endswith(".gz")
            ):
                rows.append({"path": path, "offset": offset, **_record_to_row(record)})
                buffered_bytes += len(record.block) + 1024
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _record_to_row(record: warc_format.Record) -> dict:
    get_field = record.fields.get
    page_id_match = re.fullmatch(r"-?[0-9]{1,19}", get_field("warc-page-id", ""))
    columns = {
        "record_id": get_field("warc-record-id"),
        "record_type": get_field("warc-type"),
        "refers_to_record": get_field("warc-refers-to"),
        "page_id": page_id_match and int(page_id_match[0]),
        "url": get_field("warc-target-uri"),
    }
    if columns["record_type"] == "revisit":
        return columns | {
            "payload_digest": get_field("warc-payload-digest", "").partition(":")[2]
        }
    payload = record.payload
    digest = warc_format.payload_digest(payload)
    return columns | {
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "payload": payload,
    }


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_SLICE):
            yield from batch.slice(start, _ROWS_PER_SLICE).to_pylist()


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow filesystem and the path within it."""
    if path.startswith("/"):
        return FileSystem.from_uri(path)
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))


@contextmanager
def _open_reader(
    path: str, length: int, start: int, size: int
) -> Iterator[warc_format.Reader]:
    """Open a random-access reader that prefetches the given range and serves it from memory."""
    fs, fs_path = _resolve_filesystem(path)
    with fs.open_input_file(fs_path) as file:
        buffer = file.read_at(min(size, length - start), start)

        def read(offset: int, num_bytes: int) -> bytes:
            num_bytes = min(num_bytes, length - offset)
            if num_bytes <= 0:
                return b""
            if offset + num_bytes <= start + len(buffer):
                return buffer[offset - start : offset - start + num_bytes]
            return file.read_at(num_bytes, offset)

        yield read
