"""Tests for WARC round trips and record boundary detection. All pages and records are synthetic."""

import gzip
import random
from pathlib import Path

import pytest

from tallyhouse.llm import warc
from tallyhouse.llm.warc_format import payload_digest, serialize_record
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpora import generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def resource(page_id, block, compress=False):
    """Serialize a resource record, optionally gzipped at level 0 so the block's bytes stay verbatim."""
    record = serialize_record(
        {"WARC-Type": "resource", "WARC-Page-ID": page_id}, block, compress=False
    )
    return gzip.compress(record, compresslevel=0) if compress else record


def read(spark, archive_dir, **options):
    return warc.read_records(warc.list_archives(spark, str(archive_dir)), **options)


@pytest.mark.parametrize("compress", [False, True])
def test_pages_round_trip_with_duplicates_as_revisits(spark, tmp_path, compress):
    embedded_warc_page = "<pre>" + resource(66, b"forged").decode() * 3
    long_page = generate_text(random.Random(1), 9_000)
    rows = [
        (7, "http://a/", "é copy"),
        (3, "http://b/", "é copy"),
        (3, "http://b/", "é copy"),
    ]
    rows += [
        (None, None, "é copy"),
        (4, "http://c/\r\nWARC-Type: x", embedded_warc_page),
        (5, "", long_page),
    ]
    rows += [(9, "http://d/", ""), (8, "http://e/", None)]
    pages = with_conflicting_columns(make_df(spark, rows, PAGES_SCHEMA))
    archives = warc.write_archives(
        pages, str(tmp_path / "my archives"), compress=compress
    )
    records = warc.read_records(archives, split_bytes=5_000)
    responses = records.where("record_type = 'response'").select(
        "page_id", "url", "payload"
    )
    assert collect_sorted_rows(responses) == [
        (3, "http://b/", "é copy".encode()),
        (4, "http://c/%0D%0AWARC-Type:%20x", embedded_warc_page.encode()),
        (5, "about:blank", long_page.encode()),
        (8, "http://e/", b""),
    ]
    revisits = warc.resolve_revisits(records).where("record_type = 'revisit'")
    assert collect_sorted_rows(
        revisits.select("page_id", "refers_to", "payload_bytes", "payload_digest")
    ) == [
        *(
            (page_id, 3, 7, payload_digest("é copy".encode()))
            for page_id in (None, 3, 7)
        ),
        (9, 8, 0, "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"),
    ]


def test_small_payloads_are_not_deduplicated_and_output_is_standard_warc(
    spark, tmp_path
):
    pages = make_df(
        spark,
        [(page_id, "http://a/", "ab" * (page_id // 2)) for page_id in range(2, 6)],
        PAGES_SCHEMA,
    )
    warc.write_archives(pages, str(tmp_path), min_revisit_bytes=3)
    record_types = collect_sorted_rows(
        read(spark, tmp_path).select("page_id", "record_type")
    )
    assert record_types == [
        (2, "response"),
        (3, "response"),
        (4, "response"),
        (5, "revisit"),
    ]
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(tmp_path).iterdir()
    )
    assert (
        content.startswith(b"WARC/1.1\r\n")
        and content.count(b"\r\n\r\nWARC/1.1\r\n") == 3
    )


@pytest.mark.parametrize(
    "name, split_bytes", [("a.warc", 61), ("a.warc.gz", 97), ("a.warc", 9999)]
)
def test_archive_embedded_in_payload_is_not_parsed_as_records(
    spark, tmp_path, name, split_bytes
):
    compress = name.endswith(".gz")
    embedded = b"".join(resource(66, b"forged", compress) for _ in range(4))
    # With its last 4 bytes removed, the embedded archive ends at the same offset as the enclosing
    # record, so its chain of record offsets leads into the real one.
    blocks = [
        embedded,
        b"",
        embedded[:-4],
        b"WARC/1.1\r\nContent-Length: 999999\r\n\r\n\x1f\x8b\x08",
    ]
    (tmp_path / name).write_bytes(
        b"".join(resource(*item, compress) for item in enumerate(blocks))
    )
    (tmp_path / "empty.warc").touch()
    records = read(spark, tmp_path, split_bytes=split_bytes)
    assert collect_sorted_rows(records.select("page_id", "payload")) == list(
        enumerate(blocks)
    )


def test_truncated_archive_raises_unless_allow_damage_is_set(spark, tmp_path):
    complete_record = resource(1, b"whole")
    (tmp_path / "cut.warc").write_bytes(
        complete_record + resource(2, b"cut short")[:-7]
    )
    with pytest.raises(ValueError, match=f"byte {len(complete_record)} of .*cut.warc"):
        read(spark, tmp_path)
    assert collect_sorted_rows(
        read(spark, tmp_path, allow_damage=True).select("page_id")
    ) == [(1,)]
