"""Sources, replays and the shared scratch folder. Host names are made up."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyhouse.plans.feed import topic_tail_stream
from tallyhouse.session import get_max_tasks_per_batch
from tallyhouse.sources import replay
from tallyhouse.sources.kafka import KafkaTopic, to_messages
from tallyhouse.sources.tables import MESSAGE_COLUMNS, read_table, table_path
from tallyhouse.sources.text import read_lines_stream, read_lines
from tallyhouse.storage import materialize, get_shared_root, temporary_folder
from tallyhouse.streaming.runs import Run, await_all
from tests import awkward_tables
from tests.helpers import (
    START_TIME,
    make_df,
    make_message,
    collect_sorted_rows,
    settings,
)


def test_a_kafka_url_becomes_connector_options(spark):
    with settings(spark, {"spark.tallyhouse.topic.startingOffsets": "latest"}):
        options = KafkaTopic.from_url(
            spark, "kafka://a.test:1,b.test:2/notes", 500
        ).options()
    assert options == {
        "kafka.bootstrap.servers": "a.test:1,b.test:2",
        "subscribe": "notes",
        "startingOffsets": "latest",
        "maxRecordsPerPartition": "250000",
        "maxOffsetsPerTrigger": "500",
    }
    with pytest.raises(ValueError, match="HOST:PORT/NAME"):
        KafkaTopic.from_url(spark, "kafka://a.test:1")


def test_connector_records_get_the_archives_columns(spark):
    schema = (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int"
    )
    records = make_df(spark, [make_message(b"v", 7, key=b"k")], schema)
    assert tuple(to_messages(records).columns) == MESSAGE_COLUMNS
    assert collect_sorted_rows(to_messages(records)) == collect_sorted_rows(records)


@pytest.mark.parametrize("files", [1, 6])
def test_a_replay_delivers_every_row_in_several_batches(
    spark, awkward_dir, tmp_path, files
):
    archive = read_table(spark, awkward_dir, "product_topic")
    archive.repartition(files).write.parquet(table_path(tmp_path, "product_topic"))
    run = Run(f"{tmp_path}/checkpoint", until_caught_up=True)
    with replay.replay_table(spark, str(tmp_path), "product_topic") as stream:
        query = run.append_to(stream, f"{tmp_path}/out")
        await_all(query)
    assert len(query.recentProgress) == replay.NUM_BATCHES
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out")
    ) == collect_sorted_rows(archive)


def test_a_backlog_of_files_is_taken_in_bounded_batches(spark, tmp_path):
    folder = tmp_path / "backlog"
    limit = get_max_tasks_per_batch(spark)
    folder.mkdir()
    for number in range(limit + 1):
        (folder / f"{number}.txt").write_text("line")
    run = Run(f"{tmp_path}/checkpoint", until_caught_up=True)
    query = run.append_to(read_lines_stream(spark, str(folder)), f"{tmp_path}/out")
    await_all(query)
    assert [batch.numInputRows for batch in query.recentProgress] == [limit, 1]


def test_restored_text_files_hold_the_same_lines(spark, tmp_path):
    texts = ["\N{BYTE ORDER MARK}1,Ann,3", "", " a\t", "a\rb", "ends\r", "\x00\x85", ""]
    texts.append("x" * 70_000)
    awkward_tables.write(
        tmp_path, {"user_lines": [("f", START_TIME, text) for text in texts]}
    )
    restored = replay.read_as_text_files(spark, str(tmp_path), "user_lines")
    assert sorted(row.line_text for row in restored.collect()) == sorted(texts)


def test_text_files_may_end_lines_either_way(spark, tmp_path):
    (tmp_path / "a b.csv").write_bytes(b"1\r\n2\n\n3")
    found = collect_sorted_rows(
        read_lines(spark, str(tmp_path)).select("file_name", "line_text")
    )
    assert found == [("a b.csv", text) for text in ("", "1", "2", "3")]


def test_portions_keep_their_order_and_every_message(spark, awkward_dir, tmp_path):
    archive = read_table(spark, awkward_dir, "consignment_topic")

    def received(portions):
        batches = []
        run = Run(str(tmp_path / portions.__name__))
        start = partial(
            run.fan_out, write=lambda batch, _: batches.append(batch.collect())
        )
        replay.replay_in_order(portions(archive), start)
        assert len(batches) == replay.NUM_BATCHES and spark.streams.active == []
        return batches

    by_time = received(replay.portions_by_time)
    by_offset = received(replay.portions_by_offset)
    assert sum(map(len, by_time)) == sum(map(len, by_offset)) == archive.count()
    for earlier, later in zip(by_time, by_time[1:]):
        assert max(row.msg_ts for row in earlier) < min(row.msg_ts for row in later)
    for partition in range(3):
        offsets = [
            sorted(row.msg_offset for row in batch if row.msg_partition == partition)
            for batch in by_offset
        ]
        assert all(offsets) and sum(offsets, []) == sorted(sum(offsets, []))


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_the_tail_of_a_whole_topic(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    columns = ("msg_partition", "msg_offset", "msg_ts", "msg_key", "msg_value")
    expected = [
        tuple(
            cell.decode(errors="replace") if isinstance(cell, bytes) else cell
            for cell in row
        )
        for row in collect_sorted_rows(
            read_table(spark, data_dir, "product_topic").select(*columns)
        )
    ]
    assert collect_sorted_rows(topic_tail_stream(spark, data_dir)) == expected


def test_intermediate_tables_go_to_the_shared_folder(spark):
    (file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
    root = Path(get_shared_root(spark).removeprefix("file:"))
    assert root in Path(file.removeprefix("file:")).parents


def test_a_temporary_folder_goes_even_after_a_failure(spark):
    with pytest.raises(ZeroDivisionError), temporary_folder(spark, "trial") as folder:
        folder.child("part").create()
        assert folder.entries() == ["part"]
        raise ZeroDivisionError
    assert not folder.exists()


def test_a_cluster_must_name_its_shared_folder():
    def cluster(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_root(cluster({"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(cluster({}))
