"""Readers for archived input tables, each a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.session import get_task_slots, get_max_tasks_per_batch

LINES_SCHEMA = "file_name string, file_ts timestamp, line_text string"
TOPIC_SCHEMA = (
    "msg_key binary, msg_value binary, topic string, msg_partition int, msg_offset bigint, "
    "msg_ts timestamp, msg_ts_type int"
)
NOTES_SCHEMA = (
    "id_phieugui bigint, ma_phieugui string, ma_phieu_ketnoi string, ma_khgui string, "
    "ten_khgui string, ten_khnhan string, ma_buucuc_goc string, ma_buucuc_phat string, "
    "ma_vung_phat string, ma_dv string, noi_dung string, ngay_nhap_may timestamp_ntz, "
    "tong_tien int, phu_phi int, thu_ho int, tong_vat decimal(28,6), "
    "tong_cuoc_vnd decimal(28,6), thue_suat_vat int, da_thanh_toan int, trong_luong int"
)
REPORT_SCHEMA = (
    "ma_khgui string, ngay_nhap_may date, san_luong int, doanh_thu decimal(28,6)"
)

SCHEMAS = {
    "user_lines": LINES_SCHEMA,
    "product_lines": LINES_SCHEMA,
    "wish_lines": LINES_SCHEMA,
    "name_lines": LINES_SCHEMA,
    "statement_lines": LINES_SCHEMA,
    "consignment_topic": TOPIC_SCHEMA,
    "product_topic": TOPIC_SCHEMA,
    "consignment_notes": NOTES_SCHEMA,
    "customer_report": REPORT_SCHEMA,
}

MESSAGE_COLUMNS = tuple(column.split()[0] for column in TOPIC_SCHEMA.split(", "))
MESSAGE_ID_COLUMNS = ("msg_partition", "msg_offset")


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader for files of any age. Spark's default skips any a week behind the newest."""
    return spark.readStream.options(recursiveFileLookup=True, maxFileAge="365000d")


def read_archive_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files from a folder, recursively."""
    max_files = files_per_batch or get_max_tasks_per_batch(spark)
    return (
        create_file_stream_reader(spark)
        .options(maxFilesPerTrigger=max_files)
        .schema(schema)
        .parquet(folder)
    )


def read_messages(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an archived topic, repartitioning if needed to parse its values in parallel."""
    return repartition_messages(read_table(spark, data_dir, name))


def repartition_messages(messages: DataFrame) -> DataFrame:
    """Repartition messages if the scan would use at most half of the task slots.

    Envelopes compress so well that a few megabytes on disk can take seconds to parse. Large
    archives already have enough partitions and are never shuffled.
    """
    task_slots = get_task_slots(messages.sparkSession)
    if 2 * messages.rdd.getNumPartitions() > task_slots:
        return messages
    return messages.repartition(task_slots, *MESSAGE_ID_COLUMNS)
