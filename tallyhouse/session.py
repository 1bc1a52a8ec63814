"""Spark session setup for the command line jobs.

These settings affect performance and memory use, never results.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every Column makes building plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A batch with several outputs evicts its own generated classes at the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

TUNING_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce a small batch's cached totals into one file, not one per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Keep streaming state off the heap, and checkpoint only what each batch changed.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SINGLE_MACHINE_TUNING_CONF = {
    # On a local disk, the default manager spawns several processes for each file rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    app_name: str = "tallyhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session, applying tuning defaults only to keys the cluster and caller left unset."""
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list({**STARTUP_CONF, **(settings or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    tuning_conf = (
        {**TUNING_CONF, **SINGLE_MACHINE_TUNING_CONF}
        if is_single_machine(spark)
        else TUNING_CONF
    )
    for key, value in tuning_conf.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running on the driver's machine."""
    return spark.sparkContext.master.startswith("local")


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of task slots. With dynamic allocation, set ``spark.default.parallelism``."""
    return spark.sparkContext.defaultParallelism


def get_max_tasks_per_batch(spark: SparkSession) -> int:
    """Return the default maximum number of files or topic offset ranges per micro-batch.

    Without a limit, a backlog of any size would be one batch, cached and retried as a whole.
    """
    return 8 * get_task_slots(spark)


def get_settings_by_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the session settings whose keys start with ``prefix``, with the prefix stripped."""
    settings = spark.conf.getAll.items()
    return {
        key.removeprefix(prefix): value
        for key, value in settings
        if key.startswith(prefix)
    }
