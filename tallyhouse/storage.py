"""Folder utilities and intermediate table storage on the cluster's shared file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaClass
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import is_single_machine


class Folder:
    """A folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._location = self._java_class("org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> None:
        if not self._files.mkdirs(self._location):
            raise OSError(f"could not create {self.path}")

    def entries(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark's readers treat as hidden."""
        if not self.exists():
            return []
        # Fetch all paths from the JVM as one string to avoid a Py4J call per entry.
        statuses = self._files.listStatus(self._location)
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            self._java_class("scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        names = (path.rpartition("/")[2] for path in joined_paths.splitlines())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        return self._files.getContentSummary(self._location).getLength()

    def rename_to(self, target: Folder) -> None:
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small file in the folder, or None if it does not exist."""
        file = self.child(name)
        if not file.exists():
            return None
        with closing(self._files.open(file._location)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file in the folder."""
        temp_file = self.child(f"_pending-{uuid.uuid4().hex}")
        with closing(self._files.create(temp_file._location)) as stream:
            stream.write(text.encode())
        temp_file.rename_to(self.child(name))

    def _java_class(self, name: str) -> JavaClass:
        return getattr(self.spark._jvm, name)


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; that one gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    root = Folder(spark, f"file:{tempfile.mkdtemp(prefix='tallyhouse-')}")
    root._files.deleteOnExit(root._location)
    sc.setCheckpointDir(root.path)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named shared folder that is deleted when the application exits."""
    return _create_temp_folder(spark, purpose).path


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[Folder]:
    """Create a uniquely named shared folder that is deleted when the ``with`` block exits."""
    folder = _create_temp_folder(spark, purpose)
    try:
        yield folder
    finally:
        _delete_temp_folder(folder)


def materialize(
    rows: DataFrame, purpose: str = "step", within: Folder | None = None
) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and return a DataFrame that reads it.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics. A table created ``within`` a temporary folder is deleted with it.
    """
    if within:
        return _materialize_to_parquet(
            rows, within.child(f"{purpose}-{uuid.uuid4().hex}")
        )
    return _materialize_to_parquet(
        rows, _create_temp_folder(rows.sparkSession, purpose)
    )


class IterationCheckpointer:
    """Materializes each iteration's result and deletes it once the next one is written."""

    def __init__(self, purpose: str) -> None:
        self._purpose = purpose
        self._latest: Folder | None = None

    def write(self, rows: DataFrame) -> DataFrame:
        folder = _create_temp_folder(rows.sparkSession, self._purpose)
        materialized_df = _materialize_to_parquet(rows, folder)
        if self._latest:
            _delete_temp_folder(self._latest)
        self._latest = folder
        return materialized_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _create_temp_folder(spark: SparkSession, purpose: str) -> Folder:
    folder = Folder(
        spark, f"{get_shared_root(spark)}/tallyhouse-{purpose}-{uuid.uuid4().hex}"
    )
    folder.create()
    folder._files.deleteOnExit(folder._location)
    return folder


def _delete_temp_folder(folder: Folder) -> None:
    """Delete a folder created by ``_create_temp_folder``."""
    folder._files.delete(folder._location, True)
    folder._files.cancelDeleteOnExit(folder._location)


def _materialize_to_parquet(rows: DataFrame, folder: Folder) -> DataFrame:
    path = f"{folder.path}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
