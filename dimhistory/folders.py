"""Helpers for directories on any Spark-supported file system, including the shared checkpoint directory.

Files are never overwritten, and only directories written by this process can be deleted.
"""

import copy
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from typing import Self

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# A small dictionary page still covers low-cardinality columns (classes, periods), but falls back to plain
# encoding early for keys and titles, which zstd compresses better and more cheaply.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.dictionary.page.size": 16 * 1024}

CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_CONCURRENT_WRITERS = 64
# Each open writer buffers a row group, so keep row groups small and check their size from the first row.
CONCURRENT_WRITER_OPTIONS = {
    "parquet.block.size": 4 * 2**20,
    "parquet.page.size.row.check.min": 1,
}

_write_condition = threading.Condition()
_active_write_modes: list[bool] = []


@contextmanager
def _partitioned_write_lock(*, alone: bool) -> Iterator[None]:
    """Acquire the partitioned write lock: exclusive if ``alone``, otherwise shared.

    Spark reads ``CONCURRENT_WRITERS_SETTING`` at both planning and execution time, and the values must match.
    """
    with _write_condition:
        _write_condition.wait_for(
            lambda: not (_active_write_modes if alone else any(_active_write_modes))
        )
        _active_write_modes.append(alone)
    try:
        yield
    finally:
        with _write_condition:
            _active_write_modes.remove(alone)
            _write_condition.notify_all()


class Folder:
    """A directory accessed through the Hadoop FileSystem for its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._is_own = False

    def __truediv__(self, name: str) -> Self:
        child = copy.copy(self)
        child.path, child._path = f"{self.path}/{name}", self._path.suffix(f"/{name}")
        return child

    def uri(self) -> str:
        """Return the fully qualified URI."""
        return self._files.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """List file and subdirectory names, or return an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def write_rows(
        self, df: DataFrame, partition_by: str | None = None, **options
    ) -> None:
        """Write the DataFrame to this directory as Parquet. Fails if the directory already exists."""
        with _partitioned_write_lock(alone=False) if partition_by else nullcontext():
            self._write(df, partition_by, options)

    def _write(self, df: DataFrame, partition_by: str | None, options: dict) -> None:
        df.write.options(**PARQUET_OPTIONS | options).parquet(
            self.path, partitionBy=partition_by
        )
        self._is_own = True

    def write_unsorted(self, df: DataFrame, partition_by: str, **options) -> None:
        """Write like ``write_rows``, but avoid the sort by keeping one writer open per partition in each task.

        A task sorts its remaining rows only after reaching ``MAX_CONCURRENT_WRITERS`` partitions. Spark exposes this
        only as a session config, so it is overridden for the duration of the write and other partitioned writes block.
        """
        conf = df.sparkSession.conf
        with _partitioned_write_lock(alone=True):
            previous_max_writers = conf.get(CONCURRENT_WRITERS_SETTING)
            conf.set(CONCURRENT_WRITERS_SETTING, MAX_CONCURRENT_WRITERS)
            try:
                self._write(df, partition_by, CONCURRENT_WRITER_OPTIONS | options)
            finally:
                conf.set(CONCURRENT_WRITERS_SETTING, previous_max_writers)

    def remove(self) -> None:
        """Recursively delete a directory written through this instance, or a subdirectory derived from it."""
        if not self._is_own:
            raise PermissionError(f"{self.path} was not written by this run")
        if not self._files.delete(self._path, True):
            raise OSError(f"could not remove {self.path}")

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. Fails if it already exists."""
        temp_path = self._path.suffix(f"/_draft-{unique_name()}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._rename(temp_path, self._path.suffix(f"/{name}"))

    def _rename(self, source, target) -> None:
        if self._files.exists(target):
            raise FileExistsError(target.toString())
        if not self._files.rename(source, target):
            raise OSError(f"could not move {source.toString()} to {target.toString()}")


def unique_name() -> str:
    return uuid.uuid4().hex


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    If it is unset, only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dimhistory-"))
    return sc.getCheckpointDir()


def new_checkpoint_folder(spark: SparkSession) -> Folder:
    """Return a unique subdirectory of the checkpoint directory."""
    return Folder(spark, f"{get_checkpoint_dir(spark)}/dimhistory-{unique_name()}")


def open_warehouse(spark: SparkSession, path: str | None) -> Folder:
    """Return the warehouse directory for a job's tables: ``path``, or a new directory for a one-off run."""
    return Folder(spark, path) if path else new_checkpoint_folder(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the checkpoint directory and read it back, to avoid recomputation or truncate lineage."""
    folder = new_checkpoint_folder(df.sparkSession)
    folder.write_rows(df)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Unlike ``materialize``, this preserves partitioning and row order within partitions."""
    sc = df.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()
