"""Folder utilities for any file system Spark can access, and scratch space on shared storage."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from helpgauge.session import with_settings

# Scratch files are read only a few times, so they skip dictionary encoding, which is slow to
# write. Small row groups let many tasks read in parallel even when there are few files.
SCRATCH_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2 * 2**20),
}

# Without this, an intermediate result's shuffle files remain until the next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Folder:
    """A location on a Hadoop-compatible file system.

    `is_own` marks folders created by this run. No other folders are ever deleted.
    """

    def __init__(self, spark: SparkSession, path: str | os.PathLike) -> None:
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")
        self.is_own = False

    def __truediv__(self, name: str) -> Folder:
        child = Folder(self.spark, f"{self.path}/{name}")
        child.is_own = self.is_own
        return child

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def create(self) -> None:
        self._file_system.mkdirs(self._location)

    def labelled(self, partition_col: str) -> list[str]:
        """List the partition values of subfolders named `<partition_col>=<value>`."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._location)
        parsed_names = (entry.getPath().getName().partition("=") for entry in entries)
        return [value for name, _, value in parsed_names if name == partition_col]

    def numbered(self, partition_col: str) -> list[int]:
        """List the partition values of `partition_col` as integers, in ascending order."""
        return sorted(map(int, self.labelled(partition_col)))

    def publish_as(self, target: Folder) -> bool:
        """Move this folder to `target` with a single rename. Return False if `target` exists."""
        if target.exists():
            return False
        self._file_system.mkdirs(target._location.getParent())
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")
        return True

    def write_note(self, name: str, text: str) -> None:
        """Create a small text file in this folder."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self._file_system.create((self / name)._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_note(self, name: str) -> str:
        stream = self._file_system.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @contextmanager
    def draft(self) -> Iterator[Folder]:
        """Yield a new staging subfolder that is hidden from readers of this folder.

        The staging folder and any unpublished contents are deleted when the block exits.
        """
        staging = self._new_child("_draft")
        try:
            yield staging / "data"
        finally:
            staging.discard()

    def discard(self) -> None:
        """Delete this folder only if it was created by this run."""
        if self.is_own:
            self._file_system.delete(self._location, True)

    def _new_child(self, prefix: str) -> Folder:
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        child.is_own = True
        return child

    @cached_property
    def _location(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


def create_workspace(spark: SparkSession, prefix: str) -> Folder:
    """A new folder under `spark.checkpoint.dir` that lasts until the application ends."""
    workspace = Folder(spark, _get_workspace_root(spark))._new_child(prefix)
    workspace.create()
    workspace._file_system.deleteOnExit(workspace._location)
    return workspace


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage, so it has size statistics and survives executor loss."""
    return _store(df, create_workspace(df.sparkSession, "rows") / "data")


class ScratchSpace:
    """Storage for a computation's intermediate results, deleted when the `with` block exits.

    As with `materialize`, a stored result has truncated lineage and survives executor loss. Any
    result that is read after the block must be materialized inside it.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._home = create_workspace(spark, "steps")
        self._steps: dict[DataFrame, Folder] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self._home.discard()

    def store(self, df: DataFrame) -> DataFrame:
        folder = self._home / uuid.uuid4().hex
        with with_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            stored_df = _store(df, folder)
        self._steps[stored_df] = folder
        return stored_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete intermediate results that will not be read again."""
        for df in dfs:
            self._steps.pop(df).discard()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def collect_aggregates(df: DataFrame, *aggregates: Column) -> dict[str, Any]:
    """Return small aggregates over `df`, keyed by name, computed in one pass without a shuffle.

    If `df` is `cached`, the same pass populates the cache.
    """
    observation = Observation()
    df.observe(observation, *aggregates).select().write.format("noop").mode(
        "append"
    ).save()
    return observation.get


def _store(df: DataFrame, folder: Folder) -> DataFrame:
    df.write.options(**SCRATCH_PARQUET_OPTIONS).parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def _get_workspace_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()
