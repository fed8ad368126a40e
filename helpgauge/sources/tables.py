"""Parquet tables that cannot be corrupted by failed or retried jobs.

Every write goes to a hidden staging folder and is published by renaming it to a numbered folder.
Readers never see a partially written folder, and published data is never overwritten. The table
types differ in which folders they treat as current. Each assumes a single writer at a time.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helpgauge.schemas import column_names
from helpgauge.sources.folders import Folder, collect_aggregates


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that Spark prunes from any plan that uses it."""
    return (
        spark.range(0)
        .select(F.inline(F.lit(None).cast(f"ARRAY<STRUCT<{schema}>>")))
        .limit(0)
    )


def write_by_load(df: DataFrame, target: Folder, **options: str) -> list[int]:
    """Write each load to `target/batch=load_no` in a single pass, and return the load numbers."""
    writer = df.withColumn("batch", F.col("load_no")).write.options(**options)
    writer.partitionBy("batch").parquet(target.path)
    return target.numbered("batch")


class _Table:
    def __init__(self, folder: Folder, schema: str) -> None:
        self.folder = folder
        self.schema = schema
        self.columns = column_names(schema)

    def _read(self, folders: Sequence[Folder]) -> DataFrame:
        spark = self.folder.spark
        if not folders:
            return create_empty_df(spark, self.schema)
        reader = spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*(folder.path for folder in folders))


class AppendTable(_Table):
    """An append-only table with one folder per batch, supporting batch and streaming reads."""

    def batches(self) -> list[int]:
        """List the numbers of all batches ever appended, including retired ones."""
        return sorted(
            {*self.folder.numbered("batch"), *self._retirements.numbered("batch")}
        )

    def append(self, df: DataFrame, batch_no: int) -> None:
        """Append `df` as batch `batch_no`, unless that batch was already appended."""
        with self.folder.draft() as staging:
            df.select(*self.columns).write.parquet(staging.path)
            self.adopt(staging, batch_no)

    def append_loads(self, df: DataFrame) -> None:
        """Append one batch per `load_no` in `df`, skipping loads that were already appended."""
        with self.folder.draft() as staging:
            for load_no in write_by_load(df.select(*self.columns), staging):
                self.adopt(staging / f"batch={load_no}", load_no)

    def adopt(self, source: Folder, batch_no: int) -> None:
        """Move a complete Parquet folder into the table as a batch, unless already appended."""
        if not (self._retirements / f"batch={batch_no}").exists():
            source.publish_as(self._batch(batch_no))

    def retire(self, batch_no: int) -> None:
        """Permanently drop a batch from the table. If its files remain, `superseded` lists them."""
        (self._retirements / f"batch={batch_no}").create()
        self._batch(batch_no).discard()

    def superseded(self) -> list[str]:
        """List obsolete paths for a retention policy to clean up."""
        retired = set(self._retirements.numbered("batch"))
        return [
            self._batch(n).path for n in self.folder.numbered("batch") if n in retired
        ]

    def read(self) -> DataFrame:
        if retired := set(self._retirements.numbered("batch")):
            batch_numbers = self.folder.numbered("batch")
            return self._read(
                [self._batch(n) for n in batch_numbers if n not in retired]
            )
        return self._read([self.folder] if self.folder.exists() else [])

    def read_batch(self, batch_no: int) -> DataFrame:
        batch = self._batch(batch_no)
        return self._read([batch] if batch.exists() else [])

    def read_stream(self) -> DataFrame:
        """Read the table as a stream that delivers each appended row once per checkpoint."""
        self.folder.create()
        reader = self.folder.spark.readStream.schema(self.schema)
        return reader.option("recursiveFileLookup", True).parquet(self.folder.path)

    def _batch(self, batch_no: int) -> Folder:
        return self.folder / f"batch={batch_no}"

    @property
    def _retirements(self) -> Folder:
        return self.folder / "_retired"


class DailyTable(_Table):
    """An append-only table partitioned by the date column named by `day`."""

    def __init__(self, folder: Folder, schema: str, day: str) -> None:
        super().__init__(folder, schema)
        self._day = day

    def append(self, df: DataFrame, batch: Column) -> list[str]:
        """Append rows by day and `batch`, skipping batches that already exist for that day.

        Rows are rebalanced by day to produce few, evenly sized files. Returns the days in `df`.
        """
        daily_df = df.select(
            *self.columns, F.col(self._day).alias("day"), batch.alias("batch")
        )
        with self.folder.draft() as staging:
            daily_df.hint("rebalance", "day").write.partitionBy("day", "batch").parquet(
                staging.path
            )
            days = staging.labelled("day")
            for day in days:
                for batch_no in (staging / f"day={day}").numbered("batch"):
                    name = f"batch={batch_no}"
                    (staging / f"day={day}" / name).publish_as(
                        self._day_folder(day) / name
                    )
        return days

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given days in `yyyy-MM-dd` format."""
        folders = [self.folder] if days is None else map(self._day_folder, days)
        return self._read([folder for folder in folders if folder.exists()])

    def _day_folder(self, day: str) -> Folder:
        return self.folder / f"{self._day}={day}"


class SnapshotTable(_Table):
    """A table that is fully replaced on each write. Only the latest `version=N` folder is read."""

    def replace(self, df: DataFrame, partition_by: str | None = None) -> None:
        df = df.select(*self.columns)
        writer = df.write
        if partition_by:
            writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
        with self.folder.draft() as staging:
            writer.parquet(staging.path)
            latest_version = max(self.folder.numbered("version"), default=-1)
            staging.publish_as(self.folder / f"version={latest_version + 1}")

    def read(self) -> DataFrame:
        versions = self.versions()
        if not versions:
            return self._read([])
        reader = self.folder.spark.read.schema(self.schema)
        return reader.parquet(versions[-1].path).select(*self.columns)

    def versions(self) -> list[Folder]:
        return [
            self.folder / f"version={number}"
            for number in self.folder.numbered("version")
        ]

    def superseded(self) -> list[str]:
        """List obsolete paths for a retention policy to clean up."""
        return [version.path for version in self.versions()[:-1]]


class PartitionedTable(_Table):
    """A table of `part=N` partitions, each of which is a `SnapshotTable`."""

    def parts(self) -> list[int]:
        return self.folder.numbered("part")

    def replace_part(self, df: DataFrame, part_no: int) -> None:
        self._part(part_no).replace(df)

    def merge(
        self,
        source_df: DataFrame,
        version: int,
        *,
        key: Sequence[str],
        part_of: Column,
        deleted: Column | None = None,
    ) -> None:
        """Upsert and delete rows by key, rewriting only the affected partitions.

        Args:
            source_df: Changes to apply, with at most one row per key. It is read several times,
                so it should be cached or materialized.
            version: Monotonically increasing version of this change set. Retrying a merge
                completes it if it was interrupted between partitions, and is otherwise a no-op.
            key: Merge key columns, compared with null-safe equality.
            part_of: Expression for a row's partition number. Must be constant for a given key.
            deleted: Condition that marks a change as a delete.
        """
        # Read the changes even if the merge is skipped: stateful streams save state only when read.
        affected_parts = collect_aggregates(
            source_df, F.collect_set(part_of).alias("parts")
        )["parts"]
        if self.has_merged(version):
            return
        target_df = self.read(affected_parts)
        join_cond = [target_df[name].eqNullSafe(source_df[name]) for name in key]
        upserts_df = source_df if deleted is None else source_df.filter(~deleted)
        merged_df = target_df.join(source_df, join_cond, "anti").unionByName(
            upserts_df.select(*self.columns)
        )
        with self.folder.draft() as staging:
            partitioned_df = merged_df.withColumn("part", part_of).hint(
                "rebalance", "part"
            )
            partitioned_df.write.partitionBy("part").parquet(staging.path)
            for part_no in affected_parts:
                staged_part = staging / f"part={part_no}"
                # A partition with no rows left needs an empty version to supersede the older ones.
                staged_part.create()
                staged_part.publish_as(
                    self._part(part_no).folder / f"version={version}"
                )
        self._merge_marker(version).create()

    def has_merged(self, version: int) -> bool:
        return self._merge_marker(version).exists()

    def last_merged(self) -> int | None:
        return max((self.folder / "_merged").numbered("version"), default=None)

    def read(self, parts: Sequence[int] | None = None) -> DataFrame:
        """Read the latest version of every partition, or of the given partitions only."""
        selected_parts = map(self._part, self.parts() if parts is None else parts)
        return self._read(
            [latest for part in selected_parts for latest in part.versions()[-1:]]
        )

    def superseded(self) -> list[str]:
        """List obsolete paths for a retention policy to clean up."""
        return [
            path
            for part_no in self.parts()
            for path in self._part(part_no).superseded()
        ]

    def _part(self, part_no: int) -> SnapshotTable:
        return SnapshotTable(self.folder / f"part={part_no}", self.schema)

    def _merge_marker(self, version: int) -> Folder:
        return self.folder / "_merged" / f"version={version}"
