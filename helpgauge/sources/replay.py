"""Replay recorded data one load at a time, so an incremental job sees it as it originally arrived.

The recorded data is staged in one pass. Each load is then published with a rename.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helpgauge.functions.columns import int_divide
from helpgauge.sources.event_files import MANIFEST_PATH
from helpgauge.sources.folders import SCRATCH_PARQUET_OPTIONS, Folder, create_workspace
from helpgauge.sources.tables import AppendTable, write_by_load

LINES_PER_CHUNK = 250_000


@contextmanager
def arriving_loads(
    df: DataFrame, schema: str
) -> Iterator[tuple[AppendTable, Iterator[int]]]:
    """Yield an empty table and an iterator that appends the next load to it on each iteration."""
    with create_workspace(df.sparkSession, "replay").draft() as scratch:
        table = AppendTable(scratch / "table", schema)
        staging = scratch / "waiting"
        load_numbers = write_by_load(df, staging, **SCRATCH_PARQUET_OPTIONS)

        def publish_loads() -> Iterator[int]:
            for load_no in load_numbers:
                table.adopt(staging / f"batch={load_no}", load_no)
                yield load_no

        yield table, publish_loads()


def replay_loads(
    df: DataFrame, schema: str, on_load: Callable[[AppendTable], None]
) -> None:
    """Append the loads to a table in ascending order, calling `on_load(table)` after each."""
    with arriving_loads(df, schema) as (table, loads):
        for _ in loads:
            on_load(table)


def replay_deliveries(
    lines_df: DataFrame, on_load: Callable[[Folder, int], None]
) -> None:
    """Publish each load's CSV files to `landing/load_no=N`, then call `on_load(landing, N)`."""
    with create_workspace(lines_df.sparkSession, "replay").draft() as scratch:
        landing = scratch / "landing"
        staging = scratch / "waiting"
        write_deliveries(lines_df, staging)
        for load_no in staging.numbered("load_no"):
            (staging / f"load_no={load_no}").publish_as(landing / f"load_no={load_no}")
            on_load(landing, load_no)


def write_deliveries(
    lines_df: DataFrame, target: Folder, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Write recorded lines as CSV files, splitting large files into chunks written in parallel."""
    line_index = F.col("line_no") - 1
    file_key = F.sha2("file_name", 256).alias("file")
    chunks_df = lines_df.select(
        "load_no",
        file_key,
        F.lpad(int_divide(line_index, lines_per_piece).cast("string"), 19, "0").alias(
            "piece"
        ),
        (line_index % lines_per_piece).cast("int").alias("place"),
        "line",
    )
    partition_cols = ["load_no", "file", "piece"]
    # Fill gaps in the recorded data with blank lines to preserve the original line numbers.
    prev_pos = F.lag("place", default=-1).over(
        Window.partitionBy(*partition_cols).orderBy("place")
    )
    padding = F.repeat(F.lit("\n"), F.col("place") - prev_pos - 1)
    (
        chunks_df.withColumn("line", F.concat(padding, "line"))
        .sortWithinPartitions(*partition_cols, "place")
        .drop("place")
        .write.partitionBy(*partition_cols)
        .text(target.path)
    )
    manifest_df = (
        lines_df.select("load_no", "file_name").distinct().select("*", file_key)
    )
    with target.draft() as staging:
        for load_no in write_by_load(manifest_df, staging):
            (staging / f"batch={load_no}").publish_as(
                target / f"load_no={load_no}" / MANIFEST_PATH
            )
