"""Read CSV event files with source metadata, validate them, and append them to the event table.

Files are read as numbered text lines and then parsed as CSV. Unlike a plain CSV scan, this
preserves the arrival order used to break timestamp ties, and the position and raw text of rejected
lines. When neither is needed, `load_unnumbered` avoids the cache and join that numbering requires.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helpgauge import schemas
from helpgauge.functions.times import parse_event_time
from helpgauge.operators.joins import join_lookup
from helpgauge.session import with_settings
from helpgauge.sources.folders import Folder, cached
from helpgauge.sources.tables import AppendTable

LOADED_EVENT_SCHEMA = f"{schemas.EVENT}, file_name STRING, line_no BIGINT"
UNNUMBERED_EVENT_SCHEMA = f"{schemas.RAW_EVENT}, load_no INT"
QUARANTINED_LINE_SCHEMA = f"{schemas.FILE_LINE}, reason STRING"

HEADER = ",".join(schemas.column_names(schemas.RAW_EVENT))

# Size of the `seq` range reserved for each load.
_SEQ_PER_LOAD = 2**40

# A large file may arrive in chunks under `file=<key>/piece=<zero-based index>`. The manifest at
# this path maps `file` to the original `file_name`, which need not be a valid file system name.
MANIFEST_PATH = "_manifest/names"
_CONTINUATION_CHUNK_PATTERN = "/file=[^/]*/piece=0*[1-9][0-9]*/[^/]+$"

# Set the file open cost high enough that Spark never packs two input splits into one task.
_ONE_SPLIT_PER_TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.files.openCostInBytes": "64m",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}

# Size of the `monotonically_increasing_id` range reserved for each task.
_IDS_PER_TASK = 2**33

# Spark's CSV parser fails on lines with more than 20,480 fields, so long lines are truncated first.
_SAFE_LINE_LENGTH = 20_000
_FIRST_FOUR_FIELDS_PATTERN = r'(?s)^((?:(?:"(?:[^"]++|"")*+")?+[^,]*+,){4}).*'


def event_table(folder: Folder) -> AppendTable:
    """Return the event table that loaders append to and classifiers read."""
    return AppendTable(folder, LOADED_EVENT_SCHEMA)


def quarantine_table(folder: Folder) -> AppendTable:
    """Return the quarantine table for rejected lines."""
    return AppendTable(folder, QUARANTINED_LINE_SCHEMA)


def load_event_files(
    source: Folder,
    target: Folder,
    load_no: int | None = None,
    quarantine: Folder | None = None,
) -> int:
    """Append a CSV file, or a folder of CSV files, to the event table as one load.

    Args:
        source: Input file or folder. The first line of each file is its header.
        target: Location of the event table, which is created if it does not exist.
        load_no: Load number. Defaults to the table's latest load number plus one. Repeating an
            existing load is a no-op, so a scheduler can retry safely.
        quarantine: If set, invalid lines are written to a table here instead of being loaded.

    Returns:
        The load number.
    """
    events = event_table(target)
    load_no = _resolve_load_no(load_no, events)
    with numbered_lines(source, load_no, get_start_seq(events, load_no)) as lines_df:
        if quarantine is None:
            events.append(parse_lines(lines_df), load_no)
        else:
            load_with_quarantine(lines_df, events, quarantine_table(quarantine))
    return load_no


def load_unnumbered(source: Folder, target: Folder, load_no: int | None = None) -> int:
    """Like `load_event_files`, but in one pass, keeping only the four fields and `load_no`.

    The resulting table does not record row order within a load. It is suitable for counts and
    archives, but not for the classifiers, which use that order to break timestamp ties.
    """
    events = AppendTable(target, UNNUMBERED_EVENT_SCHEMA)
    load_no = _resolve_load_no(load_no, events)
    is_split_start = F.col("row_id") % _IDS_PER_TASK == 0
    is_header = (
        is_split_start
        & (F.col("split_start") == 0)
        & ~F.col("path").rlike(_CONTINUATION_CHUNK_PATTERN)
    )
    with with_settings(source.spark, _ONE_SPLIT_PER_TASK_CONF):
        lines_df = _scan_lines(source).filter(~is_header & _is_non_blank())
        events.append(
            _with_csv_fields(lines_df).withColumn("load_no", F.lit(load_no)), load_no
        )
    return load_no


def load_with_quarantine(
    lines_df: DataFrame, events: AppendTable, quarantine: AppendTable
) -> None:
    """Append valid lines to `events` and invalid lines to `quarantine` with a rejection reason."""
    validated_df = parse_lines(lines_df).withColumn("reason", _quarantine_reason())
    quarantine.append_loads(validated_df.filter(F.isnotnull("reason")))
    events.append_loads(validated_df.filter(F.isnull("reason")))


def get_start_seq(events: AppendTable, load_no: int) -> int:
    """Return a load's starting `seq`, so that its rows sort after those of earlier loads."""
    loaded = events.batches()
    if load_no not in loaded and any(batch_no > load_no for batch_no in loaded):
        raise ValueError(
            f"load {load_no} must come before load {loaded[-1]}, which is loaded"
        )
    return sum(batch_no < load_no for batch_no in loaded) * _SEQ_PER_LOAD


def is_data_line() -> Column:
    """Return a predicate that excludes file headers and lines that are empty or only spaces."""
    return (F.col("line_no") != 1) & _is_non_blank()


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the first four fields of each data line as strings, null if empty or missing.

    The corrupt record column `misfit` is set for lines that do not have exactly four fields.
    """
    return _with_csv_fields(lines_df.filter(is_data_line()))


@contextmanager
def numbered_lines(source: Folder, load_no: int, start: int = 0) -> Iterator[DataFrame]:
    """Yield all input lines with `file_name`, `line_no` and a `seq` that counts from `start`.

    A line's number is its position in its input split plus the line count of the preceding splits,
    so lines are not shuffled and large files stay split. The scan is cached for the duration of
    the block, because two scans may split the files differently as executors are added or removed.
    """
    with cached(_scan_lines(source)) as df:
        row_id = F.col("row_id")
        yield join_lookup(
            df, _compute_split_offsets(df, source), ["path", "split_start"]
        ).select(
            (row_id + F.col("load_offset") + start).alias("seq"),
            "file_name",
            F.lit(load_no).alias("load_no"),
            (row_id + F.col("file_offset") + 1).alias("line_no"),
            "line",
        )


def _resolve_load_no(load_no: int | None, events: AppendTable) -> int:
    return max(events.batches(), default=-1) + 1 if load_no is None else load_no


def _scan_lines(source: Folder) -> DataFrame:
    text = F.col("value")
    return source.spark.read.text(
        source.path, lineSep="\n", recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.when(text.endswith("\r"), F.left(text, F.length(text) - 1))
        .otherwise(text)
        .alias("line"),
    )


def _is_non_blank() -> Column:
    return F.trim("line") != ""


def _with_csv_fields(lines_df: DataFrame) -> DataFrame:
    options = {"escape": '"', "columnNameOfCorruptRecord": "misfit"}
    truncated = F.regexp_replace("line", _FIRST_FOUR_FIELDS_PATTERN, "$1")
    line = F.when(F.octet_length("line") > _SAFE_LINE_LENGTH, truncated).otherwise(
        F.col("line")
    )
    fields = F.from_csv(line, f"{schemas.RAW_EVENT}, misfit STRING", options)
    return lines_df.select("*", F.inline(F.array(fields)))


def _compute_split_offsets(lines_df: DataFrame, source: Folder) -> DataFrame:
    """Compute per-split offsets that convert `row_id` to a position in the load and in the file."""
    window = Window.orderBy("file_name", "path", "split_start").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def compute_offset(*keys: str) -> Column:
        return F.zeroifnull(F.sum("lines").over(window.partitionBy(*keys))) - F.col(
            "first_row_id"
        )

    splits_df = lines_df.groupBy("path", "split_start").agg(
        F.count("*").alias("lines"), F.min("row_id").alias("first_row_id")
    )
    offsets = {
        "load_offset": compute_offset(),
        "file_offset": compute_offset("file_name"),
    }
    return _with_file_name(splits_df, source / MANIFEST_PATH).withColumns(offsets)


def _with_file_name(splits_df: DataFrame, manifest: Folder) -> DataFrame:
    """Add `file_name`: the base name of `path`, or the original file's name for a chunk."""
    path = F.url_decode(F.replace(F.col("path"), F.lit("+"), F.lit("%2B")))
    base_name = F.substring_index(path, "/", -1)
    if not manifest.exists():
        return splits_df.withColumn("file_name", base_name)
    manifest_df = manifest.spark.read.schema("file STRING, file_name STRING").parquet(
        manifest.path
    )
    return (
        splits_df.withColumn("file", F.regexp_extract(path, ".*/file=([^/]*)/", 1))
        .join(manifest_df, "file", "left")
        .withColumn("file_name", F.coalesce("file_name", base_name))
        .drop("file")
    )


def _quarantine_reason() -> Column:
    return (
        F.when(F.col("line") == HEADER, "header")
        .when(F.isnotnull("misfit"), "field_count")
        .when(parse_event_time("ts").isNull(), "bad_time")
        .when(F.isnull("uid"), "no_user")
        .when(F.isnull("type"), "no_type")
    )
