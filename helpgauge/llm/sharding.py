"""Size-balanced sharding using longest-processing-time (LPT) scheduling.

Groups are assigned, largest first, to the least-loaded shard. The algorithm is sequential but only
depends on sizes, so it runs over the histogram of group sizes and assigns a whole size class at
once. A corpus of B bytes has fewer than sqrt(2B) distinct sizes. Groups are then joined to the
schedule in parallel, with the same result as assigning them one at a time.
"""

import heapq
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from helpgauge.functions.columns import hash_bucket
from helpgauge.llm.rows import fingerprint, text_or_empty
from helpgauge.llm.scans import SUM, with_exclusive_scan
from helpgauge.llm.workers import ship_package
from helpgauge.operators.joins import join_counted, join_null_safe
from helpgauge.sources.folders import ScratchSpace, materialize

# Bytes added to each row's text size to account for its id.
ROW_OVERHEAD_BYTES = 8

# Hash buckets per size class or shard, so that row numbering can run in parallel.
_NUM_BLOCKS = 4096

_ROW_KEYS = ("doc_id", "group", "text_crc32")
_ROUND_TYPE = pa.struct([("first", pa.int64()), ("shards", pa.list_(pa.int32()))])
_SCHEDULE_SCHEMA = pa.schema(
    [("bytes", pa.int64()), ("n_rows", pa.int64()), ("laps", pa.list_(_ROUND_TYPE))]
)


def assign_shards(
    docs: DataFrame, shards: int, group_column: str = "text"
) -> DataFrame:
    """Assign each row a shard and a slot, co-locating rows with the same `group_column` value.

    Shard sizes differ by at most the size of the largest group. Ties go to the lower shard, and
    groups of equal size are ordered by hash. Null texts and group keys are treated as empty
    strings. Rows with null ids and duplicate rows each get their own slot, like any other row.
    Other columns are ignored, and empty input produces an empty manifest.

    Returns:
        The manifest: `doc_id`, `group` (a digest), `size` (the text's UTF-8 bytes plus 8),
        `text_crc32`, `shard`, and `slot` (the zero-based index in the shard, in shuffled order).
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    with ScratchSpace(docs.sparkSession) as scratch:
        row_metadata = scratch.store(docs.select(*_row_metadata_columns(group_column)))
        groups = scratch.store(
            row_metadata.groupBy("group").agg(
                F.sum("size").alias("bytes"), F.count("*").alias("n_rows")
            )
        )
        group_shards = _look_up_shards(
            groups, scratch.store(_build_schedule(groups, shards))
        )
        assigned = scratch.store(
            join_counted(row_metadata, group_shards, ["group"], counts=groups)
        )
        indexed = _with_row_index(assigned, "slot", within="shard", by=_ROW_KEYS)
        return materialize(indexed.select(*row_metadata.columns, "shard", "slot"))


def write_shards(
    docs: DataFrame, path: str, shards: int, group_column: str = "text"
) -> DataFrame:
    """Write `docs` to a new Parquet directory and return the manifest from `assign_shards`.

    Each shard is a `shard=N` partition whose files, read in name order, hold its rows in slot
    order. Any existing `shard` column is replaced.
    """
    manifest = assign_shards(docs, shards, group_column)
    assignments = manifest.groupBy(*_ROW_KEYS, "shard").agg(F.min("slot").alias("slot"))
    packed = docs.select(
        F.struct("*").alias("row"), *_row_metadata_columns(group_column)
    )
    (
        join_null_safe(packed, assignments, _ROW_KEYS)
        .orderBy("shard", "slot")
        .select(
            *(F.col("row")[name].alias(name) for name in docs.drop("shard").columns),
            "shard"
        )
        .write.partitionBy("shard")
        .parquet(path)
    )
    return manifest


def assign_to_least_loaded(
    load_heap: list[tuple[int, int]], size: int, count: int
) -> Iterator[tuple[int, list[int]]]:
    """Assign `count` equal-sized groups to the least-loaded shards in a heap of (load, shard).

    Shards within `size` of the minimum load are filled round-robin until they reach the next
    shard's load. Each such run takes one step and yields its first group index and its shards.
    """
    n_assigned = 0
    while n_assigned < count:
        active_shards = [heapq.heappop(load_heap)]
        while (
            load_heap
            and len(active_shards) < count - n_assigned
            and load_heap[0][0] < active_shards[0][0] + size
        ):
            active_shards.append(heapq.heappop(load_heap))
        n_rounds = (count - n_assigned) // len(active_shards)
        if load_heap:
            n_rounds = min(
                n_rounds, max((load_heap[0][0] - active_shards[-1][0]) // size, 1)
            )
        for load, shard in active_shards:
            heapq.heappush(load_heap, (load + n_rounds * size, shard))
        yield n_assigned, [shard for _, shard in active_shards]
        n_assigned += n_rounds * len(active_shards)


def _row_metadata_columns(group_column: str) -> list[Column]:
    text = text_or_empty()
    return [
        F.col("doc_id"),
        fingerprint(F.coalesce(F.col(group_column).cast("string"), F.lit(""))).alias(
            "group"
        ),
        (F.octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
    ]


def _build_schedule(groups: DataFrame, shards: int) -> DataFrame:
    ship_package(groups.sparkSession)
    return (
        groups.groupBy("bytes")
        .agg(F.count("*").alias("n_rows"))
        .repartition(1)
        .sortWithinPartitions(F.desc("bytes"))
        .mapInArrow(
            partial(_assign_size_classes, shards), from_arrow_schema(_SCHEDULE_SCHEMA)
        )
    )


def _assign_size_classes(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    load_heap = [(0, shard) for shard in range(shards)]
    for batch in batches:
        sizes, counts = batch["bytes"].to_pylist(), batch["n_rows"].to_pylist()
        rounds = [
            list(assign_to_least_loaded(load_heap, size, count))
            for size, count in zip(sizes, counts, strict=True)
        ]
        yield pa.record_batch([sizes, counts, rounds], schema=_SCHEDULE_SCHEMA)


def _look_up_shards(groups: DataFrame, schedule: DataFrame) -> DataFrame:
    ranked = _with_row_index(
        groups.drop("n_rows"), "rank", within="bytes", by=("group",)
    )
    matching_round = F.element_at(
        F.filter("laps", lambda entry: entry["first"] <= F.col("rank")), -1
    )
    shard_index = (F.col("rank") - F.col("lap.first")) % F.size("lap.shards")
    return (
        join_counted(ranked, schedule, ["bytes"])
        .withColumn("lap", matching_round)
        .select("group", F.col("lap.shards")[shard_index.cast("int")].alias("shard"))
    )


def _with_row_index(
    df: DataFrame, index_column: str, within: str, by: tuple[str, ...]
) -> DataFrame:
    bucketed = df.withColumn("block", hash_bucket(by, _NUM_BLOCKS))
    increments = {index_column: F.lit(1)}
    return with_exclusive_scan(
        bucketed, SUM, increments, group=[within], block="block", order=by
    ).drop("block")
