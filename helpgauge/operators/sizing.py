"""DataFrame size checks and their Spark settings. These affect query plans, never results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpgauge.sources.folders import materialize

# Inputs up to this size on disk are cheap to process in a single task.
SMALL_BYTES_SETTING = "spark.helpgauge.smallBytes"
DEFAULT_SMALL_BYTES = 8 * 2**20

# Broadcast memory limit, and the hash table overhead per row and per field.
MAX_BROADCAST_BYTES = 64 * 2**20
_ROW_BYTES = 48
_FIELD_BYTES = 8

# Keys with more rows than this are treated as skewed and split across tasks.
SLICE_ROWS_SETTING = "spark.helpgauge.sliceRows"
DEFAULT_SLICE_ROWS = 20_000


def slice_rows(spark: SparkSession) -> int:
    return _get_int_conf(spark, SLICE_ROWS_SETTING, DEFAULT_SLICE_ROWS)


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the source file size of `df` without running a job; very large if unknown."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the input of `df` is too small to benefit from splitting the work."""
    threshold = _get_int_conf(df.sparkSession, SMALL_BYTES_SETTING, DEFAULT_SMALL_BYTES)
    return estimate_input_bytes(df) <= threshold


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is small enough to broadcast, both on disk and uncompressed in memory.

    If the input is small on disk, this runs one job to estimate the in-memory size.
    """
    if not is_small(df):
        return False
    row_overhead = _ROW_BYTES + _FIELD_BYTES * len(df.columns)
    size_bytes = df.agg(
        F.sum(F.octet_length(F.struct("*").cast("string")) + row_overhead)
    ).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def materialize_unless_small(df: DataFrame) -> DataFrame:
    """Materialize `df` for reuse, unless it is small enough that recomputing is cheaper."""
    return df if is_small(df) else materialize(df)


def _get_int_conf(spark: SparkSession, name: str, default: int) -> int:
    return int(spark.conf.get(name, str(default)))
