"""Approximate distinct readers over any date range, from one HLL sketch per article and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpgauge.functions.times import utc_date
from helpgauge.operators.actions import filter_reads_with_article

DAILY_SKETCH_SCHEMA = "eid STRING, read_date DATE, read_count BIGINT, sketch BINARY"

# 2**13 HyperLogLog registers take at most 8 KiB and have a standard error near 1%.
_HLL_LG_CONFIG_K = 13


def build_daily_sketches(actions: DataFrame) -> DataFrame:
    """Compute the exact read count and an HLL sketch of the readers per article and day."""
    return (
        filter_reads_with_article(actions)
        .groupBy("eid", utc_date("event_time").alias("read_date"))
        .agg(
            F.count("*").alias("read_count"),
            F.hll_sketch_agg("uid", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def estimate_weekly_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct readers for each daily sketch."""
    is_sketch_date = F.col("days_later") == 0
    return (
        sketches.withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy("eid", F.date_add("read_date", "days_later").alias("read_date"))
        .agg(
            F.max(F.when(is_sketch_date, F.col("read_count"))).alias("read_count"),
            F.max(F.when(is_sketch_date, F.hll_sketch_estimate("sketch"))).alias(
                "readers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("readers_7d"),
        )
        .filter(F.isnotnull("read_count"))
    )
