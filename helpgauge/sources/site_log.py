"""Map a general site event log to help-centre actions: views to reads and errors to issues."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpgauge.functions.times import SECOND, from_utc_ntz, period_start
from helpgauge.operators.actions import ISSUE, READ

# Event IDs are not unique, so type and article break the remaining ties.
SITE_ORDER = ("event_time", "event_id", "type", "eid")


def to_site_actions(site_events_df: DataFrame) -> DataFrame:
    """Convert views and errors to actions with whole-second timestamps and no `SITE_ORDER` ties.

    A view's article ID is `f` followed by the last digit of the property `k`. Exact duplicates are
    dropped. This does not affect verdicts, since only the last copy of a read and the first copy
    of an issue could appear in one.
    """
    is_view = F.col("event_type") == "view"
    # Read the number as a string, since it may overflow every integer type.
    is_number = F.from_json("props", "k DOUBLE")["k"].isNotNull()
    is_non_negative_int = F.col("k").rlike(r"\A(\d+|-0)\z") & is_number
    article_id = F.when(
        is_non_negative_int, F.concat(F.lit("f"), F.right("k", F.lit(1)))
    )
    return (
        site_events_df.filter(F.col("event_type").isin("view", "error"))
        .filter(F.isnotnull("ts") & F.isnotnull("user_id"))
        .withColumn("k", F.when(is_view, F.from_json("props", "k STRING")["k"]))
        .select(
            F.col("user_id").alias("uid"),
            period_start(from_utc_ntz("ts"), SECOND).alias("event_time"),
            "event_id",
            F.when(is_view, READ).otherwise(ISSUE).alias("type"),
            article_id.alias("eid"),
        )
        .distinct()
    )
