"""Streams that identify failing articles."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpgauge.operators.ranking import top_n
from helpgauge.operators.totals import (
    filter_attributable_outcomes,
    aggregate_by_window,
    verdict_count_aggregates,
    failure_ranking_order,
)
from helpgauge.sources.folders import cached
from helpgauge.sources.tables import AppendTable, PartitionedTable
from helpgauge.streaming.table_stream import TableStream


@dataclass
class FailureAlerts(TableStream):
    """Emits one alert per article and sliding window when failures exceed successes.

    Windows have duration `length` and slide by `rules.window`. Each alert records the counts
    that triggered it.
    """

    length: timedelta = timedelta(minutes=30)
    least_failures: int = 3

    output_mode = "update"
    table_type = AppendTable
    table_schema = (
        "window_start TIMESTAMP, window_end TIMESTAMP, eid STRING, load_no INT, "
        "successes BIGINT, failures BIGINT"
    )

    def transform(self, outcomes: DataFrame) -> DataFrame:
        aggregates = *verdict_count_aggregates(), F.max("load_no").alias("load_no")
        totals = aggregate_by_window(
            filter_attributable_outcomes(outcomes),
            self.length,
            *aggregates,
            slide=self.rules.window
        )
        failures = F.col("failures")
        return totals.filter(
            (failures >= self.least_failures) & (failures > F.col("successes"))
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(
            batch.join(self.table.read(), ["window_start", "eid"], "anti"), batch_id
        )


@dataclass
class TopFailingArticles(TableStream):
    """Writes the top articles by cumulative failures after each run, with their previous rank."""

    listed: int = 10

    output_mode = "complete"
    table_type = PartitionedTable
    table_schema = "load_no INT, place INT, eid STRING, successes BIGINT, failures BIGINT, prev_place INT"

    def transform(self, outcomes: DataFrame) -> DataFrame:
        # Keep the null eid group: it is never ranked, but it counts toward the latest load number.
        return outcomes.groupBy("eid").agg(
            *verdict_count_aggregates(), F.max("load_no").alias("last_load_no")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        previous_ranks = self.table.read([batch_id - 1]).select(
            "eid", F.col("place").alias("prev_place")
        )
        with cached(batch) as totals:
            [[load_no]] = totals.agg(F.max("last_load_no")).collect()
            failing = totals.filter(F.isnotnull("eid") & (F.col("failures") > 0))
            ranked = top_n(failing, self.listed, failure_ranking_order()).join(
                previous_ranks, "eid", "left"
            )
            snapshot = ranked.withColumn("load_no", F.lit(load_no).cast("int"))
            self.table.replace_part(snapshot, batch_id)
