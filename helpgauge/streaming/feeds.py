"""Streams that read the outcome table.

State is managed by Spark's streaming aggregation, which partially aggregates before the shuffle,
so a popular article or an outage does not cause partition skew.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpgauge import schemas
from helpgauge.functions.times import DAY, HOUR, to_interval_string, period_index
from helpgauge.operators.totals import compute_window_totals
from helpgauge.sources.folders import cached
from helpgauge.sources.tables import AppendTable, PartitionedTable
from helpgauge.streaming.table_stream import TableStream


class OutcomeFeed(TableStream):
    """Writes each new outcome exactly once to a table partitioned by `run_no`."""

    output_mode = "append"
    table_type = PartitionedTable
    table_schema = f"{schemas.VERDICT}, run_no INT"

    def transform(self, outcomes: DataFrame) -> DataFrame:
        return outcomes.select(*schemas.column_names(schemas.VERDICT))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        run_no = batch_id + 1
        self.table.replace_part(batch.withColumn("run_no", F.lit(run_no)), run_no)


class TotalsFeed(TableStream):
    """Writes the running totals of the groups updated in each run, one partition per run.

    A verdict has the event time of its read, so it can arrive long after its window has ended.
    This stream has no watermark, so late verdicts are never dropped.
    """

    output_mode = "update"
    table_type = PartitionedTable
    table_schema = f"load_no INT, {schemas.WINDOW_TOTAL}, run_no INT"

    def transform(self, outcomes: DataFrame) -> DataFrame:
        return compute_window_totals(
            outcomes, self.rules.window, F.max("load_no").alias("load_no")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        run_no = batch_id + 1
        self.table.replace_part(batch.withColumn("run_no", F.lit(run_no)), run_no)

    def current(self) -> DataFrame:
        """Return the latest totals for each group, with its update count in `updates`."""
        count_columns = ("successful_deflections", "failed_deflections")
        return (
            self.table.read()
            .groupBy("window_start", "window_end", "eid")
            .agg(
                *(F.max_by(name, "run_no").alias(name) for name in count_columns),
                F.count("*").alias("updates"),
            )
        )


@dataclass
class TotalsTable(TableStream):
    """Upserts one row per window and article, rewriting only the partitions that change."""

    part_length: timedelta = DAY

    output_mode = "update"
    table_type = PartitionedTable
    table_schema = f"{schemas.WINDOW_TOTAL}, first_load_no INT, last_load_no INT"

    def transform(self, outcomes: DataFrame) -> DataFrame:
        load_aggregates = F.min("load_no").alias("first_load_no"), F.max(
            "load_no"
        ).alias("last_load_no")
        return compute_window_totals(outcomes, self.rules.window, *load_aggregates)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        partition_key = period_index("window_start", self.part_length)
        with cached(batch) as changes:
            self.table.merge(
                changes, batch_id, key=("window_start", "eid"), part_of=partition_key
            )

    def current(self) -> DataFrame:
        return self.table.read()


@dataclass
class ClosedWindowTotals(TableStream):
    """Appends each window's totals once, when it closes, and then evicts its state.

    State stays bounded, at the cost of dropping verdicts delayed by more than `lateness`. Windows
    close in the no-data micro-batch that Spark runs by default after the watermark advances.
    """

    lateness: timedelta = HOUR

    output_mode = "append"
    table_type = AppendTable
    table_schema = schemas.WINDOW_TOTAL

    def transform(self, outcomes: DataFrame) -> DataFrame:
        timestamped = outcomes.filter(F.isnotnull("event_time"))
        watermarked = timestamped.withWatermark(
            "event_time", to_interval_string(self.lateness)
        )
        return compute_window_totals(watermarked, self.rules.window)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(batch, batch_id)
