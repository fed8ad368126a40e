"""Streams that deduplicate actions, sessionize them into visits, and enrich issues."""

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpgauge.functions.times import (
    MICROSECOND,
    timestamp_literal,
    to_interval_string,
    micros_between,
    period_index,
    shift_time,
)
from helpgauge.operators.actions import is_issue, is_read, to_actions
from helpgauge.operators.recent_reads import issues_with_recent_reads
from helpgauge.operators.sizing import is_small
from helpgauge.sources.folders import cached
from helpgauge.sources.tables import AppendTable
from helpgauge.streaming.action_stream import StatefulActionStream, RunProgress
from helpgauge.streaming.table_stream import TableStream


class RepeatFilter(TableStream):
    """Appends each action once, dropping duplicates that are resent or reloaded.

    An action stays in state only until the watermark passes it; later duplicates are dropped as
    late. State is keyed by the whole action, so a shared account does not cause skew. The stream
    uses Spark's built-in watermark, which `Rules.max_clock_lead` does not guard.
    """

    output_mode = "append"
    table_type = AppendTable
    table_schema = (
        "event_time TIMESTAMP, uid STRING, eid STRING, type STRING, load_no INT"
    )

    def transform(self, events: DataFrame) -> DataFrame:
        return (
            to_actions(events)
            .filter(F.col("event_time") > timestamp_literal(0))
            .withWatermark("event_time", to_interval_string(self.rules.watermark_delay))
            .dropDuplicates(["event_time", "uid", "eid", "type"])
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(batch, batch_id)


class VisitStream(StatefulActionStream):
    """Appends each help visit once no on-time action can extend it. Open visits stay in state."""

    output_schema = (
        "uid STRING, visit_start TIMESTAMP, visit_end TIMESTAMP, "
        "read_count BIGINT, issue_count BIGINT"
    )
    held_schema = output_schema

    def advance(
        self, state: DataFrame, actions: DataFrame, run: RunProgress
    ) -> DataFrame:
        session_timeout = self.rules.deadline
        # A user's actions in one timeout-sized bucket always share a visit. Pre-aggregating them
        # limits the session window's input to a few rows per user and hour, even for hot keys.
        partial_visits = actions.groupBy(
            "uid", period_index("event_time", session_timeout).alias("period")
        ).agg(
            F.min("event_time").alias("visit_start"),
            F.max("event_time").alias("visit_end"),
            F.count_if(is_read()).alias("read_count"),
            F.count_if(is_issue()).alias("issue_count"),
        )
        # Spark merges session windows that share a boundary, so end each a microsecond early.
        gap_micros = micros_between(
            "visit_start", shift_time("visit_end", session_timeout - MICROSECOND)
        )
        gap = F.make_interval(secs=gap_micros.cast("decimal(18)") / 1_000_000)
        return (
            state.unionByName(partial_visits.drop("period"))
            .groupBy("uid", F.session_window("visit_start", gap))
            .agg(
                F.min("visit_start").alias("visit_start"),
                F.max("visit_end").alias("visit_end"),
                F.sum("read_count").alias("read_count"),
                F.sum("issue_count").alias("issue_count"),
            )
            .select(
                *state.columns,
                (~run.has_passed(shift_time("visit_end", session_timeout))).alias(
                    "held"
                ),
            )
        )


class TicketContextStream(StatefulActionStream):
    """Appends each issue with its user's recent reads, once no earlier read can still arrive."""

    held_schema = (
        "seq BIGINT, uid STRING, eid STRING, event_time TIMESTAMP, type STRING"
    )
    output_schema = (
        f"{held_schema}, recent_reads BIGINT, first_eid STRING, last_eid STRING"
    )

    def advance(
        self, state: DataFrame, actions: DataFrame, run: RunProgress
    ) -> DataFrame:
        lookback = self.rules.deadline
        all_actions = state.unionByName(actions.select(*state.columns))
        issues = issues_with_recent_reads(
            all_actions.filter(run.has_passed("event_time")), lookback
        )
        expires_at = F.when(is_read(), shift_time("event_time", lookback)).otherwise(
            F.col("event_time")
        )
        pending = all_actions.filter(~run.has_passed(expires_at))
        return issues.withColumn("held", F.lit(False)).unionByName(
            pending.withColumn("held", F.lit(True)), allowMissingColumns=True
        )

    @contextmanager
    def _keeping_input(self, parsed: DataFrame) -> Iterator[None]:
        """Cache the input. Large runs also cache the state, which they scan up to four times."""
        state = self.held()
        is_large = not (is_small(state) and is_small(parsed))
        with cached(parsed), (
            cached(state) if is_large and state.inputFiles() else nullcontext()
        ):
            yield
