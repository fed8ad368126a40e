"""Timer-based and deadline-based streaming classifiers for article reads."""

from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helpgauge import schemas
from helpgauge.functions.times import timestamp_literal, to_micros, shift_time
from helpgauge.operators.actions import has_user, is_issue, is_read
from helpgauge.operators.verdicts import (
    Reread,
    is_failed_deflection,
    is_next_action_before_deadline,
    is_classifiable,
    is_followed_by_issue,
    is_last_action,
    verdict_columns,
    with_next_action,
)
from helpgauge.operators.watermarks import with_receipt_time
from helpgauge.streaming.action_stream import (
    ARRIVED_ACTION_SCHEMA,
    StatefulActionStream,
    RunProgress,
)


class TimerClassifier(StatefulActionStream):
    """Low-latency classifier that keeps each user's last read in state until a timer fires.

    The timer is set just past the watermark of the read's run, not past the read's event time. It
    fires in the first run with a later watermark and no action from that user, which can be before
    the deadline. Actions are ordered by event time within a run, but not across runs.
    """

    held_schema = f"{schemas.ACTION}, carried BOOLEAN, timeout_at TIMESTAMP"
    output_schema = f"{schemas.OUTCOME}, carried BOOLEAN"

    def take_over(self, saved_state: DataFrame) -> None:
        """Initialize state from another deployment's pending reads, marking them as `carried`.

        Must be called before the first run. Later calls are no-ops.
        """
        last_run = self._resume()
        if last_run.run_no:
            return
        run = last_run.following()
        last_actions = saved_state.select(
            F.col("ts").alias("event_time"),
            "uid",
            F.col("prev_eid").alias("eid"),
            F.col("prev_action_type").alias("type"),
            F.lit(True).alias("carried"),
            self._timer(run).alias("timeout_at"),
            F.lit(True).alias("held"),
        )
        self._store(
            last_actions.filter(is_read() & has_user() & F.isnotnull("event_time")), run
        )

    def advance(
        self, state: DataFrame, actions: DataFrame, run: RunProgress
    ) -> DataFrame:
        new_actions = actions.drop("ahead").withColumns(
            {
                "carried": F.lit(False),
                "timeout_at": self._timer(run),
                "is_new": F.lit(True),
            }
        )
        all_actions = state.withColumn("is_new", F.lit(False)).unionByName(new_actions)
        timer_fired = F.lit(run.final) | (
            F.col("timeout_at") < timestamp_literal(run.watermark)
        )
        is_pending = is_last_action() & ~timer_fired
        return (
            with_next_action(all_actions, order=("is_new", "event_time", "seq"))
            .filter(is_read() & is_classifiable(self.rules, Reread.SUPERSEDE))
            .select(
                *self._verdict,
                *_load_tracking_columns(is_pending, run),
                "carried",
                "timeout_at",
            )
        )

    @cached_property
    def _verdict(self) -> list[Column]:
        return verdict_columns(
            is_failed_deflection(self.rules), cites_issue=is_followed_by_issue()
        )

    def _timer(self, run: RunProgress) -> Column:
        return timestamp_literal(run.watermark + to_micros(self.rules.timer))


class DeadlineClassifier(StatefulActionStream):
    """Emits final verdicts: classifies a read only once no future action can change the result.

    Apart from actions dropped as late, the verdicts do not depend on how the input is batched.
    Only failures reference an issue, since a later issue may or may not have arrived by the
    deadline. `decided_by` is `issue`, `watermark`, `silence` or `backfill`. `settled_at` is the
    time of the idle timeout, if one marked the read as a success before the input ended.
    `read_load_no` is the load that contained the read.
    """

    held_schema = ARRIVED_ACTION_SCHEMA
    output_schema = (
        f"seq BIGINT, {schemas.OUTCOME}, decided_by STRING, "
        "settled_at TIMESTAMP, read_load_no INT, ahead BOOLEAN"
    )

    def backfill(self, backlog: DataFrame) -> None:
        """Classify the initial loads as a batch and seed the stream's watermark and state.

        The stream then skips those loads if they are in its source table. Must be called before
        the first run. Later calls are no-ops.
        """
        last_run = self._resume()
        if last_run.run_no:
            return
        if self.rules.max_clock_lead is None and "received_at" not in backlog.columns:
            backlog = backlog.withColumn("received_at", timestamp_literal(None))
        parsed = self._parse(with_receipt_time(backlog))
        run = self._measure(parsed, last_run.following())
        run = replace(run, backlog_end=run.load_no if run.input_rows else None)
        actions = parsed.filter(~run.is_late())
        is_decided = self._deadline_passed(run)
        self._store(
            self._judge(actions, run, is_decided, F.lit("backfill")), run, parsed
        )

    def advance(
        self, state: DataFrame, actions: DataFrame, run: RunProgress
    ) -> DataFrame:
        # Keep an issue in state until the watermark passes it: a delayed read may still precede it.
        is_decided = (
            F.when(is_issue(), run.has_passed("event_time"))
            .when(
                is_next_action_before_deadline(self.rules),
                run.has_passed("next_event_time"),
            )
            .otherwise(self._deadline_passed(run))
        )
        expiry_reason = (
            "silence" if run.final or run.idle_at is not None else "watermark"
        )
        decided_by = F.when(is_failed_deflection(self.rules), "issue").otherwise(
            expiry_reason
        )
        return self._judge(state.unionByName(actions), run, is_decided, decided_by)

    def _deadline_passed(self, run: RunProgress) -> Column:
        return run.has_passed(shift_time("event_time", self.rules.deadline))

    def _judge(
        self,
        actions: DataFrame,
        run: RunProgress,
        is_decided: Column,
        decided_by: Column,
    ) -> DataFrame:
        return (
            with_next_action(actions)
            .filter(
                ~is_decided | (is_read() & is_classifiable(self.rules, Reread.EXPIRE))
            )
            .select(
                *self._verdict,
                *_load_tracking_columns(~is_decided, run),
                decided_by.alias("decided_by"),
                F.when(decided_by == "silence", timestamp_literal(run.idle_at)).alias(
                    "settled_at"
                ),
                F.col("load_no").alias("read_load_no"),
                "ahead",
            )
        )

    @cached_property
    def _verdict(self) -> list[Column]:
        failed = is_failed_deflection(self.rules)
        return verdict_columns(failed, cites_issue=failed)


def _load_tracking_columns(is_pending: Column, run: RunProgress) -> list[Column]:
    """Return tracking columns. Pending actions keep their `load_no`; verdicts get the run's."""
    load_no = F.when(is_pending, F.col("load_no")).otherwise(run.load_no)
    return [
        F.col("seq"),
        F.col("type"),
        load_no.alias("load_no"),
        is_pending.alias("held"),
    ]
