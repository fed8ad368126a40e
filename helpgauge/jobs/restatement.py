"""Incrementally update the batch verdicts as loads arrive, however late their events are."""

from collections.abc import Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helpgauge import schemas
from helpgauge.functions.columns import is_true
from helpgauge.functions.running import NextNonNull
from helpgauge.functions.times import DAY, period_index, is_gap_less_than, utc_date
from helpgauge.operators.actions import is_read, to_actions
from helpgauge.operators.joins import join_lookup
from helpgauge.operators.sizing import is_small
from helpgauge.operators.timelines import Timelines
from helpgauge.rules import DEFAULT_RULES, Rules
from helpgauge.sources.folders import Folder, ScratchSpace
from helpgauge.sources.tables import (
    AppendTable,
    DailyTable,
    PartitionedTable,
    create_empty_df,
)

# Maximum number of pending loads to process in a single pass.
LOADS_PER_PASS = 8

_VERDICT_SCHEMA = (
    "uid STRING, eid STRING, event_time TIMESTAMP, failed BOOLEAN, issue_seq BIGINT"
)


class RestatementJob:
    """Maintains an outcome table keyed by the read's `seq`, along with its changelog.

    Actions are partitioned by date, with an index of each user's active days. A load is evaluated
    against its users' actions on the days it covers and on their adjacent active days, so only
    those partitions are read and rewritten.

    A load's changes are written to the changelog first and then merged from it. Every step is
    idempotent, so a load can be reapplied after an interruption at any point.
    """

    def __init__(
        self,
        base_dir: Folder,
        rules: Rules = DEFAULT_RULES,
        partition_interval: timedelta = DAY,
    ) -> None:
        self.outcomes = PartitionedTable(
            base_dir / "outcomes", f"seq BIGINT, {_VERDICT_SCHEMA}"
        )
        self.log = AppendTable(
            base_dir / "log",
            f"load_no INT, seq BIGINT, change STRING, {_VERDICT_SCHEMA}",
        )
        self.actions = DailyTable(
            base_dir / "actions", f"{schemas.ACTION}, date DATE", "date"
        )
        self._active_days = AppendTable(
            base_dir / "active_days", "uid STRING, date DATE, load_no INT"
        )
        self._rules = rules
        self._part_length = partition_interval

    def catch_up(self, events: DataFrame) -> None:
        """Apply all loads in the event table after the last merged one, in ascending order."""
        if (last_merged := self.outcomes.last_merged()) is not None:
            events = events.filter(F.col("load_no") > last_merged)
        pending = sorted(
            load_no for [load_no] in events.select("load_no").distinct().collect()
        )
        for start in range(0, len(pending), LOADS_PER_PASS):
            self.apply(events, *pending[start : start + LOADS_PER_PASS])

    def apply(self, events: DataFrame, *loads: int) -> None:
        """Insert, update and delete the verdicts affected by these consecutive loads, in order."""
        new_actions = self._store_actions(events, loads)
        with ScratchSpace(events.sparkSession) as scratch:
            history = new_actions.unionByName(self._earlier_actions(loads, scratch))
            self.log.append_loads(compute_verdict_changes(history, loads, self._rules))
        for load_no in loads:
            self.outcomes.merge(
                self.log.read_batch(load_no),
                version=load_no,
                key=["seq"],
                part_of=period_index("event_time", self._part_length),
                deleted=F.col("change") == "delete",
            )

    def _store_actions(self, events: DataFrame, loads: Sequence[int]) -> DataFrame:
        """Append these loads' actions to the table, update its index and return the stored rows."""
        in_loads = F.col("load_no").between(loads[0], loads[-1])
        dated_actions = to_actions(events.filter(in_loads)).withColumn(
            "date", utc_date("event_time")
        )
        days = self.actions.append(dated_actions, batch=F.col("load_no"))
        new_actions = self.actions.read(days).filter(in_loads)
        self._active_days.append_loads(
            new_actions.select(*self._active_days.columns).distinct()
        )
        return new_actions

    def _earlier_actions(
        self, loads: Sequence[int], scratch: ScratchSpace
    ) -> DataFrame:
        """Return the actions from earlier loads that are needed to evaluate these loads."""
        affected_days = scratch.store(self._affected_days(loads))
        dates_df = affected_days.select(F.col("date").cast("string")).distinct()
        days = [day for [day] in dates_df.collect()]
        candidates = self.actions.read(days).filter(F.col("load_no") < loads[0])
        prior_actions = join_lookup(candidates, affected_days, ["uid", "date"], "semi")
        # Large timelines take several passes, so materialize to avoid repeating the scan and join.
        return (
            prior_actions if is_small(prior_actions) else scratch.store(prior_actions)
        )

    def _affected_days(self, loads: Sequence[int]) -> DataFrame:
        """Return each previously active `uid` and `date` on or next to a day with new actions."""
        if all(load_no >= loads[0] for load_no in self._active_days.batches()):
            return create_empty_df(
                self._active_days.folder.spark, "uid STRING, date DATE"
            )
        active_days = self._active_days.read().filter(F.col("load_no") <= loads[-1])
        affected_users = (
            active_days.filter(F.col("load_no") >= loads[0]).select("uid").distinct()
        )
        is_new = F.col("is_new")
        user_window = Window.partitionBy("uid").orderBy("date")
        near_new = (
            is_new | F.lag(is_new).over(user_window) | F.lead(is_new).over(user_window)
        )
        return (
            active_days.join(affected_users, "uid", "semi")
            .groupBy("uid", "date")
            .agg(
                (F.max("load_no") >= loads[0]).alias("is_new"),
                (F.min("load_no") < loads[0]).alias("was_active"),
            )
            .withColumn("near_new", is_true(near_new))
            .filter("was_active AND near_new")
            .select("uid", "date")
        )


def compute_verdict_changes(
    actions: DataFrame, loads: Sequence[int], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the verdict changes caused by each of the given consecutive loads.

    `actions` must include the loads' actions and those adjacent to them in time. Each read is
    classified by its next action in the snapshot before the first load and in the snapshot after
    each load. A `delete` carries the old values, an `insert` or `update` the new ones.
    """
    load_no = F.col("load_no")
    filters = [load_no < loads[0], *(load_no <= load for load in loads)]
    snapshots = {f"stage_{i}": is_visible for i, is_visible in enumerate(filters)}
    action = F.struct(is_read().alias("is_read"), "event_time", "seq")
    timelines = Timelines.of(actions).with_running(
        **{
            name: NextNonNull(F.when(is_visible, action))
            for name, is_visible in snapshots.items()
        }
    )
    verdicts = timelines.rows.filter(is_read()).withColumns(
        {
            name: F.when(is_visible, _verdict(name, rules))
            for name, is_visible in snapshots.items()
        }
    )

    transitions = [
        (F.lit(load), *col_pair) for load, col_pair in zip(loads, pairwise(snapshots))
    ]
    unpivoted = F.stack(
        F.lit(len(transitions)), *(value for row in transitions for value in row)
    )
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return (
        verdicts.select(
            "seq", "uid", "eid", "event_time", unpivoted.alias("load_no", "old", "new")
        )
        .filter(~old.eqNullSafe(new))
        .withColumn("change", change_type)
        .withColumns(
            {name: F.coalesce(new, old)[name] for name in ("failed", "issue_seq")}
        )
        .drop("old", "new")
    )


def _verdict(next_action_col: str, rules: Rules) -> Column:
    """Return a read's verdict based on the next action, or null if that action is another read."""
    next_action = F.col(next_action_col)
    failed = is_gap_less_than("event_time", next_action["event_time"], rules.deadline)
    verdict = F.struct(failed.alias("failed"), next_action["seq"].alias("issue_seq"))
    return F.when(next_action.isNull() | ~next_action["is_read"], verdict)
