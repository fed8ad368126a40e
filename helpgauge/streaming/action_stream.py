"""Action streams whose per-user logic must tolerate data skew from shared accounts.

A keyed state function receives all of a user's new rows in one task, and the signed-out user can
account for a third of the traffic. These streams use `foreachBatch` instead. Rows still pending
after a run are saved in a small Parquet state table, and the next run applies the regular batch
operators to that state and the new input. Users with no pending rows have no state.

The checkpoint folder contains everything needed to resume:

    stream/                     Spark's checkpoint of the files already read
    runs/run=N/progress.json    the run's metrics and watermark
    runs/run=N/held=true/       the state after the run

A run is committed by the single rename that creates its folder. Its output is then moved to the
output table, on restart if necessary, so it is appended exactly once.
"""

from __future__ import annotations

import json
import logging
import threading
from abc import ABC, abstractmethod
from bisect import bisect_left
from contextlib import AbstractContextManager, nullcontext
from dataclasses import asdict, dataclass, replace
from datetime import timedelta
from functools import partial
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from helpgauge import schemas
from helpgauge.functions.columns import ColumnOrName, as_column
from helpgauge.functions.times import timestamp_literal, to_micros
from helpgauge.operators.actions import is_read_or_issue, with_action_time
from helpgauge.operators.watermarks import is_future_dated, peak_time, with_receipt_time
from helpgauge.rules import DEFAULT_RULES, Rules
from helpgauge.sources.folders import Folder, cached, collect_aggregates
from helpgauge.sources.tables import AppendTable, create_empty_df
from helpgauge.streaming.triggers import run_available

logger = logging.getLogger(__name__)

# Schema of the actions passed downstream. `ahead` marks those the clock guard finds future-dated.
ARRIVED_ACTION_SCHEMA = f"{schemas.ACTION}, ahead BOOLEAN"

_PROGRESS_FILE = "progress.json"
_PROGRESS_SCHEMA = (
    "run_no INT, load_no INT, input_rows BIGINT, rejected BIGINT, actions BIGINT, "
    "late_actions BIGINT, watermark BIGINT, max_action_time BIGINT"
)


@dataclass(frozen=True)
class RunProgress:
    """The progress record of one run. Timestamps are in microseconds since the epoch.

    Attributes:
        run_no: Run number, starting at 1.
        batch_id: ID of the last micro-batch read.
        load_no: Number of the last load read.
        input_rows: Count of events read, of any type.
        rejected: Count of reads and issues dropped for an invalid timestamp or a missing user.
        actions: Count of valid reads and issues, including late ones.
        late_actions: Count of actions dropped for being at or before `watermark`.
        watermark: Watermark in effect during the run.
        max_action_time: Maximum event time of the run's actions.
        next_watermark: Watermark after the run. No action at or before it will be accepted.
        final: Whether the run finalizes all pending rows, regardless of the watermark.
        backlog_end: Last load processed in batch mode before the stream started.
        peak: Maximum event time so far among actions eligible to advance the watermark.
        last_receipt: Latest receipt time so far across events of all types.
        idle_at: For a run triggered by inactivity, the timestamp used to advance the watermark.
    """

    run_no: int = 0
    batch_id: int = -1
    load_no: int = 0
    input_rows: int = 0
    rejected: int = 0
    actions: int = 0
    late_actions: int = 0
    watermark: int = 0
    max_action_time: int | None = None
    next_watermark: int = 0
    final: bool = False
    backlog_end: int | None = None
    peak: int = 0
    last_receipt: int | None = None
    idle_at: int | None = None

    def following(self) -> RunProgress:
        """Return the initial progress record for the next run."""
        return RunProgress(
            run_no=self.run_no + 1,
            batch_id=self.batch_id,
            load_no=self.load_no,
            watermark=self.next_watermark,
            next_watermark=self.next_watermark,
            backlog_end=self.backlog_end,
            peak=self.peak,
            last_receipt=self.last_receipt,
        )

    def is_late(self) -> Column:
        """Return whether an action is late for this run, or null for non-action events."""
        return F.col("event_time") <= timestamp_literal(self.watermark)

    def has_passed(self, time: ColumnOrName) -> Column:
        """Return whether actions at or before `time` can no longer be accepted after this run."""
        return (
            F.lit(True)
            if self.final
            else as_column(time) <= timestamp_literal(self.next_watermark)
        )


class ActionStream:
    """Reads the event table incrementally, tracking the watermark and each run's progress."""

    def __init__(self, checkpoint: Folder, rules: Rules = DEFAULT_RULES) -> None:
        self.spark = checkpoint.spark
        self.rules = rules
        self._position = checkpoint / "stream"
        self._runs = checkpoint / "runs"
        self._one_run_at_a_time = threading.RLock()

    def run_once(self, events: AppendTable) -> None:
        """Process the events appended since the last run, then stop."""
        run_available(self.spark, self.writer(events))

    def writer(self, events: AppendTable) -> DataStreamWriter:
        """Return a stream writer that can be started with any trigger."""
        columns = schemas.column_names(schemas.RECEIVED_EVENT)
        stream_df = with_receipt_time(events.read_stream()).select(*columns)
        if (backlog_end := self.last_run().backlog_end) is not None:
            stream_df = stream_df.filter(F.col("load_no") > backlog_end)
        writer = stream_df.writeStream.option("checkpointLocation", self._position.path)
        return writer.foreachBatch(partial(self._on_batch, events))

    def last_run(self) -> RunProgress:
        """Return the last run's progress, blocking while a run is active in another thread."""
        with self._one_run_at_a_time:
            run_no = self._count_runs()
        if not run_no:
            return RunProgress()
        return RunProgress(
            **json.loads(self._run_folder(run_no).read_note(_PROGRESS_FILE))
        )

    def progress(self) -> DataFrame:
        """Return one row per committed run, with the `RunProgress` fields useful for monitoring."""
        progress_df = create_empty_df(self.spark, _PROGRESS_SCHEMA)
        if self._count_runs():
            progress_files = self._runs / "run=*" / _PROGRESS_FILE
            progress_df = self.spark.read.schema(_PROGRESS_SCHEMA).json(
                progress_files.path
            )
        timestamp_cols = ("watermark", "max_action_time")
        return progress_df.withColumns(
            {name: F.timestamp_micros(name) for name in timestamp_cols}
        )

    def _on_batch(self, table: AppendTable, batch_df: DataFrame, batch_id: int) -> None:
        with self._one_run_at_a_time:
            prev = self._resume()
            if batch_id <= prev.batch_id:
                return
            parsed_df = self._parse(batch_df)
            with self._keeping_input(parsed_df):
                run = self._measure(
                    parsed_df, replace(prev.following(), batch_id=batch_id)
                )
                if not run.input_rows:
                    run = replace(
                        run,
                        load_no=_infer_empty_batch_load_no(table, after=run.load_no),
                    )
                self._process(parsed_df.drop("received_at"), run)

    def _parse(self, df: DataFrame) -> DataFrame:
        return (
            with_action_time(df)
            .drop("ts")
            .withColumn("ahead", is_future_dated(self.rules))
        )

    def _keeping_input(self, parsed_df: DataFrame) -> AbstractContextManager:
        """Return a context that caches reused input. A no-op here, since metrics need one pass."""
        return nullcontext()

    def _measure(self, parsed_df: DataFrame, run: RunProgress) -> RunProgress:
        """Return a copy of `run` with its metrics and next watermark filled in."""
        last_receipt = F.unix_micros(F.max("received_at"))
        metrics = collect_aggregates(
            parsed_df,
            F.coalesce(F.max("load_no"), F.lit(run.load_no)).alias("load_no"),
            F.count("*").alias("input_rows"),
            F.count_if(is_read_or_issue() & F.isnull("event_time")).alias("rejected"),
            F.count("event_time").alias("actions"),
            F.count_if(run.is_late()).alias("late_actions"),
            F.unix_micros(F.max("event_time")).alias("max_action_time"),
            F.greatest(F.lit(run.peak), F.unix_micros(peak_time(self.rules))).alias(
                "peak"
            ),
            F.greatest(F.lit(run.last_receipt), last_receipt).alias("last_receipt"),
        )
        candidate_watermark = metrics["peak"] - to_micros(self.rules.watermark_delay)
        return replace(
            run, **metrics, next_watermark=max(run.watermark, candidate_watermark)
        )

    def _resume(self) -> RunProgress:
        return self.last_run()

    def _process(self, df: DataFrame, run: RunProgress) -> None:
        with self._runs.draft() as staging:
            self._commit(staging, run)

    def _commit(self, staging: Folder, run: RunProgress) -> None:
        staging.write_note(_PROGRESS_FILE, json.dumps(asdict(run)))
        if not staging.publish_as(self._run_folder(run.run_no)):
            raise RuntimeError(
                f"another job has committed run {run.run_no} in {self._runs.path}"
            )
        logger.info("%s committed %s", type(self).__name__, run)

    def _count_runs(self) -> int:
        """Count runs by binary search to avoid a full listing. Run numbers have no gaps."""
        bound = 1
        while self._run_folder(bound).exists():
            bound *= 2
        return bisect_left(
            range(1, bound), True, key=lambda n: not self._run_folder(n).exists()
        )

    def _run_folder(self, run_no: int) -> Folder:
        return self._runs / f"run={run_no}"


class StatefulActionStream(ActionStream, ABC):
    """An action stream that appends finalized rows to `table` and keeps pending rows as state.

    If a `late` folder is given, late-arriving actions are appended to a table there.
    """

    held_schema: str
    output_schema: str

    def __init__(
        self,
        output: Folder,
        checkpoint: Folder,
        rules: Rules = DEFAULT_RULES,
        late: Folder | None = None,
    ) -> None:
        super().__init__(checkpoint, rules)
        self.table = AppendTable(output, self.output_schema)
        self.late = late and AppendTable(late, schemas.ACTION)

    @abstractmethod
    def advance(
        self, state_df: DataFrame, actions_df: DataFrame, run: RunProgress
    ) -> DataFrame:
        """Return output rows and new state rows, distinguished by the boolean column `held`."""

    def held(self) -> DataFrame:
        """Return the state rows still pending after the last run."""
        return self._held_after(self._count_runs())

    def held_by_run(self) -> DataFrame:
        """Return the state after each run with its `run_no`, skipping state already cleaned up."""
        folders = map(self._held_folder, range(1, self._count_runs() + 1))
        paths = [folder.path for folder in folders if folder.exists()]
        schema = f"{self.held_schema}, run INT"
        reader = self.spark.read.schema(schema).option("basePath", self._runs.path)
        state_df = (
            reader.parquet(*paths) if paths else create_empty_df(self.spark, schema)
        )
        return state_df.drop("held").withColumnRenamed("run", "run_no")

    def fall_silent(self, idle_at: int | None = None) -> None:
        """Advance the watermark without input, as an action at `idle_at` would.

        Finalizes the rows that the new watermark allows and keeps the rest in state. Actions that
        later arrive behind the watermark are treated as late, so no verdict is ever contradicted.

        Args:
            idle_at: Microseconds since the epoch. Defaults to the time at which the watermark
                reaches the deadline of the latest action.
        """
        delay = to_micros(self.rules.watermark_delay)
        with self._one_run_at_a_time:
            prev = self._resume()
            if idle_at is None:
                idle_at = self._last_deadline(prev) + delay
            if idle_at - delay > prev.next_watermark:
                self._run_without_input(
                    replace(prev.following(), idle_at=idle_at), idle_at - delay
                )

    def notice_silence(self, until: int, idle_timeout: timedelta) -> None:
        """Advance the watermark if `idle_timeout` expired between the last receipt and `until`."""
        last_receipt = self.last_run().last_receipt
        if (
            last_receipt is not None
            and (idle_at := last_receipt + to_micros(idle_timeout)) < until
        ):
            self.fall_silent(idle_at)

    def settle(self) -> None:
        """Finalize all pending rows when no further input is expected.

        If more input does arrive, actions that could have changed the results are treated as late.
        """
        with self._one_run_at_a_time:
            prev = self._resume()
            if self._held_folder(prev.run_no).exists():
                watermark = max(prev.next_watermark, self._last_deadline(prev))
                self._run_without_input(
                    replace(prev.following(), final=True), watermark
                )

    def superseded(self) -> list[str]:
        """List the state paths of earlier runs for a retention policy to clean up."""
        old_state_folders = map(self._held_folder, range(1, self._count_runs()))
        return [folder.path for folder in old_state_folders if folder.exists()]

    def _keeping_input(self, parsed_df: DataFrame) -> AbstractContextManager:
        return cached(parsed_df)

    def _resume(self) -> RunProgress:
        prev = self.last_run()
        self._publish(prev)
        return prev

    def _last_deadline(self, run: RunProgress) -> int:
        return run.peak + to_micros(self.rules.deadline)

    def _run_without_input(self, run: RunProgress, watermark: int) -> None:
        run = replace(run, watermark=watermark, next_watermark=watermark)
        self._process(create_empty_df(self.spark, ARRIVED_ACTION_SCHEMA), run)

    def _process(self, df: DataFrame, run: RunProgress) -> None:
        result_df = self.advance(
            self._held_after(run.run_no - 1), df.filter(~run.is_late()), run
        )
        self._store(result_df, run, df)

    def _store(
        self, df: DataFrame, run: RunProgress, parsed_df: DataFrame | None = None
    ) -> None:
        with self._runs.draft() as staging:
            df.write.partitionBy("held").parquet(staging.path)
            if self.late and run.late_actions:
                late_df = parsed_df.filter(run.is_late()).select(*self.late.columns)
                late_df.write.parquet((staging / "late").path)
            self._commit(staging, run)
        self._publish(run)

    def _publish(self, run: RunProgress) -> None:
        for table, name in ((self.table, "held=false"), (self.late, "late")):
            if table and (source := self._run_folder(run.run_no) / name).exists():
                table.adopt(source, run.run_no)

    def _held_after(self, run_no: int) -> DataFrame:
        folder = self._held_folder(run_no)
        if not folder.exists():
            return create_empty_df(self.spark, self.held_schema)
        return self.spark.read.schema(self.held_schema).parquet(folder.path)

    def _held_folder(self, run_no: int) -> Folder:
        return self._run_folder(run_no) / "held=true"


def _infer_empty_batch_load_no(events: AppendTable, after: int) -> int:
    """Infer the last load number of an empty micro-batch, which has no rows to read it from."""
    later_loads = (load_no for load_no in events.batches() if load_no > after)
    return max(
        takewhile(lambda n: events.read_batch(n).isEmpty(), later_loads), default=after
    )
