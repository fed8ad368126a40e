"""Streaming classification queries, from standalone classifiers to the end-to-end job."""

from datetime import timedelta
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpgauge import schemas
from helpgauge.functions.times import MINUTE, SECOND
from helpgauge.operators.actions import READ
from helpgauge.operators.totals import is_failure
from helpgauge.rules import DEFAULT_RULES, Rules
from helpgauge.sources.dataset import (
    read_events,
    read_file_lines,
    read_received_events,
    read_user_state,
)
from helpgauge.sources.event_files import event_table, load_event_files
from helpgauge.sources.folders import Folder, create_workspace
from helpgauge.sources.replay import arriving_loads, replay_deliveries, replay_loads
from helpgauge.streaming.classifiers import DeadlineClassifier, TimerClassifier
from helpgauge.streaming.feeds import TotalsFeed
from helpgauge.streaming.job import DeflectionJob
from helpgauge.streaming.live import LiveRun

_CLASSIFIED_READ_COLUMNS = ("seq", *schemas.column_names(schemas.VERDICT))


def classify_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timer classifier's verdicts, each with the load whose run emitted it.

    There is one run per load. Actions at or before its watermark (the max event time of prior loads
    minus five minutes) are dropped. Reads still pending after the last run are omitted.
    """
    classifier = TimerClassifier(*_create_stream_folders(spark))
    replay_loads(read_events(spark, data_dir), schemas.EVENT, classifier.run_once)
    return classifier.table.read().drop("carried")


def pending_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reads left in the timer classifier's state after its last run, with their timers.

    One row per user. The read would succeed in the first run with a watermark after `timeout_at`.
    """
    classifier = TimerClassifier(*_create_stream_folders(spark))
    replay_loads(read_events(spark, data_dir), schemas.EVENT, classifier.run_once)
    return classifier.held().select(
        "uid",
        F.col("eid").alias("prev_eid"),
        F.col("event_time").alias("read_time"),
        "load_no",
        "timeout_at",
    )


def resume_from_saved_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the timer classifier with a previous deployment's pending reads as its initial state.

    Verdicts for those reads are flagged as `carried`. The remaining rows match
    `classify_event_stream`.
    """
    classifier = TimerClassifier(*_create_stream_folders(spark))
    classifier.take_over(read_user_state(spark, data_dir))
    replay_loads(read_events(spark, data_dir), schemas.EVENT, classifier.run_once)
    return classifier.table.read()


def classify_stream_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the deadline classifier, which buffers each read until no issue could still fail it.

    One row per classified read, keyed by `seq`. Pending reads are flushed at the end of the input.
    Except for actions dropped as late, successes and failures match `classify_history_expire`.
    """
    classifier = DeadlineClassifier(*_create_stream_folders(spark))
    replay_loads(read_events(spark, data_dir), schemas.EVENT, classifier.run_once)
    classifier.settle()
    return classifier.table.read().select(*_CLASSIFIED_READ_COLUMNS)


def classify_stream_clock_guard(
    spark: SparkSession, data_dir: str, max_clock_lead: timedelta = MINUTE
) -> DataFrame:
    """Return the deadline classifier's verdicts with the watermark guarded against clock skew.

    An action is `ahead` if its event time is more than `max_clock_lead` after its ingestion time.
    It is classified at its reported event time, but does not advance the watermark.
    """
    classifier = DeadlineClassifier(
        *_create_stream_folders(spark), Rules(max_clock_lead=max_clock_lead)
    )
    replay_loads(
        read_received_events(spark, data_dir),
        schemas.RECEIVED_EVENT,
        classifier.run_once,
    )
    classifier.settle()
    return classifier.table.read().select(*_CLASSIFIED_READ_COLUMNS, "ahead")


def resume_after_silence(
    spark: SparkSession, data_dir: str, patience: timedelta = 15 * MINUTE
) -> DataFrame:
    """Classify reads across source idle periods, and return the verdicts and late actions.

    Ingestion times simulate the wall clock. When the source is idle for longer than `patience`,
    the watermark advances without input, and the reads it finalizes get that time as
    `settled_at`. `result` is `success` or `failure` for a classified read, and `late` for a
    dropped action. The stream restarts from the checkpoint for every load and idle period.
    """
    rules = Rules(max_clock_lead=MINUTE)
    late_dir = create_workspace(spark, "late")
    create_classifier = partial(
        DeadlineClassifier, *_create_stream_folders(spark), rules, late_dir
    )
    recorded_events = read_received_events(spark, data_dir)
    with arriving_loads(recorded_events, schemas.RECEIVED_EVENT) as (events, arrivals):
        for load_no in arrivals:
            [resumed_at_micros] = (
                events.read_batch(load_no)
                .agg(F.unix_micros(F.min("received_at")))
                .first()
            )
            create_classifier().notice_silence(resumed_at_micros, patience)
            create_classifier().run_once(events)
    create_classifier().settle()
    return _union_verdicts_and_late_actions(create_classifier())


def backfill_stream_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the first load in batch and stream the rest, with no missing or duplicate verdicts.

    `phase` is `backfill` for the reads whose deadline the first load's watermark has passed, and
    `stream` for the rest. The verdicts match `classify_stream_deadline`.
    """
    events = read_events(spark, data_dir)
    [[first_load_no]] = events.agg(F.min("load_no")).collect()
    is_backlog = F.col("load_no") == F.lit(first_load_no)

    classifier = DeadlineClassifier(*_create_stream_folders(spark))
    classifier.backfill(events.filter(is_backlog))
    replay_loads(events.filter(~is_backlog), schemas.EVENT, classifier.run_once)
    classifier.settle()

    phase = F.when(F.col("decided_by") == "backfill", "backfill").otherwise("stream")
    failed = F.col("f_def_count") == 1
    return classifier.table.read().select(
        "seq", "uid", "eid", "event_time", failed.alias("failed"), phase.alias("phase")
    )


def idle_source_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the deadline classifier running while its source is idle, mid-stream and at the end.

    The source pauses after the first load until the idle timeout finalizes the pending reads, then
    sends the remaining loads. A replay runs much faster than real time, so the timeout is one
    wall-clock second. The columns match `resume_after_silence`, with `settled_at` in event time.
    """
    classifier = DeadlineClassifier(
        *_create_stream_folders(spark), late=create_workspace(spark, "late")
    )
    with (
        arriving_loads(read_events(spark, data_dir), schemas.EVENT) as (
            events,
            arrivals,
        ),
        LiveRun(classifier, events, patience=SECOND, poll=SECOND / 20) as live_run,
    ):
        for burst in (islice(arrivals, 1), arrivals):
            for _ in burst:
                live_run.catch_up()
            while not live_run.tick():
                pass
    return _union_verdicts_and_late_actions(classifier)


def deflection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the timer classifier and both feeds after each load, and return the final totals.

    One row per article and five-minute window, with the number of runs that changed it as
    `updates`.
    """
    job = DeflectionJob(
        create_workspace(spark, "job"), classifier=TimerClassifier, totals=TotalsFeed
    )
    replay_loads(read_events(spark, data_dir), schemas.EVENT, job.run_once)
    return job.totals.current()


def deflection_job_deadline(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run the job to completion with the deadline classifier, and return its totals table.

    One row per article and five-minute window. Restarting the job at any point produces the same
    table. `rules` sets the threshold, the watermark delay and the window.
    """
    job = DeflectionJob(create_workspace(spark, "job"), rules)
    replay_loads(read_events(spark, data_dir), schemas.EVENT, job.run_once)
    job.finish()
    return job.totals.current().drop("first_load_no", "last_load_no")


def files_to_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivery of CSV files and run the job on it; return every update to the totals.

    The loader and the job share only the event table. Each run emits running totals for the
    articles and five-minute windows that received a new verdict.
    """
    workspace = create_workspace(spark, "job")
    job = DeflectionJob(workspace, classifier=TimerClassifier, totals=TotalsFeed)

    def load_and_process(landing_dir: Folder, load_no: int) -> None:
        load_event_files(
            landing_dir / f"load_no={load_no}", workspace / "events", load_no
        )
        job.run_once(event_table(workspace / "events"))

    replay_deliveries(read_file_lines(spark, data_dir), load_and_process)
    return job.totals.table.read().drop("run_no")


def _union_verdicts_and_late_actions(classifier: DeadlineClassifier) -> DataFrame:
    verdicts = classifier.table.read().select(
        "seq",
        F.col("read_load_no").alias("load_no"),
        "uid",
        "eid",
        F.lit(READ).alias("type"),
        "event_time",
        F.when(is_failure(), "failure").otherwise("success").alias("result"),
        "settled_at",
    )
    late_actions = classifier.late.read().withColumn("result", F.lit("late"))
    return verdicts.unionByName(late_actions, allowMissingColumns=True)


def _create_stream_folders(spark: SparkSession) -> tuple[Folder, Folder]:
    workspace = create_workspace(spark, "classifier")
    return workspace / "outcomes", workspace / "checkpoint"
