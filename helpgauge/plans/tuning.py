"""Queries that measure how the watermark, timer and threshold settings affect results."""

from pyspark.sql import DataFrame, SparkSession

from helpgauge import schemas
from helpgauge.jobs.history import recover_late_actions
from helpgauge.operators.actions import to_actions
from helpgauge.reports import tuning
from helpgauge.sources.dataset import read_actions, read_events, read_received_events
from helpgauge.sources.folders import create_workspace
from helpgauge.sources.replay import replay_loads
from helpgauge.streaming.action_stream import ActionStream
from helpgauge.streaming.classifiers import TimerClassifier


def watermark_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the input rows, watermark and dropped late actions for each run of the event stream.

    `watermark` is the value in effect during the run. A `max_action_time` far in the future means
    the next run will drop nearly all of its input.
    """
    stream = ActionStream(create_workspace(spark, "monitor"))
    replay_loads(read_events(spark, data_dir), schemas.EVENT, stream.run_once)
    return stream.progress().drop("run_no", "rejected")


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the actions that the streams drop as late, so they can be replayed.

    Each row has its run's `watermark` and `seconds_late`, the lag behind that watermark.
    """
    return recover_late_actions(
        read_events(spark, data_dir), create_workspace(spark, "late")
    ).read()


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped reads, dropped issues and affected users for watermark delays up to a week.

    Returns one row per candidate `delay_minutes`, starting at zero, with the fraction of actions
    dropped. A longer delay drops fewer actions but increases verdict latency.
    """
    return tuning.count_drops_by_watermark_delay(read_events(spark, data_dir))


def clock_lead_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how clock skew tolerances from zero to one day affect the stream.

    `ahead_actions` exceed the tolerance and cannot advance the watermark. `late_actions` are still
    dropped, and their count rises once the tolerance lets future-dated actions advance it.
    """
    return tuning.count_drops_by_clock_skew(
        to_actions(read_received_events(spark, data_dir))
    )


def source_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when the source was idle for over five minutes, to help tune the idle timeout.

    Returns one row per idle period, bounded by the receipt times immediately before and after it.
    """
    return tuning.find_idle_periods(read_received_events(spark, data_dir))


def premature_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reads that timed out as successes although an issue was filed within the threshold.

    Each row has the read, the load whose run timed it out, and the issue that arrived too late for
    that run or was dropped.
    """
    return tuning.find_premature_timeouts(read_events(spark, data_dir))


def stream_batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the timer classifier's verdicts with batch verdicts for the same reads, by day.

    Reads and users are counted per pair of labels: `success`, `failure`, `none` or (stream only)
    `late`. Mismatched labels indicate reads that the stream misclassified or has not yet resolved.
    """
    return tuning.compare_stream_to_batch(read_events(spark, data_dir))


def classifier_state_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the timer classifier's pending reads after each run, and state removals by cause.

    `held_reads` is the running total of `newly_held` minus the reads removed by a timeout or by the
    user's next action. The counts come from the classifier's stored state.
    """
    workspace = create_workspace(spark, "classifier")
    classifier = TimerClassifier(workspace / "outcomes", workspace / "checkpoint")
    replay_loads(read_events(spark, data_dir), schemas.EVENT, classifier.run_once)
    return tuning.summarize_state_by_run(classifier)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's deflection rate for thresholds from one minute to one day.

    The same reads are classified for every `threshold_minutes`, so a steeply falling rate means the
    article mostly delays issues instead of preventing them.
    """
    return tuning.compute_rates_by_threshold(read_actions(spark, data_dir))


def time_to_issue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival curve of time from read to issue, to help choose the threshold.

    Returns one row per whole `gap_minutes` at which an issue directly followed a read, with those
    `issues`, the reads still `at_risk`, and `survival`, the probability of no issue by that minute.
    """
    return tuning.estimate_survival_curve(read_actions(spark, data_dir))
