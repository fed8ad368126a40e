"""Tests for streaming state and for consistent results across batch boundaries and retries."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from helpgauge import Rules, schemas
from helpgauge.functions.columns import hash_bucket
from helpgauge.functions.times import WEEK
from helpgauge.operators.actions import to_actions
from helpgauge.operators.verdicts import Reread, classify
from helpgauge.sources.dataset import read_events
from helpgauge.sources.replay import replay_loads
from helpgauge.sources.tables import AppendTable
from helpgauge.streaming.alerts import FailureAlerts, TopFailingArticles
from helpgauge.streaming.classifiers import DeadlineClassifier
from helpgauge.streaming.enrichment import (
    RepeatFilter,
    TicketContextStream,
    VisitStream,
)
from helpgauge.streaming.feeds import ClosedWindowTotals, TotalsFeed
from tests.comparison import collect_sorted_rows
from tests.scenarios import timestamp_at, events, create_local_df, inject_failure_after


def run_stream(stream_cls, home, events_df, **rule_overrides):
    stream = stream_cls(home / "output", home / "checkpoint", Rules(**rule_overrides))
    replay_loads(events_df, schemas.EVENT, stream.run_once)
    return stream


def test_deadline_verdicts_are_independent_of_batch_boundaries(
    spark, home, awkward_dir
):
    events_df = read_events(spark, awkward_dir).filter(F.col("ts").startswith("2025"))
    rebatched_df = events_df.withColumn("load_no", hash_bucket(["seq"], 3).cast("int"))
    classifier = run_stream(
        DeadlineClassifier, home, rebatched_df, watermark_delay=WEEK
    )
    classifier.settle()

    expected_df = classify(to_actions(events_df), reread=Reread.EXPIRE)
    columns = "seq", "s_def_count", "f_def_count"
    assert collect_sorted_rows(
        classifier.table.read(), *columns
    ) == collect_sorted_rows(expected_df, *columns)


@pytest.fixture
def without_idle_batches(configure):
    configure({"spark.sql.streaming.noDataMicroBatches.enabled": "false"})


@pytest.mark.usefixtures("without_idle_batches")
def test_deduplication_state_is_evicted_by_watermark(spark, home):
    events_df = events(spark, "f1@10:00 f1@10:00 f2@10:10 / f1@10:00 f2@10:10 f3@10:05")
    stream = run_stream(RepeatFilter, home, events_df)
    state_df = spark.read.format("statestore").load(stream.checkpoint.path)
    assert collect_sorted_rows(stream.table.read(), "eid", "load_no") == [
        ("f1", 0),
        ("f2", 0),
    ]
    assert collect_sorted_rows(state_df, "key.eid") == [("f2",)]
    assert spark.conf.get("spark.sql.streaming.noDataMicroBatches.enabled") == "false"


def test_out_of_order_action_merges_visits_and_closed_visits_are_emitted(spark, home):
    stream = run_stream(
        VisitStream, home, events(spark, "f1@10:00 f2@10:08 / i1@10:04 f3@10:19")
    )
    assert collect_sorted_rows(stream.table.read()) == [
        ("me", timestamp_at("10:00"), timestamp_at("10:08"), 2, 1)
    ]
    assert collect_sorted_rows(stream.held()) == [
        ("me", timestamp_at("10:19"), timestamp_at("10:19"), 1, 0)
    ]
    assert stream.superseded() == [f"{home.path}/checkpoint/runs/run=1/held=true"]


def test_ticket_context_includes_delayed_reads_and_evicts_expired_reads(spark, home):
    events_df = events(spark, "f1@10:00 f2@10:01 i1@10:06 / f3@10:05 f4@10:30")
    stream = run_stream(TicketContextStream, home, events_df)
    context_rows = collect_sorted_rows(
        stream.table.read(), "eid", "recent_reads", "first_eid", "last_eid"
    )
    assert context_rows == [("i1", 2, "f2", "f3")]
    assert collect_sorted_rows(stream.held(), "eid") == [("f4",)]


@pytest.mark.usefixtures("at_both_sizes")
def test_ticket_context_handles_duplicates_nulls_and_invalid_rows(spark, home):
    # Synthetic rows: a load with no valid actions, duplicates, nulls and a malformed timestamp.
    read_row = (1, 1, str(timestamp_at("10:00")), "me", None, "f")
    issue_row = (5, 2, str(timestamp_at("10:03")), "z", "t", "i")
    rows = [
        (0, 0, str(timestamp_at("09:00")), None, "a", "f"),
        *[read_row, issue_row] * 2,
        (2, 1, "?", "me", "a", "f"),
        (3, 2, str(timestamp_at("10:01")), "me", "b", "f"),
        (4, 2, str(timestamp_at("10:02")), "me", None, "i"),
        (6, 2, None, "me", "c", None),
    ]
    stream = run_stream(
        TicketContextStream, home, create_local_df(spark, rows, schemas.EVENT)
    )
    stream.settle()
    context_rows = collect_sorted_rows(
        stream.table.read(), "seq", "eid", "recent_reads", "first_eid", "last_eid"
    )
    assert context_rows == [(4, None, 3, None, "b"), (5, "t", 0, None, None)]
    progress_rows = collect_sorted_rows(
        stream.progress(), "run_no", "input_rows", "rejected", "max_action_time"
    )
    assert progress_rows[:3] == [
        (1, 1, 1, None),
        (2, 3, 1, timestamp_at("10:00")),
        (3, 5, 0, timestamp_at("10:03")),
    ]


def test_small_batch_is_counted_and_cached_in_one_pass(spark, home, executed_plans):
    run_stream(TicketContextStream, home, events(spark, "f1@10:00 i1@10:01 f2@10:30"))
    count_plan, processing_plan = (
        "\n".join(plan) for plan in executed_plans() if "RLIKE" in str(plan)
    )
    assert "InMemoryTableScan" in count_plan
    assert "Exchange" not in count_plan
    assert processing_plan.count("InMemoryTableScan") == 2


@pytest.mark.usefixtures("as_if_large")
def test_large_run_caches_state_and_unpersists_on_completion(spark, home, monkeypatch):
    original_advance = TicketContextStream.advance
    state_dfs = []
    was_cached = []

    def spy_advance(stream, state_df, actions_df, run):
        state_dfs.append(state_df)
        was_cached.append(state_df.storageLevel.useMemory)
        return original_advance(stream, state_df, actions_df, run)

    monkeypatch.setattr(TicketContextStream, "advance", spy_advance)
    run_stream(TicketContextStream, home, events(spark, "f1@10:00 / i1@10:01 f2@10:30"))
    assert was_cached == [False, True]
    assert not any(state_df.storageLevel.useMemory for state_df in state_dfs)


def create_failure_outcomes_table(spark, home, *event_times):
    table = AppendTable(home / "outcomes", schemas.OUTCOME)
    rows = [
        (timestamp_at(event_time), "f1", 0, 1, timestamp_at(event_time), "i1", "me", 0)
        for event_time in event_times
    ]
    table.append(create_local_df(spark, rows, schemas.OUTCOME), 0)
    return table


@pytest.mark.parametrize(
    ("kind", "rows"),
    [
        (TotalsFeed, 2),
        (ClosedWindowTotals, 1),
        (FailureAlerts, 6),
        (TopFailingArticles, 1),
    ],
)
def test_batch_write_is_idempotent_on_retry(spark, home, monkeypatch, kind, rows):
    outcomes_table = create_failure_outcomes_table(
        spark, home, "10:00", "10:01", "10:02", "12:00"
    )
    failing_stream = kind(home / "output", home / "checkpoint")
    inject_failure_after(monkeypatch, failing_stream, "store")
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        failing_stream.run_once(outcomes_table)

    restarted_stream = replace(failing_stream)
    restarted_stream.run_once(outcomes_table)
    assert restarted_stream.table.read().count() == rows


@pytest.mark.usefixtures("without_idle_batches")
def test_closed_windows_are_evicted_from_state(spark, home):
    stream = ClosedWindowTotals(home / "output", home / "checkpoint")
    stream.run_once(
        create_failure_outcomes_table(spark, home, "10:00", "10:55", "11:00", "12:00")
    )
    state_df = spark.read.format("statestore").load(stream.checkpoint.path)
    assert collect_sorted_rows(stream.table.read(), "window_start") == [
        (timestamp_at("10:00"),),
        (timestamp_at("10:55"),),
    ]
    assert collect_sorted_rows(state_df, "key.window.start") == [
        (timestamp_at("11:00"),),
        (timestamp_at("12:00"),),
    ]
