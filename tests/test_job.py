"""End-to-end tests for incremental job runs and failure recovery."""

import pytest
from pyspark.errors import StreamingQueryException

from helpgauge import schemas
from helpgauge.functions.times import HOUR, SECOND
from helpgauge.sources.event_files import HEADER, event_table, load_event_files
from helpgauge.sources.tables import AppendTable
from helpgauge.streaming.classifiers import DeadlineClassifier, TimerClassifier
from helpgauge.streaming.feeds import TotalsFeed
from helpgauge.streaming.job import DeflectionJob
from helpgauge.streaming.live import LiveRun
from tests.comparison import collect_sorted_rows
from tests.scenarios import (
    timestamp_at,
    events,
    create_local_df,
    parse,
    inject_failure_after,
    verdicts_by_user,
)

MORNING_EVENTS = """
    u1:f1@10:00 u1:f2@10:01 u1:f3@10:02 u2:f1@10:00 u2:f2@10:01 u2:f3@10:02
    u3:f1@10:00 u3:f2@10:01 u3:f3@10:02 u6:x1@10:02
  / u1:i1@10:06 u2:i1@10:08 u4:f1@10:06 u4:f2@10:07 u4:i1@10:09 u5:f2@10:07 u5:f3@10:08 u6:f1@10:07
  / u5:i1@10:14 u1:y1@10:13
"""

# Synthetic invalid lines: bad timestamp, missing user, missing type, and wrong-case type.
INVALID_LINES = [
    "soon,u3,i1,i",
    "2021-03-11 10:03:00,,i1,i",
    "2021-03-11 10:03:00,u3,i1,",
    "2021-03-11 10:03:00,u3,f9,F",
]


def test_incremental_loads_with_restart_after_each(home, tmp_path):
    def run_job():
        job = DeflectionJob(home / "job", classifier=TimerClassifier, totals=TotalsFeed)
        job.run_once(event_table(home / "events"))
        return job

    for load_no in range(3):
        lines = [
            ",".join(fields)
            for load, *fields in parse(MORNING_EVENTS)
            if load == load_no
        ]
        (tmp_path / f"{load_no}.csv").write_text(
            "\n".join([HEADER, *lines, *INVALID_LINES, "\n"])
        )
        assert load_event_files(home / f"{load_no}.csv", home / "events") == load_no
        run_job()
    job = run_job()

    assert collect_sorted_rows(job.classifier.table.read().drop("carried")) == [
        (timestamp_at("10:02"), "f3", 0, 1, timestamp_at("10:06"), "i1", "u1", 1),
        (timestamp_at("10:02"), "f3", 1, 0, timestamp_at("10:02"), "f3", "u3", 1),
        (timestamp_at("10:02"), "f3", 1, 0, timestamp_at("10:08"), "i1", "u2", 1),
        (timestamp_at("10:07"), "f1", 1, 0, timestamp_at("10:07"), "f1", "u6", 2),
        (timestamp_at("10:07"), "f2", 0, 1, timestamp_at("10:09"), "i1", "u4", 1),
        (timestamp_at("10:08"), "f3", 1, 0, timestamp_at("10:14"), "i1", "u5", 2),
    ]
    assert collect_sorted_rows(job.feed.table.read()) == collect_sorted_rows(
        job.classifier.table.read().drop("carried")
    )
    assert collect_sorted_rows(job.totals.table.read().drop("run_no")) == [
        (1, timestamp_at("10:00"), timestamp_at("10:05"), "f3", 2, 1),
        (1, timestamp_at("10:05"), timestamp_at("10:10"), "f2", 0, 1),
        (2, timestamp_at("10:05"), timestamp_at("10:10"), "f1", 1, 0),
        (2, timestamp_at("10:05"), timestamp_at("10:10"), "f3", 1, 0),
    ]
    progress = collect_sorted_rows(
        job.classifier.progress(), "run_no", "input_rows", "rejected", "watermark"
    )
    assert progress[1:] == [
        (2, 12, 2, timestamp_at("09:57")),
        (3, 6, 2, timestamp_at("10:04")),
    ]


@pytest.mark.parametrize("classifier_step", ["advance", "_commit", "_store"])
def test_output_is_exactly_once_after_failure_in_each_stage(
    spark, home, monkeypatch, classifier_step
):
    events_df = events(
        spark, "a:f1@10:00 a:i1@10:01 b:f1@10:02 c:i2@10:07 / b:i3@10:03 c:f2@10:30"
    )
    table = AppendTable(home / "events", schemas.EVENT)
    job = DeflectionJob(home / "job")
    table.append(events_df.filter("load_no = 0"), 0)
    job.run_once(table)

    table.append(events_df.filter("load_no = 1"), 1)
    failure_points = [
        (job.classifier, classifier_step),
        (job.feed, "store"),
        (job.totals, "store"),
    ]
    for stage, method_name in failure_points:
        with monkeypatch.context() as patch:
            inject_failure_after(patch, stage, method_name)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                job.run_once(table)
    job = DeflectionJob(home / "job")
    job.run_once(table)
    job.finish()

    assert verdicts_by_user(job.feed.table.read()) == {
        "a": "F(f1)",
        "b": "F(f1)",
        "c": "S(f2)",
    }
    assert collect_sorted_rows(job.totals.table.read()) == [
        (timestamp_at("10:00"), timestamp_at("10:05"), "f1", 0, 2, 0, 1),
        (timestamp_at("10:30"), timestamp_at("10:35"), "f2", 1, 0, 1, 1),
    ]


def test_updated_totals_are_shuffled_only_on_write(spark, home, executed_plans):
    table = AppendTable(home / "events", schemas.EVENT)
    table.append(events(spark, "f1@10:00 i1@10:01 f2@10:30"), 0)
    job = DeflectionJob(home / "job")
    job.classifier.run_once(table)
    executed_plans()
    job.report()

    partition_lookup_plan, write_plan = (
        plan for plan in map(str, executed_plans()) if "TableScan" in plan
    )
    assert "Exchange" not in partition_lookup_plan
    assert "WriteFiles" in write_plan
    assert collect_sorted_rows(job.totals.current(), "eid", "failed_deflections") == [
        ("f1", 1)
    ]


def test_saved_state_is_imported_only_once(spark, home):
    saved_state = create_local_df(
        spark, [("me", "f1", "f", timestamp_at("10:00"))], schemas.USER_STATE
    )
    table = AppendTable(home / "events", schemas.EVENT)
    for load_no, scenario in enumerate(["i1@10:01", "i2@10:02"]):
        table.append(events(spark, scenario), load_no)
        classifier = TimerClassifier(home / "outcomes", home / "checkpoint")
        classifier.take_over(saved_state)
        classifier.run_once(table)
    assert collect_sorted_rows(
        classifier.table.read(), "eid", "current_eid", "carried"
    ) == [("f1", "i1", True)]


def test_backfill_keeps_only_pending_actions_in_state(spark, home):
    classifier = DeadlineClassifier(home / "outcomes", home / "checkpoint")
    for _ in range(2):
        classifier.backfill(events(spark, "f1@09:00 i1@09:01 f2@10:00"))
    assert verdicts_by_user(classifier.table.read()) == {"me": "F(f1)"}
    assert collect_sorted_rows(classifier.held(), "eid") == [("f2",)]


def test_empty_backfill_does_not_skip_loads(spark, home):
    classifier = DeadlineClassifier(home / "outcomes", home / "checkpoint")
    classifier.backfill(AppendTable(home / "events", schemas.EVENT).read())
    run = classifier.last_run()
    assert (run.run_no, run.input_rows, run.next_watermark, run.backlog_end) == (
        1,
        0,
        0,
        None,
    )


def test_stream_skips_backfilled_loads(spark, home):
    events_df = events(spark, "f1@10:00 / i1@10:01")
    table = AppendTable(home / "events", schemas.EVENT)
    table.append_loads(events_df)
    classifier = DeadlineClassifier(home / "outcomes", home / "checkpoint")
    classifier.backfill(table.read_batch(0))
    classifier.run_once(table)
    assert collect_sorted_rows(classifier.held(), "eid") == [("f1",), ("i1",)]


def test_live_run_flushes_pending_reads_only_after_idle_timeout(spark, home):
    table = AppendTable(home / "events", schemas.EVENT)
    table.append(events(spark, "f1@10:00"), 0)
    classifier = DeadlineClassifier(home / "outcomes", home / "checkpoint")

    with LiveRun(classifier, table, patience=HOUR, poll=SECOND / 20) as live_run:
        live_run.catch_up()
        assert not live_run.tick()
    assert classifier.table.read().isEmpty()

    with LiveRun(classifier, table, patience=0 * SECOND, poll=SECOND / 20) as live_run:
        assert live_run.tick()
        table.append(events(spark, "f2@11:00 i1@11:01 z:i2@11:10"), 1)
        live_run.catch_up()
    decisions = collect_sorted_rows(classifier.table.read(), "eid", "decided_by")
    assert decisions == [("f1", "silence"), ("f2", "issue")]


@pytest.mark.parametrize("giving_up", ["fall_silent", "settle"])
def test_read_older_than_evicted_issue_is_marked_late(
    spark, home, monkeypatch, giving_up
):
    events_df = events(spark, "i1@10:01 / f1@10:00 f2@10:07:01")
    table = AppendTable(home / "events", schemas.EVENT)
    classifier = DeadlineClassifier(
        home / "outcomes", home / "checkpoint", late=home / "late"
    )
    table.append(events_df.filter("load_no = 0"), 0)
    classifier.run_once(table)
    for _ in range(2):
        getattr(classifier, giving_up)()

    table.append(events_df.filter("load_no = 1"), 1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_after(patch, classifier, "_commit")
        classifier.run_once(table)
    classifier.run_once(table)
    assert collect_sorted_rows(classifier.late.read(), "eid") == [("f1",)]
    assert collect_sorted_rows(classifier.held(), "eid") == [("f2",)]


def test_current_totals_include_outcomes_emitted_on_finish(spark, home):
    table = AppendTable(home / "events", schemas.EVENT)
    pending_reads = {f"u{number}": f"f{number % 20}@10:04" for number in range(40)}
    early_reads = " ".join(f"e{number}:f{number}@10:00" for number in range(20))
    table.append(events(spark, f"{early_reads} i1@10:12", **pending_reads), 0)
    job = DeflectionJob(home / "job", totals=TotalsFeed)
    job.run_once(table)
    job.finish()
    assert (
        collect_sorted_rows(job.totals.current(), "successful_deflections", "updates")
        == [(3, 2)] * 20
    )


def test_empty_load_triggers_separate_run(spark, home):
    table = AppendTable(home / "events", schemas.EVENT)
    classifier = TimerClassifier(home / "outcomes", home / "checkpoint")
    events_df = events(spark, "a:f1@09:00 b:f1@09:01 b:i1@09:02")
    for load_no in (0, 7):
        table.append(events_df.filter(f"load_no = {load_no}"), load_no)
        classifier.run_once(table)
    assert collect_sorted_rows(classifier.table.read(), "uid", "load_no") == [
        ("a", 7),
        ("b", 0),
    ]
