"""Tests for stored tables and the batch jobs that maintain them."""

import json
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from helpgauge import schemas
from helpgauge.jobs.history import (
    DROPPED_COUNTS_FILE,
    rebuild_actions,
    rebuild_outcomes,
    recover_late_actions,
)
from helpgauge.jobs.restatement import RestatementJob
from helpgauge.jobs.user_state import UserStateTable
from helpgauge.operators.actions import to_actions
from helpgauge.plans.history_sql import LAST_READ_VERDICTS, VERDICT_CHANGES
from helpgauge.sources.dataset import read_events
from helpgauge.sources.folders import Folder
from helpgauge.sources.tables import AppendTable, PartitionedTable
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.scenarios import (
    timestamp_at,
    events,
    create_local_df,
    inject_failure_after,
    verdicts_by_user,
)


def test_failed_append_commits_no_data(spark, home, tmp_path):
    table = AppendTable(home / "table", "id BIGINT")
    with pytest.raises(Exception, match="stopped by the test"):
        table.append(
            spark.range(9).filter("id < 8 OR raise_error('stopped by the test')"), 0
        )
    assert table.read().isEmpty()
    assert not list(tmp_path.glob("table/batch=*"))


def test_merge_rewrites_only_changed_partitions(spark, home):
    table = PartitionedTable(home / "table", "day INT, name STRING, value INT")

    def merge_rows(version, *rows):
        changes_df = create_local_df(spark, list(rows), table.schema)
        is_deleted = F.col("value") < 0
        table.merge(
            changes_df,
            version,
            key=["day", "name"],
            part_of=F.col("day"),
            deleted=is_deleted,
        )

    merge_rows(0, (1, None, 1), (1, "a", 1), (2, "a", 1), (3, "a", 1))
    merge_rows(1, (1, None, 2), (1, "b", 2), (2, "a", -1))
    merge_rows(1, (3, "a", 99))
    assert collect_sorted_rows(table.read()) == [
        (1, "a", 1),
        (1, "b", 2),
        (1, None, 2),
        (3, "a", 1),
    ]
    assert table.superseded() == [
        f"{table.folder.path}/part={day}/version=0" for day in (1, 2)
    ]


def test_merge_handles_empty_input_duplicates_and_null_keys(spark, home):
    table = PartitionedTable(home / "table", "day INT, name STRING")
    duplicates_df = create_local_df(
        spark, [(-1, None), (-1, None), (2, "a")], table.schema
    )
    for version, changes_df in enumerate(
        [table.read(), duplicates_df, duplicates_df.filter("day > 2")]
    ):
        table.merge(changes_df, version, key=["day", "name"], part_of=F.col("day"))
        assert table.last_merged() == version
    assert collect_sorted_rows(table.read()) == [(-1, None), (-1, None), (2, "a")]
    assert table.parts() == [-1, 2]
    assert table.superseded() == []


def test_merge_interrupted_between_partitions_completes_on_retry(
    spark, home, monkeypatch
):
    table = PartitionedTable(home / "table", "id BIGINT")
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        inject_failure_after(patch, Folder, "publish_as")
        table.merge(spark.range(3), 0, key=["id"], part_of=F.col("id"))
    table.merge(spark.range(3), 0, key=["id"], part_of=F.col("id"))
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]


def test_rebuild_replaces_outcomes(spark, home):
    rebuild_outcomes(events(spark, "f1@10:00"), home)
    table = rebuild_outcomes(events(spark, "f1@10:00 i1@10:01"), home)
    assert verdicts_by_user(table.read()) == {"me": "F(f1)"}
    assert table.superseded() == [f"{home.path}/version=0"]


def test_actions_are_partitioned_by_event_date(spark, home, tmp_path):
    rebuild_actions(events(spark, "f1@10:00"), home)
    assert [path.name for path in tmp_path.glob("*/event_date=*")] == [
        "event_date=2021-03-11"
    ]


@pytest.mark.parametrize("usable", ["", "f1@10:00"])
def test_dropped_reads_and_issues_are_counted(spark, home, usable):
    # Synthetic rows with a malformed timestamp, with and without a user ID.
    invalid_rows = [
        (7, 0, "?", "u", "a", "f"),
        (8, 0, "?", "", "a", "i"),
        (9, 0, "?", None, "a", "s"),
    ]
    events_df = events(spark, usable).union(
        create_local_df(spark, invalid_rows, schemas.EVENT)
    )
    [version] = rebuild_outcomes(events_df, home).versions()
    assert json.loads(version.read_note(DROPPED_COUNTS_FILE)) == {
        "no_user": 1,
        "bad_time": 1,
    }


def test_late_action_recovery_is_idempotent(spark, home):
    for _ in range(2):
        table = recover_late_actions(
            events(spark, "f1@10:10 / i1@10:05 i2@10:05:01"), home
        )
    assert collect_sorted_rows(table.read(), "eid", "seconds_late") == [("i1", 0)]


def test_restatement_logs_inserts_updates_and_deletes(spark, home):
    events_df = events(spark, "f1@10:00 z:f1@10:00 / i1@10:05 / f2@10:01")
    job = RestatementJob(home)
    job.catch_up(events_df)
    job.apply(events_df, 1)
    assert collect_sorted_rows(
        job.log.read(), "load_no", "seq", "change", "failed", "issue_seq"
    ) == [
        (0, 0, "insert", False, None),
        (0, 1, "insert", False, None),
        (1, 0, "update", True, 2),
        (2, 0, "delete", True, 2),
        (2, 3, "insert", True, 2),
    ]
    assert collect_sorted_rows(job.outcomes.read(), "seq", "failed") == [
        (1, False),
        (3, True),
    ]


def test_small_load_reads_and_rewrites_only_affected_partitions(
    spark, home, monkeypatch
):
    daily_rows = [
        (n, 0, f"2021-03-0{n} 10:00:00", "me", "a", "fi"[n % 2]) for n in range(1, 10)
    ]
    late_row = (99, 1, "2021-03-05 09:00:00", "me", "b", "f")
    job = RestatementJob(home)
    job.catch_up(create_local_df(spark, daily_rows, schemas.EVENT))
    monkeypatch.setattr(job.actions, "read", Mock(wraps=job.actions.read))
    job.catch_up(create_local_df(spark, [late_row], schemas.EVENT))

    [scanned_dates] = job.actions.read.call_args.args
    assert sorted(scanned_dates) == ["2021-03-04", "2021-03-05", "2021-03-06"]
    changes = collect_sorted_rows(job.log.read_batch(1), "seq", "change")
    assert changes == [(4, "delete"), (99, "insert")]
    assert len(job.outcomes.superseded()) == 1


def test_initial_loads_skip_history_lookup(spark, home, file_scans):
    RestatementJob(home).catch_up(events(spark, "f1@10:00 z:f1@10:00 / i1@10:05"))
    scanned_paths = file_scans()
    assert any(f"{home.path}/actions/" in path for path in scanned_paths)
    assert not any(f"{home.path}/active_days" in path for path in scanned_paths)


@pytest.mark.usefixtures("as_if_large")
def test_historical_partitions_are_not_rescanned_per_timeline_pass(
    spark, home, file_scans
):
    hot_key_rows = [
        (n, 0, f"2021-03-01 10:{n:02}:00", "me", "a", "f") for n in range(60)
    ]
    job = RestatementJob(home)
    job.catch_up(create_local_df(spark, hot_key_rows, schemas.EVENT))
    file_scans()
    next_day_row = (99, 1, "2021-03-02 09:00:00", "me", "b", "i")
    job.catch_up(create_local_df(spark, [next_day_row], schemas.EVENT))

    # One scan samples the skewed join keys, and the other reads the join input.
    assert sum(path.endswith("date=2021-03-01") for path in file_scans()) == 2
    assert collect_sorted_rows(job.log.read_batch(1), "seq", "change") == [
        (59, "update")
    ]


@pytest.mark.usefixtures("at_both_sizes")
def test_restatement_handles_duplicates_nulls_and_invalid_rows(spark, home):
    # Synthetic rows: a load with no valid actions, a duplicate read, nulls and a malformed timestamp.
    rows = [
        (0, 0, "2021-03-01 09:00:00", None, "a", "f"),
        (1, 1, "2021-03-01 23:59:00", "me", None, "f"),
        (1, 1, "2021-03-01 23:59:00", "me", None, "f"),
        (2, 2, "?", "me", "a", "i"),
        (3, 2, None, "me", "a", None),
        (4, 3, "2021-03-02 00:01:00", "me", None, "i"),
    ]
    events_df = create_local_df(spark, rows, schemas.EVENT)
    job = RestatementJob(home)
    for last_load_no in (-1, 0, 2, 3):
        job.catch_up(events_df.filter(F.col("load_no") <= last_load_no))
    assert collect_sorted_rows(
        job.log.read(), "load_no", "seq", "change", "eid", "failed"
    ) == [
        (1, 1, "insert", None, False),
        (3, 1, "update", None, True),
    ]
    assert collect_sorted_rows(job.outcomes.read(), "seq", "issue_seq") == [(1, 4)]


@pytest.mark.usefixtures("at_both_sizes")
def test_incremental_restatement_matches_reference_sql(spark, home, awkward_dir):
    events_df = read_events(spark, awkward_dir)
    job = RestatementJob(home)
    for last_load_no in (2, 8, 12):
        job.catch_up(events_df.filter(F.col("load_no") <= last_load_no))
    assert_matches_sql(job.log.read(), VERDICT_CHANGES, awkward_dir)
    outcomes_sql = f"SELECT seq, f_def_count = 1 AS failed FROM ({LAST_READ_VERDICTS})"
    assert_matches_sql(
        job.outcomes.read().select("seq", "failed"), outcomes_sql, awkward_dir
    )


def test_user_state_merge_is_idempotent(spark, home):
    seed_rows = [
        ("tied", "f0", "f", timestamp_at("10:00")),
        ("ahead", "i0", "i", timestamp_at("11:00")),
    ]
    actions_df = to_actions(
        events(spark, tied="i1@10:00", ahead="f1@10:00", new="f1@10:00 f2@10:00")
    )
    state_table = UserStateTable(home)
    for _ in range(2):
        state_table.seed(create_local_df(spark, seed_rows, schemas.USER_STATE))
        state_table.merge(actions_df)
        assert collect_sorted_rows(state_table.read()) == [
            ("ahead", "i0", "i", timestamp_at("11:00")),
            ("new", "f2", "f", timestamp_at("10:00")),
            ("tied", "i1", "i", timestamp_at("10:00")),
        ]
