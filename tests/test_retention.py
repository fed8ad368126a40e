"""Tests for user erasure and event archiving, including recovery from interrupted runs."""

from datetime import UTC, datetime
from pathlib import Path

import pytest

from helpgauge import schemas
from helpgauge.cli import main
from helpgauge.jobs.archive import EventArchive, EventFeed
from helpgauge.jobs.erasure import UserErasureJob
from helpgauge.sources.folders import create_workspace
from tests.comparison import collect_sorted_rows
from tests.scenarios import timestamp_at, events, create_local_df, inject_failure_after

TABLES = "events", "outcomes", "state"


def create_populated_tables(home):
    """Return an erasure job over tables in which only user `stale` has been inactive since before noon."""
    spark = home.spark
    erasure_job = UserErasureJob(*(home / name for name in TABLES))
    erasure_job.events.replace(
        events(spark, stale="f1@11:59:59", paging="p1@12:00", filing="f1@09:00")
    )
    outcome_rows = [
        (timestamp_at("09:00"), "f1", 0, 1, timestamp_at("09:01"), "i1", "stale", 0),
        (timestamp_at("09:00"), "f1", 1, 0, timestamp_at("13:00"), "i2", "filing", 0),
    ]
    erasure_job.outcomes.replace(create_local_df(spark, outcome_rows, schemas.OUTCOME))
    state_rows = [("stale", "f1", "f", timestamp_at("08:00"))]
    erasure_job.user_state.replace(
        create_local_df(spark, state_rows, schemas.USER_STATE)
    )
    return erasure_job


def test_interrupted_erasure_resumes_and_removes_user_id_from_files(spark, monkeypatch):
    home = create_workspace(spark, "test")
    erasure_job = create_populated_tables(home)
    cutoff = timestamp_at("12:00").replace(tzinfo=UTC)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        inject_failure_after(patch, erasure_job.events, "replace")
        erasure_job.run(cutoff)
    assert collect_sorted_rows(erasure_job.run(cutoff)) == [
        ("faq_events", 0, 2, 0, 0, 2, 2),
        ("faq_outcomes", 0, 2, 1, 1, 2, 1),
        ("faq_user_state", None, 1, 1, 1, 0, 0),
    ]
    outcome_rows = collect_sorted_rows(
        erasure_job.outcomes.read(), "uid", "current_eid", "f_def_count"
    )
    assert outcome_rows == [("", None, 1), ("filing", "i2", 0)]
    assert not any(
        b"stale" in file.read_bytes() for file in Path(home.path).rglob("*.parquet")
    )


def test_erase_command_prints_superseded_versions(home, capsys):
    erasure_job = create_populated_tables(home)
    paths = [f"{home.path}/{name}" for name in TABLES]
    main(["erase", *paths, f"{home.path}/report", "--cutoff", "2021-03-11T12:00"])
    assert capsys.readouterr().out.split() == [f"{path}/version=0" for path in paths]
    assert collect_sorted_rows(erasure_job.events.read(), "uid") == [
        ("filing",),
        ("paging",),
    ]


def test_erasure_raises_on_missing_table(home):
    with pytest.raises(FileNotFoundError, match="version"):
        UserErasureJob(*(home / name for name in TABLES)).run(timestamp_at("12:00"))


def test_loads_are_archived_exactly_once_after_delivery(
    home, tmp_path, monkeypatch, capsys
):
    folders = [home / name for name in ("live", "archive", "delivered")]
    archive = EventArchive(*folders)
    feed = EventFeed(home / "delivered", home / "checkpoint")

    def append_load(load_no, day):
        row = (load_no, load_no, datetime(2021, 3, day), "?", "me", "f1", "f")
        archive.live.append(
            create_local_df(home.spark, [row], schemas.RECEIVED_EVENT), load_no
        )

    for load_no, day in enumerate([1, 1, 2]):
        append_load(load_no, day)
    archive.run_once()
    assert archive.table.read().isEmpty()

    feed.run_once(archive.live)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        inject_failure_after(patch, archive.live, "retire")
        archive.run_once()
    [first_day_file] = tmp_path.glob("archive/archive_date=2021-03-01/*/*.parquet")
    append_load(3, 3)
    feed.run_once(archive.live)
    main(["archive", *(folder.path for folder in folders)])

    assert collect_sorted_rows(archive.table.read(), "load_no", "archived_after") == [
        (0, 2),
        (1, 2),
        (2, 3),
    ]
    assert list(tmp_path.glob("archive/archive_date=2021-03-01/*/*.parquet")) == [
        first_day_file
    ]
    assert collect_sorted_rows(archive.live.read(), "load_no") == [(3,)]
    assert collect_sorted_rows(feed.table.read(), "seq") == [(0,), (1,), (2,), (3,)]
    assert capsys.readouterr().out.split() == [
        f"{home.path}/live/batch={batch_no}" for batch_no in range(3)
    ]
