"""Tests for the command-line interface."""

import pytest

from helpgauge.cli import main
from helpgauge.jobs.restatement import RestatementJob
from helpgauge.plans.catalog import QUERIES
from helpgauge.streaming.job import DeflectionJob
from tests.comparison import collect_sorted_rows
from tests.scenarios import timestamp_at, verdicts_by_user
from tests.statements import REFERENCE_SQL_BY_QUERY

CSV = "ts,uid,eid,type\n2021-03-11 10:20:00,u1,f1,f\n2021-03-11 10:28:00,u1,i1,i\n"


@pytest.fixture
def events_path(home, tmp_path):
    (tmp_path / "in.csv").write_text(CSV)
    main(["load", f"{home.path}/in.csv", f"{home.path}/events"])
    return f"{home.path}/events"


def test_process_applies_threshold_delay_and_window_options(home, events_path, capsys):
    options = [
        "--threshold-minutes",
        "10",
        "--delay-minutes",
        "0",
        "--window-minutes",
        "60",
    ]
    main(["process", events_path, home.path, *options, "--show", "5"])
    totals_df = DeflectionJob(home).totals.table.read()
    assert collect_sorted_rows(totals_df) == [
        (timestamp_at("10:00"), timestamp_at("11:00"), "f1", 0, 1, 0, 0)
    ]
    stdout = capsys.readouterr().out
    assert "2021-03-11 10:28:00" in stdout
    assert "2021-03-11 11:00:00" in stdout


def test_watch_reports_outcomes_after_idle_timeout(home, events_path, monkeypatch):
    original_report = DeflectionJob.report

    def report_then_interrupt(job):
        original_report(job)
        raise KeyboardInterrupt

    monkeypatch.setattr(DeflectionJob, "report", report_then_interrupt)
    with pytest.raises(KeyboardInterrupt):
        main(["watch", events_path, home.path, "--patience-minutes", "0"])
    assert verdicts_by_user(DeflectionJob(home).feed.table.read()) == {"u1": "S(f1)"}
    assert not home.spark.streams.active


def test_batch_jobs_read_loaded_table(spark, home, events_path):
    main(["rebuild", events_path, f"{home.path}/rebuilt"])
    main(["restate", events_path, f"{home.path}/restated", "--threshold-minutes", "8"])
    assert verdicts_by_user(spark.read.parquet(f"{home.path}/rebuilt")) == {
        "u1": "S(f1)"
    }
    assert collect_sorted_rows(
        RestatementJob(home / "restated").outcomes.read(), "failed"
    ) == [(True,)]


def test_query_writes_parquet_output(spark, home, awkward_dir):
    main(
        [
            "query",
            "watermark_delay_sweep",
            awkward_dir,
            "--output",
            f"{home.path}/result",
        ]
    )
    assert spark.read.parquet(f"{home.path}/result").count() == 7


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(QUERIES) <= set(capsys.readouterr().out.splitlines())
    assert set(REFERENCE_SQL_BY_QUERY) <= set(QUERIES.values())
