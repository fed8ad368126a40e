"""Test CSV ingestion from disk. All input lines, valid or malformed, are synthetic."""

import gzip

import pytest

from helpgauge import schemas
from helpgauge.sources import event_files
from helpgauge.sources.event_files import (
    HEADER,
    UNNUMBERED_EVENT_SCHEMA,
    event_table,
    load_event_files,
    load_unnumbered,
    numbered_lines,
    quarantine_table,
)
from helpgauge.sources.landing import LandingLoader
from helpgauge.sources.replay import write_deliveries
from helpgauge.sources.tables import AppendTable
from tests.comparison import collect_sorted_rows
from tests.scenarios import create_local_df

LINE = "2021-03-11 10:00:00,u1,f1,f"


def write(path, *lines, newline="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(newline.join([HEADER, *lines, ""]).encode())


def test_load_preserves_raw_field_values(home, tmp_path):
    write(
        tmp_path / "in.csv",
        ' t ,Ü,"a,b",f,extra',
        't,"",',
        "   ",
        HEADER,
        newline="\r\n",
    )
    load_event_files(home / "in.csv", home / "events")
    assert collect_sorted_rows(
        event_table(home / "events").read(), "line_no", "ts", "uid", "eid", "type"
    ) == [
        (2, " t ", "Ü", "a,b", "f"),
        (3, "t", None, None, None),
        (5, "ts", "uid", "eid", "type"),
    ]


def test_line_numbers_are_preserved_across_file_splits(configure, home, tmp_path):
    configure(
        {"spark.sql.files.maxPartitionBytes": 200, "spark.sql.files.openCostInBytes": 0}
    )
    files = {
        "a+b c.csv": [str(number) for number in range(150)],
        "b.csv": ["x"],
        "c.csv": [],
    }
    for name, lines in files.items():
        write(tmp_path / "in" / name, *lines)
    (tmp_path / "in" / "d.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\nzipped\n".encode())
    )
    expected = [
        (name, line_no, line)
        for name, lines in (files | {"d.csv.gz": ["zipped"]}).items()
        for line_no, line in enumerate([HEADER, *lines], start=1)
    ]
    with numbered_lines(home / "in", load_no=0, start=100) as lines:
        actual = collect_sorted_rows(lines, "seq", "file_name", "line_no", "line")
    assert actual == [(seq, *line) for seq, line in enumerate(expected, start=100)]


@pytest.mark.usefixtures("as_if_large")
def test_line_numbers_are_preserved_after_executor_loss(
    spark, configure, home, tmp_path
):
    write(tmp_path / "in.csv", *map(str, range(2, 200)))
    configure({"spark.sql.files.maxPartitionBytes": 200})
    with numbered_lines(home / "in.csv", load_no=0) as lines:
        # Simulate executor loss: cached blocks are dropped and a rescan splits the file differently.
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        configure({"spark.sql.files.maxPartitionBytes": 330})
        actual = collect_sorted_rows(lines, "line_no", "line")
    assert actual[1:] == [(line_no, str(line_no)) for line_no in range(2, 200)]


def test_recorded_lines_round_trip_through_chunked_files(spark, home):
    source_rows = [
        ("ü/1.csv", 3, line_no, f"line {line_no}") for line_no in range(1, 25)
    ]
    write_deliveries(
        create_local_df(spark, source_rows, schemas.FILE_LINE),
        home / "files",
        lines_per_piece=2,
    )
    with numbered_lines(home / "files" / "load_no=3", load_no=3) as lines:
        assert collect_sorted_rows(lines.drop("seq")) == source_rows


def test_load_unnumbered_drops_only_first_line_of_each_file(configure, home, tmp_path):
    configure(
        {"spark.sql.files.maxPartitionNum": 1, "spark.sql.files.openCostInBytes": 0}
    )
    write(tmp_path / "in" / "a.csv", "a", HEADER, "  ", "\t", newline="\r\n")
    write(tmp_path / "in" / "b.csv", "b" + "," * 30_000)
    write(tmp_path / "in" / "c.csv")
    (tmp_path / "in" / "d.csv").write_text("\nd\n")
    (tmp_path / "in" / "e.csv.gz").write_bytes(gzip.compress(f"{HEADER}\ne\n".encode()))
    for _ in range(2):
        load_unnumbered(home / "in", home / "events", 4)
    loaded = collect_sorted_rows(
        AppendTable(home / "events", UNNUMBERED_EVENT_SCHEMA).read(), "ts", "load_no"
    )
    assert loaded == [(ts, 4) for ts in ("\t", "a", "b", "d", "e", "ts")]


def test_load_unnumbered_keeps_first_line_of_later_splits_and_chunks(
    spark, home, monkeypatch
):
    monkeypatch.setitem(
        event_files._ONE_SPLIT_PER_TASK_CONF, "spark.sql.files.maxPartitionBytes", "40"
    )
    source_rows = [
        ("a.csv", 0, line_no, f"line {line_no:02}") for line_no in range(1, 30)
    ]
    write_deliveries(
        create_local_df(spark, source_rows, schemas.FILE_LINE),
        home / "files",
        lines_per_piece=12,
    )
    load_unnumbered(home / "files" / "load_no=0", home / "events")
    loaded = AppendTable(home / "events", UNNUMBERED_EVENT_SCHEMA).read()
    assert collect_sorted_rows(loaded, "ts") == [
        (line,) for *_, line in source_rows[1:]
    ]


def test_loading_is_idempotent_per_load_number_not_per_file(home, tmp_path):
    write(tmp_path / "in.csv", LINE)
    for load_no in (5, 5, None):
        load_event_files(home / "in.csv", home / "events", load_no)
    rows_by_seq = collect_sorted_rows(
        event_table(home / "events").read(), "seq", "load_no"
    )
    assert [load_no for _, load_no in rows_by_seq] == [5, 6]
    assert rows_by_seq[0][0] < rows_by_seq[1][0]
    with pytest.raises(ValueError, match="must come before"):
        load_event_files(home / "in.csv", home / "events", 4)


def test_valid_rows_are_loaded_and_malformed_rows_quarantined(home, tmp_path):
    write(tmp_path / "in.csv", LINE, "", "soon,u1,f1,f", f"{LINE},")
    load_event_files(home / "in.csv", home / "events", quarantine=home / "refused")
    assert collect_sorted_rows(event_table(home / "events").read(), "line_no") == [(2,)]
    assert collect_sorted_rows(quarantine_table(home / "refused").read()) == [
        ("in.csv", 0, 4, "soon,u1,f1,f", "bad_time"),
        ("in.csv", 0, 5, f"{LINE},", "field_count"),
    ]


def test_landing_load_retry_is_idempotent(home, tmp_path, monkeypatch):
    def failing_append(*_):
        raise RuntimeError("stopped by the test")

    write(tmp_path / "landing" / "load_no=0" / "a.csv", LINE, LINE)
    write(tmp_path / "landing" / "load_no=1" / "a.csv", LINE)
    failing_loader = LandingLoader(home / "events", home / "ledger")
    monkeypatch.setattr(failing_loader.ledger, "append", failing_append)
    with pytest.raises(RuntimeError, match="stopped by the test"):
        failing_loader.run_once(home / "landing")

    loader = LandingLoader(home / "events", home / "ledger")
    for _ in range(2):
        loader.run_once(home / "landing")
    assert collect_sorted_rows(loader.events.read(), "load_no", "line_no") == [
        (0, 2),
        (0, 3),
    ]
    assert collect_sorted_rows(loader.ledger.read()) == [
        ("a.csv", 0, 2, True, 0, 2),
        ("a.csv", 1, 1, False, 0, 0),
    ]
