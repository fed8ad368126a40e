"""Ingestion queries: load CSV deliveries into the event table and parse them into typed actions."""

from pyspark.sql import DataFrame, SparkSession

from helpgauge.jobs.history import rebuild_actions
from helpgauge.reports.quality import find_future_dated_actions, validate_events
from helpgauge.sources.dataset import read_actions, read_events, read_file_lines
from helpgauge.sources.event_files import (
    UNNUMBERED_EVENT_SCHEMA,
    load_with_quarantine,
    load_unnumbered,
    quarantine_table,
)
from helpgauge.sources.folders import Folder, create_workspace
from helpgauge.sources.landing import LandingLoader
from helpgauge.sources.replay import replay_deliveries
from helpgauge.sources.tables import AppendTable


def ingest_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each load's CSV files to a raw event table and return the table.

    Each non-blank line after a file's first becomes a row with its first four fields and `load_no`.
    There is no validation or deduplication: missing fields are null, and a file delivered twice is
    loaded twice.
    """
    events_dir = create_workspace(spark, "events")

    def ingest_load(landing_dir: Folder, load_no: int) -> None:
        load_unnumbered(landing_dir / f"load_no={load_no}", events_dir, load_no)

    replay_deliveries(read_file_lines(spark, data_dir), ingest_load)
    return AppendTable(events_dir, UNNUMBERED_EVENT_SCHEMA).read()


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines and return the quarantined ones with their source and rejection reason.

    `reason` is the first match among `header` (a repeated header), `field_count`, `bad_time`,
    `no_user` and `no_type`. The raw line is preserved so it can be corrected and resubmitted.
    """
    workspace = create_workspace(spark, "quarantine")
    quarantine = quarantine_table(workspace / "quarantine")
    events = AppendTable(workspace / "events", UNNUMBERED_EVENT_SCHEMA)
    load_with_quarantine(read_file_lines(spark, data_dir), events, quarantine)
    return quarantine.read()


def ingest_new_files_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files, deduplicating by file name, and return the ledger of all deliveries.

    The ledger has one row per file and load, with the data line count, whether it was `loaded`, the
    first load containing that file name, and the number of rows added to the event table.
    """
    workspace = create_workspace(spark, "landing")
    loader = LandingLoader(workspace / "events", workspace / "ledger")
    replay_deliveries(
        read_file_lines(spark, data_dir), lambda folder, _: loader.run_once(folder)
    )
    return loader.ledger.read()


def event_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that the classifiers accept, ignore or reject, by load and reason.

    `ignored_type`, `no_user`, `bad_time` and `accepted` sum to `input_rows`. Two more columns count
    the accepted rows that have no id or duplicate an earlier event.
    """
    return validate_events(read_events(spark, data_dir))


def fast_clock_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find actions dated over a day after the rest of their load, which skew the watermark.

    `load_hour` is the last hour before a gap of over a day, searching forward from the load's
    median. `hours_ahead` is the action's offset from the start of that hour.
    """
    return find_future_dated_actions(read_actions(spark, data_dir))


def typed_action_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write reads and issues with parsed timestamps, partitioned by day, and return them.

    Downstream jobs can then skip parsing and read only the partitions they need. Ids are not
    trimmed or case-folded, and duplicate events are kept.
    """
    return rebuild_actions(
        read_events(spark, data_dir), create_workspace(spark, "actions")
    ).read()
