"""Data retention queries: erase personal data and archive old events to limit table size."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpgauge import schemas
from helpgauge.jobs.archive import EventArchive, EventFeed
from helpgauge.jobs.erasure import UserErasureJob
from helpgauge.sources.dataset import (
    read_events,
    read_outcomes,
    read_received_events,
    read_user_state,
)
from helpgauge.sources.folders import materialize, create_workspace
from helpgauge.sources.replay import arriving_loads

RETENTION_CUTOFF = datetime(2025, 9, 15, tzinfo=UTC)


def erase_inactive_users(
    spark: SparkSession, data_dir: str, cutoff: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Erase users inactive since `cutoff` from copies of the tables and return an audit report.

    Any valid timestamp in an event, a verdict or the saved state counts as activity. The report has
    one row per table and load, with the initial row count and the rows and users erased and
    remaining. Verdicts are anonymized rather than deleted to preserve their totals.
    """
    workspace = create_workspace(spark, "erasure")
    job = UserErasureJob(
        workspace / "events", workspace / "outcomes", workspace / "user_state"
    )
    job.events.replace(read_events(spark, data_dir))
    job.outcomes.replace(read_outcomes(spark, data_dir))
    job.user_state.replace(read_user_state(spark, data_dir))
    return job.run(cutoff)


def event_table_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive past days after each load while a stream consumes the table.

    Returns all live and archived events unchanged. Archived rows have their load's date as
    `archive_date` and the load after which they were moved as `archived_after`. `deliveries` counts
    how often the stream delivered each row, to verify that archiving caused no loss or duplicates.
    """
    workspace = create_workspace(spark, "archive")
    feed = EventFeed(workspace / "delivered", workspace / "checkpoint")
    received_events = read_received_events(spark, data_dir)
    with arriving_loads(received_events, schemas.RECEIVED_EVENT) as (live_table, loads):
        archive = EventArchive(live_table.folder, workspace / "archive", feed.output)
        for _ in loads:
            feed.run_once(live_table)
            archive.run_once()
        live_events = materialize(live_table.read())
    delivery_counts = (
        feed.table.read().groupBy("seq").agg(F.count("*").alias("deliveries"))
    )
    return (
        live_events.unionByName(archive.table.read(), allowMissingColumns=True)
        .join(delivery_counts, "seq", "left")
        .fillna(0, ["deliveries"])
    )
