"""Streaming queries that deduplicate, sessionize and enrich actions."""

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from helpgauge import schemas
from helpgauge.sources.dataset import read_events
from helpgauge.sources.folders import create_workspace
from helpgauge.sources.replay import replay_loads
from helpgauge.streaming.action_stream import StatefulActionStream
from helpgauge.streaming.enrichment import (
    RepeatFilter,
    TicketContextStream,
    VisitStream,
)

_Stream = TypeVar("_Stream", StatefulActionStream, RepeatFilter)


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate actions within and across loads, keeping the load each first appeared in.

    The deduplication key is event time, user, id and type. Late actions are dropped.
    """
    return _replay_event_stream(RepeatFilter, spark, data_dir).table.read()


def stream_help_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize actions into help visits, emitting each after its inactivity timeout.

    A visit is a user's actions with gaps under 360 seconds; an out-of-order action can still extend
    a visit or merge two. Each row has the start and end times and the read and issue counts.
    """
    stream = _replay_event_stream(VisitStream, spark, data_dir)
    stream.settle()
    return stream.table.read()


def stream_ticket_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each issue with the user's recent reads, so support agents do not suggest them again.

    `recent_reads` counts the user's reads less than 360 seconds before the issue, and `first_eid`
    and `last_eid` identify the earliest and the latest of them.
    """
    stream = _replay_event_stream(TicketContextStream, spark, data_dir)
    stream.settle()
    issues = stream.table.read().drop("type")
    return issues.withColumnsRenamed({"eid": "issue_eid", "event_time": "issue_time"})


def _replay_event_stream(
    kind: type[_Stream], spark: SparkSession, data_dir: str
) -> _Stream:
    workspace = create_workspace(spark, "stream")
    stream = kind(workspace / "output", workspace / "checkpoint")
    replay_loads(read_events(spark, data_dir), schemas.EVENT, stream.run_once)
    return stream
