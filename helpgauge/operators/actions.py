"""Extract actions from raw events: reads and issues with a user ID and a valid timestamp."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from helpgauge.functions.columns import evaluate_once, is_true
from helpgauge.functions.times import parse_event_time

logger = logging.getLogger(__name__)

# Values of the `type` column. Only reads and issues affect verdicts.
READ = "f"
ISSUE = "i"
SEARCH = "s"
PAGE = "p"
CHAT = "c"


def is_read() -> Column:
    return F.col("type") == READ


def is_issue() -> Column:
    return F.col("type") == ISSUE


def is_read_or_issue() -> Column:
    return F.col("type").isin(READ, ISSUE)


def has_user() -> Column:
    return F.col("uid") != ""


def filter_events_by_type(events: DataFrame, *event_types: str) -> DataFrame:
    """Keep events of the given types with a user and valid time; replace `ts` with `event_time`."""
    filtered_events = events.filter(F.col("type").isin(*event_types) & has_user())
    return _filter_valid_event_times(
        filtered_events.withColumn("event_time", evaluate_once(parse_event_time("ts")))
    )


def to_actions(events: DataFrame) -> DataFrame:
    return filter_events_by_type(events, READ, ISSUE)


def with_action_time(events: DataFrame) -> DataFrame:
    """Add an `event_time` column that is null if and only if the event is not an action."""
    action_time = F.when(is_read_or_issue() & has_user(), parse_event_time("ts"))
    return events.withColumn("event_time", evaluate_once(action_time))


def filter_reads_with_article(actions: DataFrame) -> DataFrame:
    """Return the reads with a non-null article ID."""
    return actions.filter(is_read() & F.isnotnull("eid"))


def drop_reads_without_article(actions: DataFrame) -> DataFrame:
    """Drop reads with a null article ID, keeping all issues, for article-level reports."""
    return actions.filter(is_issue() | F.isnotnull("eid"))


class ObservedActions:
    """Exposes the actions in `events` as `rows`, with metrics on dropped reads and issues.

    The metrics are collected by an `Observation` during the first job that reads `rows`.
    """

    def __init__(self, events: DataFrame) -> None:
        self._candidates = with_action_time(events.filter(is_read_or_issue()))
        self._counts = (
            F.count_if(~is_true(has_user())).alias("no_user"),
            F.count_if(has_user() & F.isnull("event_time")).alias("bad_time"),
        )
        self._observation = Observation()
        self.rows = _filter_valid_event_times(
            self._candidates.observe(self._observation, *self._counts)
        )

    def report_dropped(self) -> dict[str, int]:
        """Log and return dropped row counts by reason. Call only after a job has read `rows`."""
        try:
            counts = self._observation.get
        except Py4JJavaError:
            # Spark prunes stages that produce no rows, along with their observed metrics.
            counts = self._candidates.agg(*self._counts).first().asDict()
        logger.info("dropped reads and issues: %s", counts)
        return counts


def _filter_valid_event_times(events: DataFrame) -> DataFrame:
    return events.filter(F.isnotnull("event_time")).drop("ts")
