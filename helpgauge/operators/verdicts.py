"""Classify each article read as a successful or failed deflection based on the user's next action.

An issue before the deadline is a failed deflection. A later issue, or no further action, is a success.
The verdict is attributed to the read's article and event time, never to those of the issue.

The predicates in this module expect the `next_*` columns added by `with_next_action`.
They never evaluate to null.
"""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helpgauge.functions.times import MINUTE, SECOND, elapsed_units, is_gap_less_than
from helpgauge.operators.actions import ISSUE, READ, is_read
from helpgauge.operators.timelines import Timelines
from helpgauge.rules import DEFAULT_RULES, Rules


class Reread(StrEnum):
    """How to handle a read that is followed by another read from the same user."""

    SUPERSEDE = "supersede"
    """Drop the earlier read; only the last consecutive read is classified."""

    EXPIRE = "expire"
    """Count the earlier read as a success if its deadline passed first, as a live system would."""


def is_followed_by_issue() -> Column:
    return F.col("next_type").eqNullSafe(ISSUE)


def is_followed_by_read() -> Column:
    return F.col("next_type").eqNullSafe(READ)


def is_last_action() -> Column:
    return F.isnull("next_type")


def is_next_action_before_deadline(rules: Rules) -> Column:
    """Whether the next action comes before the deadline."""
    return is_gap_less_than("event_time", "next_event_time", rules.deadline)


def is_failed_deflection(rules: Rules) -> Column:
    """Whether a read is a failed deflection."""
    return is_followed_by_issue() & is_next_action_before_deadline(rules)


def is_classifiable(rules: Rules, reread: Reread) -> Column:
    """Whether a read is eligible for classification under the reread policy."""
    if Reread(reread) is Reread.SUPERSEDE:
        return ~is_followed_by_read()
    return ~(is_followed_by_read() & is_next_action_before_deadline(rules))


def gap_seconds() -> Column:
    return elapsed_units("event_time", "next_event_time", SECOND)


def gap_minutes() -> Column:
    return elapsed_units("event_time", "next_event_time", MINUTE)


def verdict_columns(is_failed: Column, cites_issue: Column) -> list[Column]:
    """Build a read's verdict columns. `current_*` come from the issue if `cites_issue`, else from the read."""
    event_time = F.col("event_time")
    eid = F.col("eid")
    current_event_time = F.when(cites_issue, F.col("next_event_time")).otherwise(
        event_time
    )
    current_eid = F.when(cites_issue, F.col("next_eid")).otherwise(eid)
    return [
        event_time,
        eid,
        (~is_failed).cast("int").alias("s_def_count"),
        is_failed.cast("int").alias("f_def_count"),
        current_event_time.alias("current_event_time"),
        current_eid.alias("current_eid"),
        F.col("uid"),
    ]


def with_next_action(
    actions: DataFrame,
    also: Sequence[str] = (),
    key: Sequence[str] = ("uid",),
    order: Sequence[str] = ("event_time", "seq"),
) -> DataFrame:
    """Add the next action's type, event time, ID and any columns listed in `also` to each action."""
    return (
        Timelines.of(actions, key, order)
        .with_next("type", "event_time", "eid", *also)
        .rows
    )


def classify(
    actions: DataFrame, rules: Rules = DEFAULT_RULES, reread: Reread = Reread.SUPERSEDE
) -> DataFrame:
    """Return one verdict per eligible read in a full history. A read with no next action is a success."""
    eligible_reads = with_next_action(actions).filter(
        is_read() & is_classifiable(rules, reread)
    )
    return eligible_reads.select(
        "seq",
        *verdict_columns(
            is_failed_deflection(rules), cites_issue=is_followed_by_issue()
        )
    )
