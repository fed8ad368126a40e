"""Enforce a retention period on personal data without changing any totals."""

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helpgauge import schemas
from helpgauge.functions.columns import is_true
from helpgauge.functions.times import parse_event_time
from helpgauge.operators.actions import has_user
from helpgauge.operators.joins import join_counted, join_null_safe
from helpgauge.sources.folders import Folder, ScratchSpace, materialize
from helpgauge.sources.tables import SnapshotTable

_GROUP_KEYS = ("table_name", "load_no")


@dataclass(frozen=True)
class _ErasureTarget:
    """A table with personal data. Rows are redacted with `blanks`, or deleted if that is empty."""

    name: str
    table: SnapshotTable
    seen_at: Column
    blanks: dict[str, str | None]


class UserErasureJob:
    """Erases users who have been inactive since a cutoff from three stored tables.

    Their events and saved state are deleted. Their verdicts are kept, with the user and ticket ids
    redacted. Other users' rows are unchanged, so rerunning after a completed or interrupted run
    produces the same tables.

    Each table gets a new version. Erasure is complete only once the older versions are deleted:
    those written by this run are removed, and `superseded` lists any that still need cleanup.
    """

    def __init__(self, events: Folder, outcomes: Folder, user_state: Folder) -> None:
        self.events = SnapshotTable(events, schemas.EVENT)
        self.outcomes = SnapshotTable(outcomes, schemas.OUTCOME)
        self.user_state = SnapshotTable(user_state, schemas.USER_STATE)
        decided_at = F.greatest("event_time", "current_event_time")
        self._holdings = (
            _ErasureTarget("faq_events", self.events, parse_event_time("ts"), {}),
            _ErasureTarget(
                "faq_outcomes",
                self.outcomes,
                decided_at,
                {"uid": "", "current_eid": None},
            ),
            _ErasureTarget("faq_user_state", self.user_state, F.col("ts"), {}),
        )

    def run(self, cutoff: datetime) -> DataFrame:
        """Erase inactive users and count erased and remaining rows and users per table and load."""
        for target in self._holdings:
            if not target.table.versions():
                raise FileNotFoundError(
                    f"{target.table.folder.path} has no folder version=N"
                )
        with ScratchSpace(self.events.folder.spark) as scratch:
            users = scratch.store(self._users(cutoff))
            is_erased = F.col("erased")
            counts_before = scratch.store(
                _mark_users(self._traces(), users)
                .groupBy(*_GROUP_KEYS)
                .agg(
                    F.count("*").alias("rows_before"),
                    F.count_if(is_erased).alias("rows_erased"),
                    F.count_distinct(F.when(is_erased, F.col("user"))).alias(
                        "users_erased"
                    ),
                )
            )
            for target in self._holdings:
                _erase_users(target, users)
            counts_after = (
                self._traces()
                .groupBy(*_GROUP_KEYS)
                .agg(
                    F.count("*").alias("rows_after"),
                    F.count_distinct(F.when(has_user(), F.col("uid"))).alias(
                        "users_after"
                    ),
                )
            )
            report = join_null_safe(counts_before, counts_after, _GROUP_KEYS, "left")
            return materialize(report.fillna(0, ["rows_after", "users_after"]))

    def superseded(self) -> list[str]:
        """Return the paths of older table versions, which still contain erased users."""
        return [path for target in self._holdings for path in target.table.superseded()]

    def _traces(self) -> DataFrame:
        """Return the `uid` and `seen_at` of every row, unioned across all tables."""

        def read_activity(target: _ErasureTarget) -> DataFrame:
            has_load_no = "load_no" in target.table.columns
            return target.table.read().select(
                F.lit(target.name).alias("table_name"),
                (F.col("load_no") if has_load_no else F.lit(None).cast("int")).alias(
                    "load_no"
                ),
                "uid",
                target.seen_at.alias("seen_at"),
            )

        return reduce(DataFrame.union, map(read_activity, self._holdings))

    def _users(self, cutoff: datetime) -> DataFrame:
        """Compute each user's `erased` flag, keyed by hash to keep raw ids out of scratch files."""
        is_retained = is_true(F.col("seen_at") >= F.lit(cutoff)) | ~is_true(has_user())
        is_erased = (~F.bool_or(is_retained)).alias("erased")
        return (
            self._traces()
            .groupBy(_hash_user_id())
            .agg(is_erased, F.count("*").alias("n_rows"))
        )


def _hash_user_id() -> Column:
    return F.unhex(F.sha2(F.coalesce("uid", F.lit("")), 256)).alias("user")


def _mark_users(df: DataFrame, users: DataFrame) -> DataFrame:
    return join_counted(df.select("*", _hash_user_id()), users, ["user"])


def _erase_users(target: _ErasureTarget, users: DataFrame) -> None:
    df = _mark_users(target.table.read(), users)
    is_erased = F.col("erased")
    redacted_cols = {
        name: F.when(is_erased, value).otherwise(F.col(name))
        for name, value in target.blanks.items()
    }
    target.table.replace(
        df.withColumns(redacted_cols) if redacted_cols else df.filter(~is_erased)
    )
    for old_version in target.table.versions()[:-1]:
        old_version.discard()
