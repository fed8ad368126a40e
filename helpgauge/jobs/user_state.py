"""A stored table of each user's latest action."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpgauge import schemas
from helpgauge.sources.folders import Folder, materialize
from helpgauge.sources.tables import SnapshotTable


class UserStateTable(SnapshotTable):
    """A state table with one row per user. Merges are idempotent."""

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder, schemas.USER_STATE)

    def seed(self, initial_state: DataFrame) -> None:
        """Initialize the table from `initial_state`, unless it already has a version."""
        if not self.versions():
            self.replace(initial_state)

    def merge(self, actions: DataFrame) -> DataFrame:
        """Upsert `actions` and return the new state with each row's `change` type."""
        merged = materialize(merge_latest_actions(self.read(), actions))
        self.replace(merged)
        return merged


def merge_latest_actions(state: DataFrame, actions: DataFrame) -> DataFrame:
    """Merge `actions` into `state`, with a `change` of `inserted`, `updated` or `kept` per user.

    A single aggregation picks the latest of the existing row and the user's actions. The existing
    row is kept only if it is newer than all of them, so timestamps never move backwards.
    """
    candidates = state.withColumn("saved", F.lit(True)).unionByName(
        actions.select(
            "uid",
            F.col("eid").alias("prev_eid"),
            F.col("type").alias("prev_action_type"),
            F.col("event_time").alias("ts"),
            "seq",
            F.lit(False).alias("saved"),
        ),
        allowMissingColumns=True,
    )
    # Structs compare field by field, with nulls first; the existing row has a null `seq`.
    latest = F.max(F.struct("ts", "seq", "prev_eid", "prev_action_type", "saved"))
    change_type = F.when(latest["saved"], "kept").when(F.bool_or("saved"), "updated")
    return candidates.groupBy("uid").agg(
        *(latest[name].alias(name) for name in ("prev_eid", "prev_action_type", "ts")),
        change_type.otherwise("inserted").alias("change"),
    )
