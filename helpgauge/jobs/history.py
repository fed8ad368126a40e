"""Build tables from the full event history."""

import json

from pyspark.sql import DataFrame

from helpgauge import schemas
from helpgauge.functions.times import SECOND, elapsed_units, utc_date
from helpgauge.operators.actions import ObservedActions
from helpgauge.operators.verdicts import Reread, classify
from helpgauge.operators.watermarks import with_watermark
from helpgauge.rules import DEFAULT_RULES, Rules
from helpgauge.sources.folders import Folder
from helpgauge.sources.tables import AppendTable, SnapshotTable

READ_VERDICT_SCHEMA = f"seq BIGINT, {schemas.VERDICT}"
TYPED_ACTION_SCHEMA = "seq BIGINT, event_time TIMESTAMP, event_date DATE, uid STRING, eid STRING, type STRING"
LATE_ACTION_SCHEMA = (
    "seq BIGINT, load_no INT, uid STRING, eid STRING, type STRING, event_time TIMESTAMP, "
    "watermark TIMESTAMP, seconds_late BIGINT"
)

# Sidecar file of a rebuilt table, with the counts of dropped reads and issues by reason.
DROPPED_COUNTS_FILE = "_dropped.json"


def rebuild_outcomes(
    events: DataFrame,
    target: Folder,
    rules: Rules = DEFAULT_RULES,
    reread_policy: Reread = Reread.SUPERSEDE,
) -> SnapshotTable:
    """Overwrite `target` with the verdicts, and record the counts of invalid rows."""
    table = SnapshotTable(target, READ_VERDICT_SCHEMA)
    actions = ObservedActions(events)
    table.replace(classify(actions.rows, rules, reread_policy))
    _write_dropped_counts(actions, table)
    return table


def rebuild_actions(events: DataFrame, target: Folder) -> SnapshotTable:
    """Overwrite `target` with date-partitioned actions, and record the counts of invalid rows."""
    table = SnapshotTable(target, TYPED_ACTION_SCHEMA)
    actions = ObservedActions(events)
    dated_actions = actions.rows.withColumn("event_date", utc_date("event_time"))
    table.replace(dated_actions, partition_by="event_date")
    _write_dropped_counts(actions, table)
    return table


def recover_late_actions(
    events: DataFrame, target: Folder, rules: Rules = DEFAULT_RULES
) -> AppendTable:
    """Append the late actions dropped by the streaming jobs to a side table, once per load."""
    table = AppendTable(target, LATE_ACTION_SCHEMA)
    late_actions = with_watermark(events, rules).filter("late")
    table.append_loads(
        late_actions.withColumn(
            "seconds_late", elapsed_units("event_time", "watermark", SECOND)
        )
    )
    return table


def _write_dropped_counts(actions: ObservedActions, table: SnapshotTable) -> None:
    table.versions()[-1].write_note(
        DROPPED_COUNTS_FILE, json.dumps(actions.report_dropped())
    )
