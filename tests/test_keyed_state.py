"""Test that the timer classifier exactly matches Spark's watermark, keyed state and timeouts."""

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from helpgauge import schemas
from helpgauge.operators.actions import to_actions
from helpgauge.plans.classifying import classify_event_stream
from helpgauge.sources.dataset import read_events
from helpgauge.sources.replay import replay_loads
from tests.comparison import collect_sorted_rows

VERDICT_SCHEMA = (
    "uid STRING, read_at BIGINT, eid STRING, f_def_count INT, decided_at BIGINT"
)


def classify_with_keyed_state(events):
    columns = schemas.column_names(VERDICT_SCHEMA)

    def update_user_state(key, batches, state):
        pending_read = state.get if state.exists else None
        verdicts = []
        if state.hasTimedOut:
            verdicts.append((*key, *pending_read, 0, pending_read[0]))
            pending_read = None
        else:
            for action in (
                pd.concat(batches).sort_values(["second", "seq"]).itertuples()
            ):
                if pending_read and action.type == "i":
                    failed = action.second < pending_read[0] + 360
                    verdicts.append((*key, *pending_read, int(failed), action.second))
                pending_read = (
                    (action.second, action.eid) if action.type == "f" else None
                )
        if pending_read:
            state.update(pending_read)
            state.setTimeoutTimestamp(state.getCurrentWatermarkMs() + 10_000)
        else:
            state.remove()
        if verdicts:
            yield pd.DataFrame(verdicts, columns=columns)

    return (
        to_actions(events)
        .withWatermark("event_time", "5 minutes")
        .withColumn("second", F.unix_seconds("event_time"))
        .groupBy("uid")
        .applyInPandasWithState(
            update_user_state,
            VERDICT_SCHEMA,
            "second BIGINT, eid STRING",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )


def test_timer_classifier_matches_keyed_state(spark, configure, home, awkward_dir):
    # Use one micro-batch per run and the same watermark for late-row filtering and timeouts.
    configure(
        {
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
            "spark.sql.streaming.statefulOperator.allowMultiple": "false",
        }
    )
    output_path = (home / "verdicts").path

    def run_stream(table):
        writer = classify_with_keyed_state(table.read_stream()).writeStream.format(
            "parquet"
        )
        writer = writer.options(
            path=output_path, checkpointLocation=(home / "checkpoint").path
        )
        writer.trigger(availableNow=True).start().awaitTermination()

    replay_loads(read_events(spark, awkward_dir), schemas.EVENT, run_stream)

    actual = classify_event_stream(spark, awkward_dir).select(
        "uid",
        F.unix_seconds("event_time").alias("read_at"),
        "eid",
        "f_def_count",
        F.unix_seconds("current_event_time").alias("decided_at"),
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        spark.read.parquet(output_path)
    )
