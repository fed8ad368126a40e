"""Test helpers for building events from a shorthand notation and injecting mid-job failures.

`u1:f2@10:04` means user u1 reads f2 at 10:04 on `DAY`; the first letter of an ID is its type. The
user prefix is optional. A `/` starts the next load.
"""

from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from helpgauge import schemas
from tests.comparison import collect_sorted_rows

DAY = "2021-03-11"


def timestamp_at(time_of_day: str) -> datetime:
    return datetime.fromisoformat(f"{DAY} {time_of_day}")


def create_local_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a local DataFrame via Arrow, so Spark can read it without starting Python workers."""
    columns = schemas.column_names(schema)
    table = pa.table(
        {name: [row[index] for row in rows] for index, name in enumerate(columns)}
    )
    return spark.createDataFrame(table, schema)


def parse(script: str, default_user: str = "me") -> list[tuple]:
    """Parse event shorthand into `(load_no, ts, uid, eid, type)` tuples."""
    rows = []
    for load_no, load in enumerate(script.split("/")):
        for token in load.split():
            ids, _, time_of_day = token.partition("@")
            uid, _, eid = ids.rpartition(":")
            rows.append(
                (
                    load_no,
                    str(timestamp_at(time_of_day)),
                    uid or default_user,
                    eid,
                    eid[0],
                )
            )
    return rows


def events(spark: SparkSession, script: str = "", **scripts_by_user: str) -> DataFrame:
    scripts = {"me": script, **scripts_by_user}
    rows = [row for user, text in scripts.items() for row in parse(text, user)]
    return create_local_df(
        spark, [(seq, *row) for seq, row in enumerate(rows)], schemas.EVENT
    )


def verdicts_by_user(outcomes_df: DataFrame) -> dict[str, str]:
    """Return each user's verdicts in event-time order, formatted like `F(f1) S(f2)`."""
    verdicts: dict[str, list[str]] = {}
    for uid, _, eid, failed in collect_sorted_rows(
        outcomes_df, "uid", "event_time", "eid", "f_def_count"
    ):
        verdicts.setdefault(uid, []).append(f"{'F' if failed else 'S'}({eid})")
    return {uid: " ".join(user_verdicts) for uid, user_verdicts in verdicts.items()}


def inject_failure_after(
    monkeypatch: pytest.MonkeyPatch, target: object, method_name: str
) -> None:
    """Patch a method to raise after it completes, simulating a job interrupted at that point."""
    original = getattr(target, method_name)

    def call_then_raise(*args):
        original(*args)
        raise RuntimeError("stopped by the test")

    monkeypatch.setattr(target, method_name, call_then_raise)
