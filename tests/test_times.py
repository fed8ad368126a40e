"""Tests that event time parsing and arithmetic are independent of the session time zone."""

from datetime import date, datetime

import pytest

from helpgauge.functions.times import (
    HOUR,
    from_utc_ntz,
    parse_event_time,
    period_index,
    period_start,
    to_utc_ntz,
    utc_date,
)
from tests.awkward_data import INVALID_TIMESTAMPS
from tests.comparison import collect_sorted_rows
from tests.scenarios import create_local_df


@pytest.fixture(autouse=True, params=["UTC", "America/New_York"])
def time_zone(request, configure):
    configure({"spark.sql.session.timeZone": request.param})


def parse_timestamps(spark, *ts_strings):
    df = create_local_df(spark, [(ts,) for ts in ts_strings], "ts STRING")
    return df.select(parse_event_time("ts").alias("time"))


def test_valid_timestamps_parse_as_utc(spark):
    # The third timestamp falls in New York's daylight saving time gap.
    ts_strings = ["0001-01-01 00:00:00", "2024-02-29 23:59:59", "2025-03-09 02:30:00"]
    assert collect_sorted_rows(parse_timestamps(spark, *ts_strings)) == [
        (datetime.fromisoformat(ts),) for ts in ts_strings
    ]


def test_invalid_timestamps_parse_as_null(spark):
    assert set(collect_sorted_rows(parse_timestamps(spark, *INVALID_TIMESTAMPS))) == {
        (None,)
    }


def test_periods_are_epoch_aligned_including_before_1970(spark):
    periods_df = parse_timestamps(
        spark, "1969-12-31 23:59:59", "1970-01-01 00:00:00"
    ).select(
        period_index("time", HOUR).alias("number"),
        period_start("time", HOUR).alias("start"),
        utc_date("time").alias("day"),
    )
    assert collect_sorted_rows(periods_df) == [
        (-1, datetime(1969, 12, 31, 23), date(1969, 12, 31)),
        (0, datetime(1970, 1, 1), date(1970, 1, 1)),
    ]


def test_utc_ntz_conversion_round_trips(spark):
    ntz_col = to_utc_ntz("time")
    round_trip_df = parse_timestamps(spark, "2025-03-09 02:30:00").select(
        ntz_col.alias("reading"), from_utc_ntz(ntz_col).alias("time")
    )
    assert collect_sorted_rows(round_trip_df) == [(datetime(2025, 3, 9, 2, 30),) * 2]
