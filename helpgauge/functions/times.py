"""Event-time arithmetic, always in UTC regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from helpgauge.functions.columns import ColumnOrName, as_column, int_divide

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# The only accepted event time format: yyyy-MM-dd HH:mm:ss, from year 1 onwards.
_EVENT_TIME_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"

_EPOCH_NTZ_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for `window` and `withWatermark`."""
    return f"{to_micros(duration)} microseconds"


def timestamp_literal(epoch_micros: int | None) -> Column:
    """Create a timestamp literal from microseconds since the epoch."""
    return F.timestamp_micros(F.lit(epoch_micros).cast("long"))


def parse_event_time(text: ColumnOrName) -> Column:
    """Strictly parse `text` as a timestamp, returning null for other formats and invalid dates."""
    text = as_column(text)
    # Spark constant-folds this condition, so UTC sessions avoid parsing a time zone in every row.
    is_utc_session = F.current_timezone().isin("UTC", "Etc/UTC")
    utc_text = F.when(is_utc_session, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(_EVENT_TIME_PATTERN), utc_text.try_cast("timestamp_ltz"))


def shift_time(timestamp: ColumnOrName, offset: timedelta) -> Column:
    """Shift `timestamp` by `offset`, which may be negative."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def period_start(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Truncate `timestamp` to the start of its epoch-aligned period of length `duration`."""
    return F.timestamp_micros(_floor_epoch_micros(timestamp, duration))


def period_index(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the period containing `timestamp`: 0 at the epoch, negative before it."""
    return int_divide(_floor_epoch_micros(timestamp, duration), to_micros(duration))


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def elapsed_units(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Count whole units elapsed from `start` to `end`, e.g. 359 seconds is always five minutes."""
    return int_divide(micros_between(start, end), to_micros(unit))


def is_gap_less_than(
    start: ColumnOrName, end: ColumnOrName, threshold: timedelta
) -> Column:
    """Check whether the gap from `start` to `end` is below `threshold`. False if either is null."""
    return F.coalesce(micros_between(start, end) < to_micros(threshold), F.lit(False))


def from_utc_ntz(timestamp_ntz: ColumnOrName) -> Column:
    """Convert a timestamp without time zone to an instant, interpreting it as UTC."""
    since_epoch = as_column(timestamp_ntz) - F.expr(_EPOCH_NTZ_SQL)
    return F.timestamp_seconds(since_epoch.cast("decimal(18, 6)"))


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert `timestamp` to UTC wall-clock time, as a timestamp without time zone."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), F.expr(_EPOCH_NTZ_SQL)
    )


def _floor_epoch_micros(timestamp: ColumnOrName, duration: timedelta) -> Column:
    epoch_micros = F.unix_micros(timestamp)
    return epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(duration)))
