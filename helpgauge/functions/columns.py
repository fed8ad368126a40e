"""General column helpers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(value: Column) -> Column:
    """Wrap `value` so that Spark evaluates it only once per row.

    Spark inlines a plain projection into every filter on it, which doubles the cost of parsing.
    A generator prevents that, while filters on other columns are still pushed down.
    """
    return F.explode(F.array(value))


def int_divide(dividend: ColumnOrName, divisor: int) -> Column:
    """Integer division, rounding towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def hash_bucket(columns: Sequence[ColumnOrName], num_buckets: Column | int) -> Column:
    """Hash `columns` uniformly into [0, `num_buckets`). Deterministic across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets))


def is_true(condition: Column) -> Column:
    """Return `condition`, treating null as false."""
    return condition.eqNullSafe(True)


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum `value` over the rows of a group that match `condition`, or return 0 if none match."""
    return F.sum(F.when(condition, as_column(value)).otherwise(0))
