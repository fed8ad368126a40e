"""Running columns that can be computed slice by slice, for `Timelines.with_running`."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RunningColumn(ABC):
    """A window function over `value` in all preceding or all following rows.

    In the methods, `col_name` is the column that holds `value`.
    """

    value: Column

    @abstractmethod
    def within(self, col_name: str, window: WindowSpec) -> Column:
        """Compute the partial result from the rows of one slice."""

    @abstractmethod
    def of_slice(self, col_name: str, sort_key: Column) -> Column:
        """Aggregate a whole slice, whose rows are ordered by `sort_key`, to a single value."""

    def from_other_slices(self, col_name: str, slice_window: WindowSpec) -> Column:
        """Compute the value carried into a slice from the aggregates of the other slices."""
        return self.within(col_name, slice_window)

    def combined(self, partial_col: str, carry_col: str) -> Column:
        """Combine the partial and carried values into the result over the whole timeline."""
        return F.coalesce(partial_col, carry_col)


class CumulativeSum(RunningColumn):
    """The sum of `value` over the current and all preceding rows. `value` must not be null."""

    def within(self, col_name: str, window: WindowSpec) -> Column:
        return F.sum(col_name).over(window.rowsBetween(Window.unboundedPreceding, 0))

    def of_slice(self, col_name: str, sort_key: Column) -> Column:
        return F.sum(col_name)

    def from_other_slices(self, col_name: str, slice_window: WindowSpec) -> Column:
        return F.sum(col_name).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combined(self, partial_col: str, carry_col: str) -> Column:
        return F.col(partial_col) + F.zeroifnull(carry_col)


class PreviousNonNull(RunningColumn):
    """The last non-null `value` before the current row."""

    def within(self, col_name: str, window: WindowSpec) -> Column:
        return F.expr(f"lag({col_name}) IGNORE NULLS").over(window)

    def of_slice(self, col_name: str, sort_key: Column) -> Column:
        return F.max_by(col_name, F.when(F.isnotnull(col_name), sort_key))


class NextNonNull(RunningColumn):
    """The first non-null `value` after the current row."""

    def within(self, col_name: str, window: WindowSpec) -> Column:
        return F.expr(f"lead({col_name}) IGNORE NULLS").over(window)

    def of_slice(self, col_name: str, sort_key: Column) -> Column:
        return F.min_by(col_name, F.when(F.isnotnull(col_name), sort_key))
