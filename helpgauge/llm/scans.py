"""Prefix scans (running aggregates) over groups that are too large for one task."""

import operator
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


class ScanOperator(NamedTuple):
    """An associative operation for which 0 is the identity on the scanned values."""

    total: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = ScanOperator(F.sum, operator.add)
XOR = ScanOperator(F.bit_xor, lambda a, b: a.bitwiseXOR(b))
MAX = ScanOperator(F.max, F.greatest)


def with_exclusive_scan(
    df: DataFrame,
    scan_op: ScanOperator,
    values: Mapping[str, Column],
    *,
    group: Sequence[str],
    block: str,
    order: Sequence[str],
) -> DataFrame:
    """Add the aggregate of each of `values` over the group's preceding rows; 0 for the first row.

    Rows are ordered by `block`, then by `order`. Each window partition holds either one block's
    rows or one group's block totals, never a whole group. `group` and `block` must be non-null.
    """
    within_block = _preceding_rows_window([*group, block], order)
    across_blocks = _preceding_rows_window(group, [block])
    offset_names = {name: f"_{name}_carried" for name in values}
    block_offsets = (
        df.groupBy(*group, block)
        .agg(
            *(
                scan_op.total(values[name]).alias(offset_name)
                for name, offset_name in offset_names.items()
            )
        )
        .withColumns(
            {
                c: scan_op.total(F.col(c)).over(across_blocks)
                for c in offset_names.values()
            }
        )
    )
    running_totals = {
        name: scan_op.combine(
            F.zeroifnull(offset_names[name]),
            F.zeroifnull(scan_op.total(value).over(within_block)),
        )
        for name, value in values.items()
    }
    return (
        df.join(block_offsets, [*group, block])
        .withColumns(running_totals)
        .drop(*offset_names.values())
    )


def _preceding_rows_window(
    partition: Sequence[str], order: Sequence[str]
) -> WindowSpec:
    window = Window.partitionBy(*partition).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, -1)
