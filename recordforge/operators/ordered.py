"""Skew-safe scans over sorted groups: positions, runs of equal rows, running distinct counts, and the greatest or least value on one side.

A window partitioned by the group key sends a whole group to one task, so a
placeholder key holding a third of all rows would stall the job.  These
operators sort globally by range instead, which splits any group, even one of
identical rows, and write the sorted rows once with the number of their range.
Built-in windows then work within (range, group), and one summary row for each
(range, group) carries the result across ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_GROUP, _TIE, _RANGE = "__group", "__tie", "__range"


def _sorted_ranges(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column]) -> DataFrame:
    group = F.to_json(F.struct(*[F.col(c) for c in group_cols])) if group_cols else F.lit("")
    keyed = df.withColumns({_GROUP: group, _TIE: F.monotonically_increasing_id()})
    return keyed.repartitionByRange(F.col(_GROUP), *order, F.col(_TIE)).withColumn(_RANGE, F.spark_partition_id()).checkpoint()


def _with_carry(ranges: DataFrame, summary: DataFrame, carry: Column, name: str) -> DataFrame:
    """Join each row to the carry of its (range, group); only groups that span ranges have one."""
    spans = F.count(F.lit(1)).over(Window.partitionBy(_GROUP)) > 1
    carries = summary.withColumns({name: carry, "__spans": spans}).where("__spans").select(_RANGE, _GROUP, name)
    return ranges.join(carries, [_RANGE, _GROUP], "left")


def rank_in_groups(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], out_col: str = "rank") -> DataFrame:
    """Add ``out_col``: 1, 2, 3 ... in ``order`` within each group of ``group_cols``.

    With no group columns the whole table is one group, so this is a global
    position.  Rows that tie on every order key take distinct positions in
    either order.
    """
    ranges = _sorted_ranges(df, group_cols, order)
    counts = ranges.groupBy(_RANGE, _GROUP).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(_GROUP).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    ranked = ranges.withColumn(out_col, F.row_number().over(Window.partitionBy(_RANGE, _GROUP).orderBy(*order, _TIE)))
    carried = _with_carry(ranked, counts, F.sum("__n").over(before), "__before")
    return carried.withColumn(out_col, F.col(out_col) + F.coalesce("__before", F.lit(0))).select(*df.columns, out_col)


def min_of_following(df: DataFrame, group_cols: Sequence[str], order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the minimum ``value_col`` over rows of the same group whose ``order_col`` is greater.

    NULL when no such row exists.  Rows are first reduced to one per
    (group, order value) by a partial aggregate, so copies collapse before the
    scan and every scanned key is unique; the answers join back null-safely.
    """
    keys = df.groupBy(*group_cols, order_col).agg(F.min(value_col).alias("__value"))
    ranges = _sorted_ranges(keys, group_cols, [F.col(order_col).asc()])
    least = ranges.groupBy(_RANGE, _GROUP).agg(F.min("__value").alias("__least"))
    later_ranges = Window.partitionBy(_GROUP).orderBy(_RANGE).rowsBetween(1, Window.unboundedFollowing)
    earlier_rows = Window.partitionBy(_RANGE, _GROUP).orderBy(F.col(order_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    local = ranges.withColumn(out_col, F.min("__value").over(earlier_rows))
    key_cols = (*group_cols, order_col)
    answers = _with_carry(local, least, F.min("__least").over(later_ranges), "__later").select(
        *[F.col(c).alias(f"__k_{c}") for c in key_cols], F.least(out_col, "__later").alias(out_col)
    )
    same = [df[c].eqNullSafe(answers[f"__k_{c}"]) for c in key_cols]
    return df.join(answers, same, "left").drop(*[f"__k_{c}" for c in key_cols])


def max_of_preceding(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the greatest non-NULL ``value_col`` over the rows before it, in ``order``, of the same group.

    NULL when there is none.  With a value that starts with its own time, this
    is an as-of join: each row gets the latest value that precedes it.
    """
    ranges = _sorted_ranges(df, group_cols, order)
    greatest = ranges.groupBy(_RANGE, _GROUP).agg(F.max(value_col).alias("__greatest"))
    earlier_ranges = Window.partitionBy(_GROUP).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    earlier_rows = Window.partitionBy(_RANGE, _GROUP).orderBy(*order, _TIE).rowsBetween(Window.unboundedPreceding, -1)
    local = ranges.withColumn(out_col, F.max(value_col).over(earlier_rows))
    carried = _with_carry(local, greatest, F.max("__greatest").over(earlier_ranges), "__earlier")
    return carried.withColumn(out_col, F.greatest(out_col, "__earlier")).select(*df.columns, out_col)


def distinct_so_far(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], sketch_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the HyperLogLog estimate of distinct values in ``sketch_col`` of this row and all before it in its group.

    NULL sketches hold no values.  The order must be unique in a group.
    """
    ranges = _sorted_ranges(df, group_cols, order)
    united = ranges.groupBy(_RANGE, _GROUP).agg(F.hll_union_agg(sketch_col).alias("__united"))
    earlier_ranges = Window.partitionBy(_GROUP).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    rows_so_far = Window.partitionBy(_RANGE, _GROUP).orderBy(*order, _TIE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranges.withColumn("__here", F.hll_union_agg(sketch_col).over(rows_so_far))
    carried = _with_carry(local, united, F.hll_union_agg("__united").over(earlier_ranges), "__earlier")
    both = F.coalesce(F.hll_union("__here", "__earlier"), "__here")
    return carried.withColumn(out_col, F.hll_sketch_estimate(both).cast("double")).select(*df.columns, out_col)


def runs_of_equal(df: DataFrame, group_cols: Sequence[str], order_col: str, value_cols: Sequence[str], end_col: str) -> DataFrame:
    """The first row of each run of equal ``value_cols`` within a group, in ascending ``order_col``.

    ``end_col`` is the ``order_col`` of the next run's first row, NULL for the
    last run.  NULLs equal each other.  ``order_col`` must be unique in a group.
    """
    ranges = _sorted_ranges(df, group_cols, [F.col(order_col).asc()])
    value = F.struct(*value_cols)
    by_range = Window.partitionBy(_GROUP).orderBy(_RANGE)
    here = Window.partitionBy(_RANGE, _GROUP).orderBy(order_col)
    last = ranges.groupBy(_RANGE, _GROUP).agg(F.max_by(value, order_col).alias("__last"))
    local = ranges.withColumn("__previous", F.lag(value).over(here))
    compared = _with_carry(local, last, F.lag("__last").over(by_range), "__before")
    previous = F.coalesce("__previous", "__before")
    starts = compared.where(previous.isNull() | ~previous.eqNullSafe(value)).drop("__previous", "__before")
    first = starts.groupBy(_RANGE, _GROUP).agg(F.min(order_col).alias("__first"))
    ended = starts.withColumn(end_col, F.lead(order_col).over(here))
    next_start = F.min("__first").over(by_range.rowsBetween(1, Window.unboundedFollowing))
    return _with_carry(ended, first, next_start, "__next").withColumn(end_col, F.coalesce(end_col, "__next")).select(*df.columns, end_col)
