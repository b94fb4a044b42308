"""Reproducible shuffle into shards: a keyed permutation of global row numbers.

Rows are numbered in the order of their id.  A Feistel network over a grid of
a * b cells, the smallest near-square one that holds all row numbers, permutes
the numbers.  A number that lands outside the table walks on through the
permutation until it is inside again, so the result is a permutation of the
row numbers themselves.  A permuted number gives shard and slot by division.
Anyone who knows the row count and the seed can compute where a row went.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 6
#: Less than one cell in sqrt(rows) lies outside the table, so a longer walk has no chance to occur.
LONGEST_WALK = 64


def numbered(rows: DataFrame, id: str) -> DataFrame:
    """Add ``row_no`` (from 0, in the order of ``id``, NULL first) and ``n_rows``; ties are ordered by their contents.

    Rows are dealt out in ranges of id, written once, and counted for each
    range; only those counts are summed in order.
    """
    order = [F.col(id).asc_nulls_first(), F.xxhash64(*[F.col(c) for c in rows.columns])]
    ranges = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    counts = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(
        "_range",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"),
        F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("n_rows"),
    )
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.withColumn("_place", place).join(bases, "_range").select(
        *rows.columns, (F.col("_base") + F.col("_place") - 1).alias("row_no"), "n_rows"
    )


def _permuted_once(cell: Column, a: Column, b: Column, seed: int) -> Column:
    left, right = F.floor(cell / b), cell % b
    for k in range(ROUNDS):
        if k % 2 == 0:
            left = (left + F.pmod(F.xxhash64(right, F.lit(seed), F.lit(k)), a)) % a
        else:
            right = (right + F.pmod(F.xxhash64(left, F.lit(seed), F.lit(k)), b)) % b
    return left * b + right


def permuted(row_no: Column, n_rows: Column, seed: int) -> Column:
    """The place of each row number in a keyed permutation of 0 to ``n_rows`` - 1."""
    a = F.ceil(F.sqrt(n_rows.cast("double")))
    b = F.ceil(n_rows / a)

    def walk(cell: Column, _: Column) -> Column:
        return F.when((cell >= 0) & (cell < n_rows), cell).otherwise(_permuted_once(F.when(cell < 0, -cell - 1).otherwise(cell), a, b, seed))

    return F.aggregate(F.sequence(F.lit(0), F.lit(LONGEST_WALK)), (-row_no - 1).cast("bigint"), walk)


def assign_shards(rows: DataFrame, shards: int, seed: int = 0, id: str = "doc_id") -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, without gaps); shard sizes differ by one row at most.

    Where a row goes depends on the row count, the seed and the rank of its
    id.  Repeated rows and rows with a NULL id get places of their own.
    Columns named shard or slot are replaced.
    """
    own = rows.drop("shard", "slot", "row_no", "n_rows")
    place = permuted(F.col("row_no"), F.col("n_rows"), seed)
    return numbered(own, id).withColumn("_place", place).select(
        *own.columns, (F.col("_place") % shards).cast("int").alias("shard"), F.floor(F.col("_place") / shards).alias("slot")
    )
