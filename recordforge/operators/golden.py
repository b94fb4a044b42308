"""Golden records: the best row of each duplicate group, with its gaps filled from the group's other rows.

Each field takes its value from the first row, in survivor order, that has one.
That row is also the first of all rows filling the same set of fields, so the
best row of each set is all that is needed of a group.  These few are picked by
a ``row_number() == 1`` window, which Spark limits before the shuffle: a group
with very many rows ships a handful of them per map task and fills no task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordforge import entity
from recordforge.functions.text import is_present
from recordforge.operators.dedup import KIND, SOLO, VALUE, keep_best, survivor_order, with_group, with_order_keys

_HOLDS = "__holds"


def golden_records(
    df: DataFrame,
    fields: Sequence[str] = entity.SCORE_FIELDS,
    key_tiers: Sequence[tuple[str, str]] = entity.KEY_TIERS,
    origin: Sequence[str] = (entity.SOURCE_FILE, entity.SOURCE_LINE),
) -> DataFrame:
    """One row for each row of ``deduplicate``, with ``fields`` filled from the whole group.

    A field that no row of the group has is NULL; the other columns are the
    survivor's.  Adds ``key_kind``, ``key_value``, ``group_rows`` (rows in the
    group, repeats included) and ``filled``: for every value that the survivor
    lacked, its field, the value as text and the ``origin`` columns of its row.
    A row without a key is its own group.
    """

    def present(c: str) -> Column:
        return is_present(F.col(c), isinstance(df.schema[c].dataType, T.StringType))

    holds = F.concat(*[F.when(present(c), "1").otherwise("0") for c in fields])
    keyed = with_order_keys(with_group(df, key_tiers)).withColumn(_HOLDS, holds)
    order = survivor_order(keyed)
    best = keep_best(keyed, [KIND, VALUE, SOLO, _HOLDS], order)

    group = Window.partitionBy(KIND, VALUE, SOLO).orderBy(*order)
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    donors = {
        f"__from_{c}": F.first(F.when(present(c), F.struct(F.col(c).alias("value"), *origin)), ignorenulls=True).over(whole) for c in fields
    }
    survivors = best.select("*", F.row_number().over(group).alias("__rank"), *[d.alias(k) for k, d in donors.items()]).where("__rank = 1")

    filled = F.array_compact(
        F.array(
            *[
                F.when(
                    ~present(c) & F.col(f"__from_{c}").isNotNull(),
                    F.struct(F.lit(c).alias("field"), F.col(f"__from_{c}.value").cast("string").alias("value"), *[F.col(f"__from_{c}.{o}") for o in origin]),
                )
                for c in fields
            ]
        )
    )
    sizes = keyed.where(F.col(KIND).isNotNull()).groupBy(KIND, VALUE).agg(F.count(F.lit(1)).alias("group_rows"))
    out = survivors.withColumn("filled", filled).join(sizes, [KIND, VALUE], "left")
    values = [F.col(f"__from_{c}.value").alias(c) if c in fields else F.col(c) for c in df.columns]
    return out.select(
        *values, F.col(KIND).alias("key_kind"), F.col(VALUE).alias("key_value"), F.coalesce("group_rows", F.lit(1)).cast("bigint").alias("group_rows"), "filled"
    )


def filled_values(golden: DataFrame) -> DataFrame:
    """One row for every value that a golden record took from another row than its survivor."""
    return golden.select("key_kind", "key_value", F.explode("filled").alias("f")).select("key_kind", "key_value", "f.*")
