"""Operators over the registry table: repeated keys, integrity before a load,
repeated loads, change detection against a batch, and the merge (upsert).

Registry and batch rows are keyed like deduplication: the registration number
when present, else the name, tagged with which one it is.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordforge import entity

REG, NAME = "registration_number", "entity_name"


def registry_key(reg: str = REG, name: str = NAME) -> tuple[Column, Column]:
    kind = F.when(F.col(reg).isNotNull(), F.lit("registration")).when(F.col(name).isNotNull(), F.lit("name"))
    return kind, F.coalesce(F.col(reg), F.col(name))


def duplicate_keys(registry: DataFrame, key: str = REG) -> DataFrame:
    """Non-NULL keys held by two or more rows, with their row counts."""
    return (
        registry.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def preload_integrity(
    registry: DataFrame,
    batch: DataFrame,
    key: str = REG,
    required: Sequence[str] = ("entity_name", "entity_type"),
    limits: Sequence[tuple[str, int]] = entity.TARGET_LENGTHS,
) -> DataFrame:
    """Counts of rows that would break integrity if ``batch`` were appended to ``registry``."""
    cols = list(entity.TARGET_NAMES)
    union = registry.select(*cols).unionByName(batch.select(*cols))
    key_counts = union.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n"))
    overlong = F.lit(False)
    for c, n in limits:
        overlong = overlong | F.coalesce(F.length(F.col(c)) > F.lit(n), F.lit(False))
    null_req = F.lit(False)
    for c in required:
        null_req = null_req | F.col(c).isNull()
    repeated = key_counts.where(F.col("n") > 1).select(F.sum("n")).scalar()
    return union.agg(
        F.count("*").alias("total_rows"),
        F.count_if(null_req).alias("null_required_rows"),
        F.count_if(overlong).alias("overlong_rows"),
    ).select(
        "total_rows",
        F.coalesce(repeated, F.lit(0)).cast("bigint").alias("repeated_key_rows"),
        "null_required_rows",
        "overlong_rows",
    )


def repeated_loads(registry: DataFrame, id_col: str = "entity_id", columns: Sequence[str] = entity.TARGET_NAMES) -> DataFrame:
    """(entity_id, kept_entity_id) for rows repeating an earlier row in all business columns.

    The smallest id per repeat group comes from a partial aggregate; the
    null-safe join back lets adaptive execution split a hot repeat group.
    """
    cols = list(columns)
    kept = registry.groupBy(*cols).agg(F.min(id_col).alias("kept_entity_id"))
    cond = [registry[c].eqNullSafe(kept[c]) for c in cols]
    return (
        registry.join(kept, cond, "inner")
        .where(F.col(id_col) != F.col("kept_entity_id"))
        .select(registry[id_col].alias(id_col), "kept_entity_id")
    )


def change_detection(batch: DataFrame, registry: DataFrame, columns: Sequence[str] = entity.TARGET_NAMES) -> DataFrame:
    """Batch rows with ``change_kind``: new, unchanged or changed against the registry."""
    cols = list(columns)
    kind, value = registry_key()
    reg = registry.select(kind.alias("__kind"), value.alias("__value"), *cols)
    reg_keys = reg.select("__kind", "__value").distinct().withColumn("__matched", F.lit(True))
    reg_rows = reg.distinct().withColumn("__same", F.lit(True))
    b = batch.withColumns({"__kind": kind, "__value": value})
    with_keys = b.join(reg_keys, ["__kind", "__value"], "left")
    cond = [with_keys["__kind"] == reg_rows["__kind"], with_keys["__value"] == reg_rows["__value"]]
    cond += [with_keys[c].eqNullSafe(reg_rows[c]) for c in cols]
    joined = with_keys.join(reg_rows, cond, "left")
    change = (
        F.when(with_keys["__matched"].isNull(), F.lit("new"))
        .when(reg_rows["__same"], F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return joined.select(*[with_keys[c] for c in cols], change.alias("change_kind"))


def upsert(
    registry: DataFrame,
    batch: DataFrame,
    load_time: dt.datetime,
    id_col: str = "entity_id",
    time_col: str = "created_at",
    columns: Sequence[str] = entity.TARGET_NAMES,
) -> DataFrame:
    """The registry after merging ``batch``: matches updated in place, new keys inserted once.

    Batch keys are unique (one row per deduplicated group).  Registry rows
    join the batch by a left outer join, whose preserved side adaptive
    execution may split when one key is hot; inserts are the anti-join.
    """
    cols = list(columns)
    kind, value = registry_key()
    b = batch.select(
        kind.alias("__kind"),
        value.alias("__value"),
        *[F.col(c).alias(f"__new_{c}") for c in cols],
        F.lit(True).alias("__hit"),
    )
    r = registry.withColumns({"__kind": kind, "__value": value})
    merged = r.join(b, ["__kind", "__value"], "left")
    hit = F.coalesce(F.col("__hit"), F.lit(False))
    updated = merged.select(
        id_col,
        *[F.when(hit, F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c) for c in cols],
        time_col,
    )
    base = F.coalesce(registry.select(F.max(id_col)).scalar(), F.lit(0)).cast("bigint")
    inserts = (
        batch.withColumns({"__kind": kind, "__value": value})
        .join(r.select("__kind", "__value").where(F.col("__kind").isNotNull()).distinct(), ["__kind", "__value"], "left_anti")
        .select(
            (base + F.lit(1) + F.monotonically_increasing_id()).alias(id_col),
            *cols,
            F.lit(load_time).cast("timestamp").alias(time_col),
        )
    )
    return updated.unionByName(inserts)
