"""Mapping validated rows onto the registry table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordforge import entity
from recordforge.functions.dates import parse_date


def map_to_target(
    flagged: DataFrame,
    columns: Sequence[tuple[str, str]] = entity.TARGET_COLUMNS,
    verdict: str | None = "is_valid",
) -> DataFrame:
    """Keep valid rows and rename the business fields to registry names."""
    rows = flagged.where(F.col(verdict)) if verdict else flagged
    return rows.select(*[F.col(src).alias(dst) for src, dst in columns])


def select_final(
    df: DataFrame,
    order: Sequence[str] = entity.TARGET_NAMES,
    not_null: Sequence[str] = entity.TARGET_NOT_NULL,
) -> DataFrame:
    """Fix the registry column order and drop rows missing a NOT NULL column."""
    return df.select(*order).dropna(subset=list(not_null))


def strict_bigint(col: Column) -> Column:
    """Base-10 integer text (optional sign, digits only) that fits 64 bits, else NULL."""
    return F.when(col.rlike(r"^[+-]?[0-9]+\z"), col.try_cast("bigint"))


def cast_to_target(trimmed: DataFrame) -> DataFrame:
    """Registry types from trimmed raw text; anything unreadable becomes NULL, nothing is guessed."""
    iso = ["yyyy-M-d"]
    cols = [strict_bigint(F.col(entity.ID)).alias("entity_id")]
    for src, dst in entity.TARGET_COLUMNS:
        if src in entity.DATE_FIELDS:
            cols.append(parse_date(F.col(src), iso).alias(dst))
        else:
            cols.append(F.col(src).alias(dst))
    return trimmed.select(*cols)


def add_load_columns(
    df: DataFrame,
    load_time: dt.datetime,
    registry: DataFrame | None = None,
    id_col: str = "entity_id",
    time_col: str = "created_at",
) -> DataFrame:
    """Add a surrogate id and the run's load time.

    Ids are ``monotonically_increasing_id`` shifted past the largest id in
    ``registry`` (a scalar subquery, not a driver round trip), so they are
    unique and never collide with existing rows; they are not dense.
    """
    base = F.lit(0).cast("bigint")
    if registry is not None:
        base = F.coalesce(registry.select(F.max(id_col)).scalar(), F.lit(0)).cast("bigint")
    return df.withColumns(
        {id_col: base + F.lit(1) + F.monotonically_increasing_id(), time_col: F.lit(load_time).cast("timestamp")}
    )
