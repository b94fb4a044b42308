"""Duplicate groups, survivor order and deduplication.

A row's group is the first present key among ``key_tiers`` (registration
number, else name), tagged with which tier it came from so a name never
matches a registration number.  Rows with no key are never collapsed.

``deduplicate`` is one ``row_number() == 1`` window over the group.  Spark
plans it with a partial ``WindowGroupLimit`` before the shuffle, so a hot key
(such as a placeholder number on a tenth of all rows) ships at most one row
per map task.  Keyless rows get a unique per-row group, so they pass the same
window untouched without a second scan of the input and without funnelling
into one NULL group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordforge import entity
from recordforge.functions.text import is_present
from recordforge.operators.ordered import rank_in_groups

KIND, VALUE, SOLO = "__key_kind", "__key_value", "__solo"
SCORE, NLEN = "__score", "__name_length"


def completeness_score(df: DataFrame, fields: Sequence[str] = entity.SCORE_FIELDS) -> Column:
    """Number of present fields: text non-NULL and non-empty, other types non-NULL."""
    terms = [
        is_present(F.col(c), isinstance(df.schema[c].dataType, T.StringType)).cast("int") for c in fields
    ]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def name_length(col: Column) -> Column:
    """Length in code points, 0 for NULL."""
    return F.coalesce(F.length(col), F.lit(0))


def survivor_order(
    df: DataFrame,
    score_fields: Sequence[str] = entity.SCORE_FIELDS,
    recency: str = "LastUpdate",
    name: str = entity.NAME,
    ident: str = entity.ID,
    tiebreak: Sequence[str] = (entity.SOURCE_FILE, entity.SOURCE_LINE),
    fields: Sequence[str] = entity.FIELDS,
) -> list[Column]:
    """Most complete first, then most recent, longest name, smallest id as text, then provenance.

    The business fields close the order so that rows without provenance still
    have a deterministic survivor; rows equal in all of these are exact copies.
    """
    order = [
        (F.col(SCORE) if SCORE in df.columns else completeness_score(df, score_fields)).desc(),
        F.col(recency).desc_nulls_last(),
        (F.col(NLEN) if NLEN in df.columns else name_length(F.col(name))).desc(),
        F.col(ident).asc_nulls_last(),
    ]
    order += [F.col(c).asc_nulls_last() for c in tiebreak if c in df.columns]
    order += [F.col(c).asc_nulls_last() for c in fields if c in df.columns]
    return order


def survivor_sort_key(df: DataFrame, fields: Sequence[str] = entity.FIELDS) -> Column:
    """A struct whose ascending order is the survivor order (best first)."""
    parts = [
        (-completeness_score(df)).alias("k_score"),
        F.col("LastUpdate").isNull().alias("k_upd_null"),
        (-F.unix_date(F.col("LastUpdate"))).alias("k_upd"),
        (-name_length(F.col(entity.NAME))).alias("k_len"),
        F.col(entity.ID).isNull().alias("k_id_null"),
        F.col(entity.ID).alias("k_id"),
    ]
    for c in (entity.SOURCE_FILE, entity.SOURCE_LINE, *fields):
        parts += [F.col(c).isNull().alias(f"k_{c}_null"), F.col(c).alias(f"k_{c}")]
    return F.struct(*parts)


def keep_last_order(
    received: str = entity.RECEIVED_AT, tiebreak: Sequence[str] = (entity.SOURCE_FILE, entity.SOURCE_LINE)
) -> list[Column]:
    """Latest arrival first, then the greatest file and line."""
    return [F.col(received).desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in tiebreak]]


def group_key(key_tiers: Sequence[tuple[str, str]] = entity.KEY_TIERS) -> tuple[Column, Column]:
    """(kind, value) of the first present key tier; both NULL when the row has no key."""
    kind = F.coalesce(*[F.when(F.col(c).isNotNull(), F.lit(k)) for k, c in key_tiers])
    value = F.coalesce(*[F.col(c) for _, c in key_tiers])
    return kind, value


def with_group(df: DataFrame, key_tiers: Sequence[tuple[str, str]] = entity.KEY_TIERS) -> DataFrame:
    """Add the group columns; keyless rows get a unique ``__solo`` id so each is its own group.

    The id comes from the row's position in its input partition, which a file
    scan (or ``sources.readers.spread``) reproduces exactly when a task is
    retried, so a keyless row keeps its group across retries.
    """
    kind, value = group_key(key_tiers)
    return df.withColumns({KIND: kind, VALUE: value}).withColumn(
        SOLO, F.when(F.col(KIND).isNull(), F.monotonically_increasing_id())
    )


def with_order_keys(df: DataFrame, score_fields: Sequence[str] = entity.SCORE_FIELDS) -> DataFrame:
    """Materialise the computed survivor keys, so a sort compares columns instead of
    re-evaluating the score on every comparison."""
    if NLEN in df.columns:
        return df
    return df.withColumns(
        {SCORE: completeness_score(df, score_fields), NLEN: name_length(F.col(entity.NAME))}
    )


def keep_best(df: DataFrame, partition: Sequence[Column | str], order: Sequence[Column]) -> DataFrame:
    """First row of each partition group by ``order``, whole and unchanged."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def _best_by_survivor_order(df: DataFrame, partition: Sequence[Column | str], order: Sequence[Column] | None) -> DataFrame:
    if order is not None:
        return keep_best(df, partition, order)
    keyed = with_order_keys(df)
    return keep_best(keyed, partition, survivor_order(keyed)).drop(SCORE, NLEN)


def dedup_exact(df: DataFrame, order: Sequence[Column] | None = None) -> DataFrame:
    """Best row per (registration number, name), among rows holding both."""
    sub = df.where(F.col(entity.REGISTRATION).isNotNull() & F.col(entity.NAME).isNotNull())
    return _best_by_survivor_order(sub, [entity.REGISTRATION, entity.NAME], order)


def dedup_by_key(df: DataFrame, order: Sequence[Column] | None = None) -> DataFrame:
    """Best row per registration number, whatever the name."""
    return _best_by_survivor_order(df.where(F.col(entity.REGISTRATION).isNotNull()), [entity.REGISTRATION], order)


def dedup_by_fallback_key(df: DataFrame, order: Sequence[Column] | None = None) -> DataFrame:
    """Best row per name among rows without a registration number."""
    sub = df.where(F.col(entity.REGISTRATION).isNull() & F.col(entity.NAME).isNotNull())
    return _best_by_survivor_order(sub, [entity.NAME], order)


def dedup_keep_keyless(df: DataFrame, key_tiers: Sequence[tuple[str, str]] = entity.KEY_TIERS) -> DataFrame:
    """Rows with no key at all, repeats included."""
    cond = F.lit(True)
    for _, c in key_tiers:
        cond = cond & F.col(c).isNull()
    return df.where(cond)


def deduplicate(
    df: DataFrame,
    order: Sequence[Column] | None = None,
    key_tiers: Sequence[tuple[str, str]] = entity.KEY_TIERS,
    within: Sequence[str] = (),
) -> DataFrame:
    """One best row per key group, plus every keyless row; one shuffle.

    Rows that differ in a column of ``within`` are never in one group.
    """
    grouped = with_group(df, key_tiers)
    return _best_by_survivor_order(grouped, [*within, KIND, VALUE, SOLO], order).drop(KIND, VALUE, SOLO)


def deduplicate_with_totals(
    df: DataFrame, totals: str, keep_last: bool = False, key_tiers: Sequence[tuple[str, str]] = entity.KEY_TIERS
) -> DataFrame:
    """What ``deduplicate`` keeps, with the struct of numbers ``totals`` summed over each row's whole group.

    The sums over the result are those over all rows of ``df``, so figures on
    the input need no second reading.  One aggregate does both: a row's sort
    keys and values form one struct, and the least (or last) of a group is its
    survivor.  All columns must be orderable.
    """
    columns = [c for c in df.columns if c != totals]
    if keep_last:
        order = (entity.RECEIVED_AT, entity.SOURCE_FILE, entity.SOURCE_LINE)
        best = F.max(F.struct(*order, *[c for c in columns if c not in order]))
    else:
        recency = F.col("LastUpdate")
        keys = [-completeness_score(df), recency.isNull(), -F.unix_date(recency), -name_length(F.col(entity.NAME))]
        order = [c for c in dict.fromkeys((entity.ID, entity.SOURCE_FILE, entity.SOURCE_LINE, *entity.FIELDS, *columns)) if c in columns]
        nulls_last = [k for c in order for k in (F.col(c).isNull().alias(f"__no_{c}"), F.col(c))]
        best = F.min(F.struct(*[k.alias(f"__{n}") for n, k in enumerate(keys)], *nulls_last))
    names = df.schema[totals].dataType.names
    sums = [F.sum(f"{totals}.{name}").alias(f"__sum_{name}") for name in names]
    groups = with_group(df, key_tiers).groupBy(KIND, VALUE, SOLO).agg(best.alias("__best"), *sums)
    return groups.select(*[F.col(f"__best.{c}") for c in columns], F.struct(*[F.col(f"__sum_{name}").alias(name) for name in names]).alias(totals))


def dedup_keep_last(df: DataFrame, key_tiers: Sequence[tuple[str, str]] = entity.KEY_TIERS) -> DataFrame:
    """Deduplicate keeping the most recently received row of each group."""
    return deduplicate(df, keep_last_order(), key_tiers)


def dedup_flagged(
    df: DataFrame,
    order: Sequence[Column] | None = None,
    key_tiers: Sequence[tuple[str, str]] = entity.KEY_TIERS,
) -> DataFrame:
    """Every row with ``key_kind``, ``key_value``, ``group_rank`` and ``is_survivor``.

    Ranks are computed with the skew-safe range scan, because a full rank
    cannot use the group limit that makes ``deduplicate`` cheap.
    """
    keyed = with_group(df, key_tiers) if order is not None else with_order_keys(with_group(df, key_tiers))
    order = order or survivor_order(keyed)
    ranked = rank_in_groups(keyed, [KIND, VALUE, SOLO], order, "group_rank").drop(SCORE, NLEN)
    return (
        ranked.withColumnsRenamed({KIND: "key_kind", VALUE: "key_value"})
        .withColumn("group_rank", F.col("group_rank").cast("int"))
        .withColumn("is_survivor", F.col("group_rank") == 1)
        .drop(SOLO)
    )


def select_survivors(df: DataFrame, survivors: DataFrame, ident: str = entity.ID) -> DataFrame:
    """Rows of ``df`` whose non-NULL id occurs among the survivors' ids, repeats kept."""
    ids = survivors.select(ident).where(F.col(ident).isNotNull())
    return df.join(ids, ident, "left_semi")


def sort_by_id(df: DataFrame, ident: str = entity.ID) -> DataFrame:
    """Number rows 1..n by id as text, NULL last, then file and line; skew-safe global position."""
    order = [F.col(ident).asc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in (entity.SOURCE_FILE, entity.SOURCE_LINE) if c in df.columns]
    return rank_in_groups(df, [], order, "position")


def group_counts(df: DataFrame, key_tiers: Sequence[tuple[str, str]] = entity.KEY_TIERS) -> DataFrame:
    """Per key kind: rows in, and rows out (groups, or every row for keyless rows).

    Counts distinct groups instead of running the window: the partial
    aggregation removes repeats of a hot key on the map side.
    """
    kind, value = group_key(key_tiers)
    kinds = [k for k, _ in key_tiers] + ["none"]
    per = (
        df.select(F.coalesce(kind, F.lit("none")).alias("key_kind"), value.alias("key_value"))
        .groupBy("key_kind", "key_value")
        .agg(F.count("*").alias("n"))
        .groupBy("key_kind")
        .agg(
            F.sum("n").alias("rows_in"),
            F.sum(F.when(F.col("key_kind") == "none", F.col("n")).otherwise(F.lit(1))).alias("rows_out"),
        )
    )
    all_kinds = df.sparkSession.createDataFrame([(k, i) for i, k in enumerate(kinds)], "key_kind string, ord int")
    return (
        all_kinds.join(per, "key_kind", "left")
        .select(
            "key_kind",
            F.coalesce(F.col("rows_in"), F.lit(0)).cast("bigint").alias("rows_in"),
            F.coalesce(F.col("rows_out"), F.lit(0)).cast("bigint").alias("rows_out"),
            "ord",
        )
        .withColumn("removed", F.col("rows_in") - F.col("rows_out"))
        .orderBy("ord")
        .drop("ord")
    )
