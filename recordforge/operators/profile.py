"""Steward-facing profiles: frequent values, distinct counts, length quantiles, hot keys,
values no lookup knows, dates no format reads, keys spread over files, and late rows.

Profiles over many columns unpivot the columns into (column_name, value) in the
same stage as the partial aggregation, so the input is read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordforge import entity
from recordforge.functions.dates import parse_date
from recordforge.operators.ordered import distinct_so_far, min_of_following


def _stack(df: DataFrame, columns: Sequence[str], name: str = "column_name", value: str = "value") -> DataFrame:
    return df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias(value)) for c in columns])).alias(
            "__kv"
        )
    ).select(f"__kv.{name}", f"__kv.{value}")


def top_values(df: DataFrame, columns: Sequence[str] = entity.FIELDS, k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-NULL values per column; ties go to the smaller value.

    The ``row_number() <= k`` filter is planned as a partial group limit before
    the shuffle, so each map task ships at most ``k`` rows per column.
    """
    counts = _stack(df, columns).where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count("*").alias("rows")
    )
    w = Window.partitionBy("column_name").orderBy(F.desc("rows"), F.asc("value"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("column_name", F.col("rank").cast("int"), "value", "rows")
    )


def approx_distinct_profile(df: DataFrame, columns: Sequence[str] = entity.FIELDS, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct-count estimates for every column, in one pass."""
    wide = df.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in columns])
    return wide.unpivot([], list(columns), "column_name", "approx_distinct").select(
        "column_name", F.col("approx_distinct").cast("double")
    )


def field_length_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """p50, p90, p99 (approximate, rank error 1/accuracy) and exact max of character lengths."""
    aggs = []
    for c in columns:
        n = F.length(F.col(c))
        aggs.append(F.struct(F.percentile_approx(n, list(probs), accuracy).alias("q"), F.max(n).alias("mx")).alias(c))
    wide = df.agg(*aggs)
    long = wide.unpivot([], list(columns), "column_name", "s")
    return long.select(
        "column_name",
        F.col("s.q")[0].cast("int").alias("p50"),
        F.col("s.q")[1].cast("int").alias("p90"),
        F.col("s.q")[2].cast("int").alias("p99"),
        F.col("s.mx").cast("int").alias("max_length"),
    )


def hot_keys(df: DataFrame, key: str = entity.REGISTRATION, min_share: float = 0.01) -> DataFrame:
    """Non-NULL keys held by more than ``min_share`` of all rows, with counts and share."""
    total = df.select(F.count("*")).scalar()
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("rows"))
    return counts.where(F.col("rows") > total * F.lit(min_share)).select(
        key, "rows", (F.col("rows") / total.cast("double")).alias("share")
    )


def unmapped_values(
    trimmed: DataFrame,
    value_map: DataFrame,
    steps: Sequence[tuple[str, str, str]] = entity.LOOKUP_STEPS,
) -> DataFrame:
    """(field, value, rows): source values no alias of the field matches, ignoring case.

    All fields are stacked in one scan, and counts are aggregated before the
    anti-join, so only distinct values meet the lookup.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(s).alias("value")) for f, s, _ in steps]))
    counts = (
        trimmed.select(pairs.alias("p"))
        .where("p.value is not null")
        .groupBy(F.col("p.field").alias("field"), F.col("p.value").alias("value"))
        .agg(F.count("*").alias("rows"))
    )
    keys = value_map.select(F.col("field").alias("__field"), F.upper("alias").alias("__key"))
    return counts.join(keys, (F.col("field") == F.col("__field")) & (F.upper("value") == F.col("__key")), "left_anti")


def unparsed_dates(trimmed: DataFrame, formats: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """(field, value, rows): non-NULL date texts that no accepted format reads."""
    formats = formats or {
        "IncorporationDate": entity.INCORPORATION_FORMATS_MONTH_FIRST,
        "LastUpdate": entity.LAST_UPDATE_FORMATS,
    }
    stacked = _stack(trimmed, list(formats), "field", "value").where(F.col("value").isNotNull())
    counts = stacked.groupBy("field", "value").agg(F.count("*").alias("rows"))
    parsed = None
    for field, fmts in formats.items():
        p = F.when(F.col("field") == field, parse_date(F.col("value"), fmts))
        parsed = p if parsed is None else F.coalesce(parsed, p)
    return counts.where(parsed.isNull()).select("field", "value", "rows")


def cross_file_keys(df: DataFrame, key: str = entity.REGISTRATION, file_col: str = entity.SOURCE_FILE) -> DataFrame:
    """Keys found in two or more files: distinct files and rows holding the key.

    Pre-aggregates per (key, file) so a hot key reaches the second aggregation
    as one row per file.
    """
    per_file = df.where(F.col(key).isNotNull()).groupBy(key, file_col).agg(F.count("*").alias("n"))
    return (
        per_file.groupBy(key)
        .agg(F.count("*").alias("files"), F.sum("n").alias("rows"))
        .where(F.col("files") >= 2)
        .select(key, F.col("files").cast("bigint"), F.col("rows").cast("bigint"))
    )


def late_rows(
    df: DataFrame,
    file_col: str = entity.SOURCE_FILE,
    line_col: str = entity.SOURCE_LINE,
    time_col: str = entity.RECEIVED_AT,
    ident: str = entity.ID,
) -> DataFrame:
    """Rows that arrived after some later line of the same file, with the delay in whole seconds.

    The minimum arrival over later lines comes from the skew-safe range scan,
    so one huge file does not land in one task.
    """
    base = df.select(file_col, line_col, ident, time_col)
    scanned = min_of_following(base, [file_col], line_col, time_col, "__later_min")
    delay = F.unix_micros(F.col(time_col)) - F.unix_micros(F.col("__later_min"))
    return scanned.where(F.col("__later_min") < F.col(time_col)).select(
        file_col, line_col, ident, time_col, F.floor(delay / F.lit(1_000_000)).cast("bigint").alias("delay_seconds")
    )


def date_format_usage(trimmed: DataFrame, formats: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """(field, position, format, rows): how many values each accepted format reads first.

    A value counts for the first format, in priority order, that reads it;
    values no format reads count under format ``unparsed`` with position 0.
    Distinct values are counted first, so each is parsed once.
    """
    formats = formats or {
        "IncorporationDate": entity.INCORPORATION_FORMATS_MONTH_FIRST,
        "LastUpdate": entity.LAST_UPDATE_FORMATS,
    }
    stacked = _stack(trimmed, list(formats), "field", "value").where(F.col("value").isNotNull())
    counts = stacked.groupBy("field", "value").agg(F.count("*").alias("rows"))
    position = None
    for field, fmts in formats.items():
        unique = list(dict.fromkeys(fmts))
        first = F.coalesce(
            *[F.when(parse_date(F.col("value"), [f]).isNotNull(), F.lit(i + 1)) for i, f in enumerate(unique)],
            F.lit(0),
        )
        p = F.when(F.col("field") == field, first)
        position = p if position is None else F.coalesce(position, p)
    names = {}
    for field, fmts in formats.items():
        for i, f in enumerate(dict.fromkeys(fmts)):
            names[(field, i + 1)] = f
    label = F.lit("unparsed")
    for (field, i), f in names.items():
        label = F.when((F.col("field") == field) & (F.col("position") == i), F.lit(f)).otherwise(label)
    return (
        counts.withColumn("position", position.cast("int"))
        .groupBy("field", "position")
        .agg(F.sum("rows").cast("bigint").alias("rows"))
        .select("field", "position", label.alias("format"), "rows")
    )


#: Registers of a file's sketch, as a power of two: 2^12 give a standard error under 2 % in up to 4 KB.
SKETCH_SIZE = 12


def file_arrivals(df: DataFrame, file_col: str = entity.SOURCE_FILE, time_col: str = entity.RECEIVED_AT) -> DataFrame:
    """(source_file, rows, first_received) of each file; together they tell whether a stored profile still fits."""
    return df.groupBy(F.col(file_col).alias("source_file")).agg(F.count(F.lit(1)).alias("rows"), F.min(time_col).alias("first_received"))


def file_profiles(
    df: DataFrame, columns: Sequence[str] = entity.FIELDS, file_col: str = entity.SOURCE_FILE, time_col: str = entity.RECEIVED_AT
) -> DataFrame:
    """One combinable profile per file and column: its non-NULL values' count and a HyperLogLog sketch of them.

    Sketches pass over empty text, so every value gets a character in front.
    """
    sketches = [F.struct(F.count(c).alias("filled_rows"), F.hll_sketch_agg(F.concat(F.lit("="), c), F.lit(SKETCH_SIZE)).alias("sketch")).alias(f"__{c}") for c in columns]
    wide = df.groupBy(F.col(file_col).alias("source_file")).agg(F.count(F.lit(1)).alias("rows"), F.min(time_col).alias("first_received"), *sketches)
    each = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__{c}.filled_rows"), F.col(f"__{c}.sketch")) for c in columns])
    return wide.select("source_file", "rows", "first_received", F.inline(each))


def combined_profiles(profiles: DataFrame) -> DataFrame:
    """Distinct values of each file, and of it and all earlier ones together, from stored profiles alone.

    Files are ordered by their first arrival, then by name.  Estimates are
    within 10 % of the exact count; no values give 0.
    """
    order = [F.col("first_received").asc(), F.col("source_file").asc()]
    running = distinct_so_far(profiles, ["column_name"], order, "sketch", "distinct_so_far")
    own = F.hll_sketch_estimate("sketch").cast("double").alias("distinct_values")
    return running.select("source_file", "column_name", "rows", "filled_rows", own, "distinct_so_far")
