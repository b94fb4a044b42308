"""Quality metrics as small DataFrames.

Each metric is one global or grouped aggregate, so Spark computes partial
aggregates on the map side and shuffles only a few rows.  Several counters
share one ``agg`` instead of running one job each; wide results are turned
long with ``unpivot``.  Scalars from other tables enter as scalar subqueries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordforge import entity
from recordforge.functions.dates import render_date
from recordforge.operators.clean import parse_dates, trim_to_null
from recordforge.operators.lookup import Lookups, load_lookups, map_values
from recordforge.operators.rules import Rule, reasons_array


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double, 0 when whole is 0."""
    return F.coalesce(F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double")), F.lit(0.0))


def _long(df: DataFrame, ids: Sequence[str], value_name: str = "value", metric_name: str = "metric") -> DataFrame:
    values = [c for c in df.columns if c not in ids]
    return df.unpivot(list(ids), values, metric_name, value_name)


def profile_non_null(df: DataFrame, stage: str, columns: Sequence[str] = entity.PROFILE_COLUMNS) -> DataFrame:
    """(stage, metric, value): the row count and each column's non-NULL count."""
    aggs = [F.count("*").alias("total_count")] + [F.count(F.col(c)).alias(c) for c in columns]
    return profile_long(df.agg(*aggs), stage)


def profile_missing(df: DataFrame) -> DataFrame:
    """(column_name, row_count, missing_count): NULL or, for text, exactly empty."""
    aggs = [F.count("*").alias("__rows")]
    for f in df.schema.fields:
        miss = F.col(f.name).isNull()
        if isinstance(f.dataType, T.StringType):
            miss = miss | (F.col(f.name) == F.lit(""))
        aggs.append(F.count_if(miss).alias(f.name))
    wide = df.agg(*aggs)
    return (
        _long(wide, ["__rows"], "missing_count", "column_name")
        .select("column_name", F.col("__rows").alias("row_count"), F.col("missing_count").cast("bigint"))
    )


def rejection_stats(flagged: DataFrame, verdict: str = "is_valid") -> DataFrame:
    """One row of totals and per-rule failure counts over all rows; zeros on empty input."""
    def fails(flag: str) -> Column:
        return F.count_if(F.coalesce(~F.col(flag), F.lit(False)))

    return flagged.agg(
        F.count("*").alias("total_records"),
        F.count_if(F.col(verdict)).alias("valid_count"),
        F.count_if(~F.col(verdict)).alias("invalid_count"),
        fails("valid_required_fields").alias("missing_required_count"),
        fails("valid_entity_type").alias("invalid_entity_type_count"),
        fails("valid_status").alias("invalid_status_count"),
        fails("valid_field_lengths").alias("field_length_exceeded_count"),
    )


def rejection_breakdown(
    flagged: DataFrame, rules: Sequence[Rule] | None = None, verdict: str = "is_valid"
) -> DataFrame:
    """(reason, rejected_rows) for every label that occurs on a quarantined row, largest first."""
    return (
        flagged.where(~F.col(verdict))
        .select(F.explode(reasons_array(rules)).alias("reason"))
        .groupBy("reason")
        .agg(F.count("*").alias("rejected_rows"))
        .orderBy(F.desc("rejected_rows"), "reason")
    )


def dedup_summary(rows_in: Column, rows_out: Column) -> list[Column]:
    removed = rows_in - rows_out
    return [
        rows_in.alias("rows_in"),
        rows_out.alias("rows_out"),
        removed.alias("duplicates_removed"),
        pct(removed, rows_in).alias("duplicate_pct"),
    ]


def dedup_summary_table(cleaned: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """rows_in, rows_out, duplicates_removed and duplicate_pct in one row."""
    rows_out = deduplicated.select(F.count("*")).scalar()
    return cleaned.agg(F.count("*").alias("__in")).select(*dedup_summary(F.col("__in"), rows_out))


def before_after(raw_profile: DataFrame, valid_profile: DataFrame) -> DataFrame:
    """Per metric: before, after, change and percentage change (0 when before is 0)."""
    b = raw_profile.select("metric", F.col("value").alias("before"))
    a = valid_profile.select("metric", F.col("value").alias("after"))
    change = F.col("after") - F.col("before")
    return b.join(a, "metric", "full").select(
        "metric",
        F.coalesce(F.col("before"), F.lit(0)).cast("bigint").alias("before"),
        F.coalesce(F.col("after"), F.lit(0)).cast("bigint").alias("after"),
        F.coalesce(change, F.lit(0)).cast("bigint").alias("change"),
        pct(F.coalesce(change, F.lit(0)), F.col("before")).alias("pct_change"),
    )


def run_summary(raw_rows: Column, flagged: DataFrame, verdict: str = "is_valid") -> DataFrame:
    """total, duplicate, rejected and valid counts, with the success rate over raw rows.

    ``flagged`` holds the deduplicated, validated rows; ``raw_rows`` is a
    scalar (usually a scalar subquery over the raw table).
    """
    out = flagged.agg(
        F.count("*").alias("__dedup"),
        F.count_if(~F.col(verdict)).alias("rejected_records"),
        F.count_if(F.col(verdict)).alias("valid_records"),
    )
    return out.select(
        raw_rows.cast("bigint").alias("total_records"),
        (raw_rows - F.col("__dedup")).cast("bigint").alias("duplicate_records"),
        "rejected_records",
        "valid_records",
        pct(F.col("valid_records"), raw_rows).alias("success_rate"),
    )


FIX_METRICS = (
    "null_handling",
    "date_format_fixes",
    "countrycode_standardizations",
    "statecode_standardizations",
    "status_standardizations",
    "industry_standardizations",
)
_STEP_METRIC = {"country": "countrycode", "state": "statecode", "status": "status", "industry": "industry"}


def counted_cleaning(
    raw: DataFrame,
    value_map: DataFrame | Lookups,
    fields: Sequence[str] = entity.FIELDS,
    lookup_steps: Sequence[tuple[str, str, str]] = entity.LOOKUP_STEPS,
    date_formats: dict[str, Sequence[str]] | None = None,
    century_start: int = entity.CENTURY_START,
    profile_columns: Sequence[str] = entity.PROFILE_COLUMNS,
) -> DataFrame:
    """The raw rows trimmed, with parsed dates and mapped values, and what that changed in each row as ``raw_counts``.

    ``raw_counts`` is a struct of numbers to be summed: ``total_count`` (1),
    ``raw__<column>`` (1 where the raw value is non-NULL) and the fix metrics.
    """
    text_fields = [c for c in fields if isinstance(raw.schema[c].dataType, T.StringType)]
    changed = lambda c, name: (~F.col(c).eqNullSafe(F.col(name))).cast("int")
    counts = {"total_count": F.lit(1)} | {f"raw__{c}": F.col(c).isNotNull().cast("int") for c in profile_columns}
    pre = raw.withColumns({f"__{name}": value for name, value in counts.items()} | {f"__raw_{c}": F.col(c) for c in text_fields})
    step = trim_to_null(pre, fields)
    # Cells blanked by trimming, fixed now: later steps may fill the same column again.
    step = step.withColumn("__null_handling", sum_of([changed(c, f"__raw_{c}") * F.col(c).isNull().cast("int") for c in text_fields]))
    date_cols = list((date_formats or {"IncorporationDate": 0, "LastUpdate": 0}).keys())
    step = parse_dates(step.withColumns({f"__txt_{c}": F.col(c) for c in date_cols}), date_formats, century_start)
    rendered = [(F.col(f"__txt_{c}").isNotNull() & ~F.col(f"__txt_{c}").eqNullSafe(render_date(F.col(c)))).cast("int") for c in date_cols]
    step = step.withColumn("__date_format_fixes", sum_of(rendered))
    names = [*counts, "null_handling", "date_format_fixes"]
    lookups = value_map if isinstance(value_map, Lookups) else load_lookups(value_map)
    for field, source, target in lookup_steps:
        before, name = f"__before_{field}", f"{_STEP_METRIC.get(field, field)}_standardizations"
        step = map_values(step.withColumn(before, F.col(target)), lookups, field, source, target)
        step = step.withColumn(f"__{name}", changed(target, before))
        names.append(name)
    return step.select(*raw.columns, F.struct(*[F.col(f"__{name}").alias(name) for name in names]).alias("raw_counts"))


def summed_counts(df: DataFrame) -> DataFrame:
    """One row with the sums of ``raw_counts``; zeros for an empty table."""
    names = df.schema["raw_counts"].dataType.names
    return df.agg(*[F.coalesce(F.sum(f"raw_counts.{name}"), F.lit(0)).alias(name) for name in names])


def raw_pass(raw: DataFrame, value_map: DataFrame | Lookups, *args, **settings) -> DataFrame:
    """One aggregate over the raw rows: the raw profile and every fix counter of ``counted_cleaning``."""
    return summed_counts(counted_cleaning(raw, value_map, *args, **settings))


def fix_counts_from(wide: DataFrame) -> DataFrame:
    """(metric, value) of the fix counters of a ``raw_pass`` row."""
    metrics = [c for c in wide.columns if c.endswith("_standardizations") or c in FIX_METRICS]
    return wide.select(*metrics).unpivot([], metrics, "metric", "value").select(
        "metric", F.col("value").cast("bigint").alias("value")
    )


def raw_profile_from(wide: DataFrame, stage: str = "raw") -> DataFrame:
    """(stage, metric, value) of the raw profile of a ``raw_pass`` row."""
    cols = ["total_count"] + [c for c in wide.columns if c.startswith("raw__")]
    renamed = wide.select(*[F.col(c).alias(c.removeprefix("raw__")) for c in cols])
    return profile_long(renamed, stage)


def profile_long(wide: DataFrame, stage: str) -> DataFrame:
    return _long(wide.withColumn("stage", F.lit(stage)), ["stage"]).select(
        "stage", "metric", F.col("value").cast("bigint").alias("value")
    )


def fix_counts(
    raw: DataFrame,
    value_map: DataFrame,
    fields: Sequence[str] = entity.FIELDS,
    lookup_steps: Sequence[tuple[str, str, str]] = entity.LOOKUP_STEPS,
    date_formats: dict[str, Sequence[str]] | None = None,
) -> DataFrame:
    """(metric, value): how many values each cleansing step changed, in one pass over the raw rows."""
    return fix_counts_from(raw_pass(raw, value_map, fields, lookup_steps, date_formats))


def sum_of(cols: Sequence[Column]) -> Column:
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def quality_report(
    summary: DataFrame, fixes: DataFrame, breakdown: DataFrame, comparison: DataFrame
) -> DataFrame:
    """One long table of (section, metric, value) for the four report sections."""
    summary_long = _long(summary.select(*[F.col(c).cast("double") for c in summary.columns]), [])
    parts = [
        summary_long.select(F.lit("summary").alias("section"), "metric", "value"),
        fixes.select(F.lit("fixes").alias("section"), "metric", F.col("value").cast("double")),
        breakdown.select(
            F.lit("rejection_reasons").alias("section"),
            F.col("reason").alias("metric"),
            F.col("rejected_rows").cast("double").alias("value"),
        ),
    ]
    cmp_cols = ["before", "after", "change", "pct_change"]
    cmp_long = comparison.select(
        "metric", F.explode(F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("double").alias("v")) for c in cmp_cols])).alias("kv")
    )
    parts.append(
        cmp_long.select(
            F.lit("before_after").alias("section"),
            F.concat(F.col("metric"), F.lit("."), F.col("kv.k")).alias("metric"),
            F.col("kv.v").alias("value"),
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report_json(report: DataFrame) -> DataFrame:
    """One row, ``document``: the report as a JSON object of sections."""
    flat = report.where(F.col("section") != "before_after").groupBy("section").agg(
        F.map_from_entries(F.collect_list(F.struct("metric", "value"))).alias("m")
    )
    cmp = (
        report.where(F.col("section") == "before_after")
        .select(
            F.substring_index("metric", ".", 1).alias("metric"),
            F.substring_index("metric", ".", -1).alias("k"),
            "value",
        )
        .groupBy("metric")
        .agg(F.map_from_entries(F.collect_list(F.struct("k", "value"))).alias("m"))
        .agg(F.map_from_entries(F.collect_list(F.struct("metric", "m"))).alias("before_after"))
    )
    sections = flat.agg(F.map_from_entries(F.collect_list(F.struct("section", "m"))).alias("s"))
    empty = F.create_map().cast("map<string,double>")
    doc = F.to_json(
        F.struct(
            F.coalesce(F.col("s")["summary"], empty).alias("summary"),
            F.coalesce(F.col("s")["fixes"], empty).alias("fixes"),
            F.coalesce(F.col("s")["rejection_reasons"], empty).alias("rejection_reasons"),
            F.coalesce(cmp.select("before_after").scalar(), F.create_map().cast("map<string,map<string,double>>")).alias(
                "before_after"
            ),
        )
    )
    return sections.select(doc.alias("document"))


def rejections_by_file(
    flagged: DataFrame, rules: Sequence[Rule] | None = None, verdict: str = "is_valid", file_col: str = "source_file"
) -> DataFrame:
    """(source_file, reason, rejected_rows): quarantined rows per source file and rejection reason."""
    return (
        flagged.where(~F.col(verdict))
        .select(file_col, F.explode(reasons_array(rules)).alias("reason"))
        .groupBy(file_col, "reason")
        .agg(F.count("*").alias("rejected_rows"))
    )
