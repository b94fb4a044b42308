"""Cleansing operators.  Each keeps every row and every other column.

All are projections or broadcast lookups: no shuffle of the input and no action.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordforge import entity
from recordforge.functions.dates import parse_date, render_date
from recordforge.functions.text import trim_to_null as trim_to_null_expr
from recordforge.operators.lookup import Lookups, apply_literal_steps, load_lookups, map_values


def trim_to_null(df: DataFrame, columns: Sequence[str] = entity.FIELDS) -> DataFrame:
    """Trim U+0020 from text columns and turn empty results into NULL."""
    return df.withColumns(
        {c: trim_to_null_expr(F.col(c)) for c in columns if isinstance(df.schema[c].dataType, T.StringType)}
    )


def parse_dates(
    df: DataFrame,
    formats: dict[str, Sequence[str]] | None = None,
    century_start: int = entity.CENTURY_START,
) -> DataFrame:
    """Parse text date columns by their format lists; date-typed columns are left alone."""
    if formats is None:
        formats = {
            "IncorporationDate": entity.INCORPORATION_FORMATS_MONTH_FIRST,
            "LastUpdate": entity.LAST_UPDATE_FORMATS,
        }
    todo = {
        c: parse_date(F.col(c), fmts, century_start)
        for c, fmts in formats.items()
        if not isinstance(df.schema[c].dataType, T.DateType)
    }
    return df.withColumns(todo) if todo else df


def resolve_ambiguous_dates(
    df: DataFrame,
    column: str = "IncorporationDate",
    month_first: Sequence[str] = entity.INCORPORATION_FORMATS_MONTH_FIRST,
    day_first: Sequence[str] = entity.INCORPORATION_FORMATS_DAY_FIRST,
    century_start: int = entity.CENTURY_START,
) -> DataFrame:
    """Add ``month_first`` and ``day_first`` readings of a text date column side by side."""
    c = F.col(column)
    return df.withColumns(
        {
            "month_first": parse_date(c, month_first, century_start),
            "day_first": parse_date(c, day_first, century_start),
        }
    )


def format_dates(
    df: DataFrame, columns: Sequence[str] = entity.DATE_FIELDS, fmt: str = entity.OUTPUT_DATE_FORMAT
) -> DataFrame:
    """Render date columns as text in one output format."""
    return df.withColumns({c: render_date(F.col(c), fmt) for c in columns})


def standardize(df: DataFrame, value_map: DataFrame, field: str, source: str, target: str) -> DataFrame:
    """One lookup step: overwrite ``target`` from ``source`` through the ``field`` lookup."""
    return map_values(df, value_map, field, source, target)


def standardize_country(df: DataFrame, value_map: DataFrame) -> DataFrame:
    return map_values(df, value_map, "country", "Country", "CountryCode")


def standardize_state(df: DataFrame, value_map: DataFrame) -> DataFrame:
    return map_values(df, value_map, "state", "State", "StateCode")


def standardize_status(df: DataFrame, value_map: DataFrame) -> DataFrame:
    return map_values(df, value_map, "status", "Status", "Status")


def standardize_industry(df: DataFrame, value_map: DataFrame) -> DataFrame:
    return map_values(df, value_map, "industry", "Industry", "Industry")


def clean_email(df: DataFrame, column: str = "ContactEmail", pattern: str = entity.EMAIL_PATTERN) -> DataFrame:
    """Lower-case an email column and keep it only when it matches ``pattern``; no row is removed."""
    e = F.lower(F.trim(F.col(column), F.lit(" ")))
    return df.withColumn(column, F.when(e.rlike(pattern), e))


def clean(
    df: DataFrame,
    value_map: DataFrame | Lookups,
    fields: Sequence[str] = entity.FIELDS,
    date_formats: dict[str, Sequence[str]] | None = None,
    century_start: int = entity.CENTURY_START,
    lookup_steps: Sequence[tuple[str, str, str]] = entity.LOOKUP_STEPS,
    email_column: str | None = "ContactEmail",
    email_pattern: str = entity.EMAIL_PATTERN,
) -> DataFrame:
    """Trim, parse dates, apply the lookups in order, then clean emails."""
    out = trim_to_null(df, fields)
    out = parse_dates(out, date_formats, century_start)
    lookups = value_map if isinstance(value_map, Lookups) else load_lookups(value_map)
    out = apply_literal_steps(out, lookups, lookup_steps)
    if email_column:
        out = clean_email(out, email_column, email_pattern)
    return out
