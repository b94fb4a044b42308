"""Text expressions.  All are Spark built-ins, so they stay inside code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(col: Column) -> Column:
    """Strip leading and trailing U+0020 only; tabs and no-break spaces stay."""
    return F.trim(col, F.lit(" "))


def trim_to_null(col: Column) -> Column:
    """Trim plain spaces and turn an empty result into NULL."""
    return F.nullif(trim_spaces(col), F.lit(""))


def is_present(col: Column, is_text: bool = True) -> Column:
    """True when a value is non-NULL and, for text, not the empty string.  Never NULL."""
    if is_text:
        return F.coalesce(col.isNotNull() & (col != F.lit("")), F.lit(False))
    return col.isNotNull()


def normalize_spaces(col: Column) -> Column:
    """Upper-case and collapse runs of spaces into one, for name comparison."""
    return F.regexp_replace(F.upper(col), " +", " ")


def strip_all_spaces(col: Column) -> Column:
    """Upper-case and remove every space, for identifier comparison."""
    return F.regexp_replace(F.upper(col), " ", "")


def normalize_name(col: Column) -> Column:
    """Upper-case letters, marks and digits, with one space for every run of other characters; accents stay.

    Empty when the name has no letter, mark or digit.
    """
    return trim_spaces(F.regexp_replace(F.upper(col), r"[^\p{L}\p{M}\p{Nd}]+", " "))
