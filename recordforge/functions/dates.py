"""Strict, multi-format date parsing.

Each format is tried only on values of its exact shape (a regex built from the
pattern), then parsed with Spark's default, strict parser.  The first format
that yields a real calendar day wins.  Two-digit years are placed in a fixed
hundred-year window starting at ``century_start`` rather than Spark's 2000-2099.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations accepted by the MMM pattern, in calendar order.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

_TOKEN = re.compile(r"yyyy|yy|MMM|MM|M|dd|d")
_TOKEN_SHAPES = {
    "yyyy": r"[0-9]{4}",
    "yy": r"[0-9]{2}",
    "MMM": "(?:" + "|".join(MONTH_ABBREVIATIONS) + ")",
    "MM": r"[0-9]{2}",
    "M": r"[0-9]{1,2}",
    "dd": r"[0-9]{2}",
    "d": r"[0-9]{1,2}",
}


def format_shape(fmt: str) -> str:
    """Regex that a value must match in full before ``fmt`` is tried on it."""
    out, pos = [], 0
    for m in _TOKEN.finditer(fmt):
        out.append(re.escape(fmt[pos : m.start()]))
        out.append(_TOKEN_SHAPES[m.group(0)])
        pos = m.end()
    out.append(re.escape(fmt[pos:]))
    # \z anchors at the true end: Java's $ would also match before a final newline.
    return "^" + "".join(out) + r"\z"


def _has_two_digit_year(fmt: str) -> bool:
    return "yy" in fmt and "yyyy" not in fmt


def _pivot_century(d: Column, century_start: int) -> Column:
    """Move Spark's 2000-2099 reading of yy into [century_start, century_start + 99]."""
    shifted = F.when(F.year(d) >= century_start + 100, F.add_months(d, -1200))
    if century_start > 2000:
        shifted = shifted.when(F.year(d) < century_start, F.add_months(d, 1200))
    return shifted.otherwise(d)


def parse_date(col: Column, formats: Sequence[str], century_start: int = 1950) -> Column:
    """First successful strict parse of ``col`` among ``formats``; NULL when none succeeds."""
    attempts = []
    for fmt in dict.fromkeys(formats):
        parsed = F.try_to_date(col, fmt)
        if _has_two_digit_year(fmt):
            parsed = _pivot_century(parsed, century_start)
        attempts.append(F.when(col.rlike(format_shape(fmt)), parsed))
    if not attempts:
        return F.lit(None).cast("date")
    return attempts[0] if len(attempts) == 1 else F.coalesce(*attempts)


def render_date(col: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Date to text in one output format; NULL stays NULL."""
    return F.date_format(col, fmt)
