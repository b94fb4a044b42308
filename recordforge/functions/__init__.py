"""Column-level building blocks: text, dates and string similarity."""

from recordforge.functions.dates import format_shape, parse_date, render_date
from recordforge.functions.text import is_present, normalize_spaces, trim_spaces, trim_to_null

__all__ = [
    "format_shape",
    "is_present",
    "normalize_spaces",
    "parse_date",
    "render_date",
    "trim_spaces",
    "trim_to_null",
]
