"""Builders for small extract tables written inside the tests."""

from __future__ import annotations

import datetime as dt

from recordforge import entity
from recordforge.sources.readers import extract_table_schema

T0 = dt.datetime(2026, 1, 1, 0, 0, 0)


def extract(spark, rows: list[dict]):
    """Rows of the extract schema; missing fields are NULL, provenance defaults to a file and line."""
    out = []
    for i, r in enumerate(rows):
        vals = [r.get(f) for f in entity.FIELDS]
        vals += [r.get("source_file", "f.csv"), r.get("source_line", i + 2), r.get("received_at", T0)]
        out.append(tuple(vals))
    return spark.createDataFrame(out, extract_table_schema())


def value_map(spark, extra: list[tuple] | None = None):
    """The shipped lookups as a table, plus ``extra`` (field, alias, canonical) rows."""
    rows = [("country", a, "US") for a in ("US", "USA", "United States")]
    rows += [("country", "UK", "GB"), ("country", "United Kingdom", "GB"), ("country", "Malaysia", "MY")]
    rows += [("country", "Singapore", "SG"), ("country", "Australia", "AU")]
    rows += [("state", "California", "CA"), ("state", "Victoria", "VIC"), ("state", "Scotland", "SCT")]
    rows += [("status", "Active", "Active"), ("status", "Actived", "Active"), ("status", "Y", "Active")]
    rows += [("status", "Inactive", "Inactive"), ("status", "N", "Inactive"), ("status", "Pending", "Pending")]
    rows += [("industry", "Real", "Real Estate"), ("industry", "NULL", None)]
    rows += extra or []
    return spark.createDataFrame(rows, "field string, alias string, canonical string")
