"""Writers.  Every writer raises on failure; nothing is swallowed or reported as success.

Text folders are written with whitespace preserved, so values round-trip with
their leading and trailing spaces.  A NULL is written as an empty field and
reads back as NULL.  Output is parallel (one part per task) unless a single
file is requested.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TEXT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def run_stamp(when: dt.datetime) -> str:
    """Folder-safe run time: yyyyMMdd_HHmmss."""
    return when.strftime("%Y%m%d_%H%M%S")


def write_text_folder(df: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite") -> str:
    """Write a headed delimited text folder; returns the path."""
    out = df.repartition(1) if single_file else df
    out.write.mode(mode).options(**_TEXT_OPTIONS).csv(path)
    return path


def read_text_folder(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a folder written by ``write_text_folder`` back as text columns."""
    reader = spark.read.options(**_TEXT_OPTIONS)
    if columns is not None:
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    return reader.csv(path)


def write_quarantine(
    quarantine: DataFrame,
    root: str,
    run_time: dt.datetime,
    reason: str = "validation_failed",
    single_file: bool = False,
) -> str:
    """Write rejected rows to ``<root>/quarantine_<reason>_<run time>.csv``, overwriting that folder."""
    return write_text_folder(quarantine, f"{root}/quarantine_{reason}_{run_stamp(run_time)}.csv", single_file)


def as_text(df: DataFrame) -> DataFrame:
    """All columns as text: dates as yyyy-MM-dd, timestamps as yyyy-MM-dd HH:mm:ss.SSSSSS in UTC."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd HH:mm:ss.SSSSSS")
        else:
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_audit(
    df: DataFrame,
    root: str,
    run_time: dt.datetime,
    name: str = "processed_data",
    single_file: bool = False,
) -> str:
    """Snapshot any stage to ``<root>/<name>_<run time>.csv`` as headed text."""
    return write_text_folder(as_text(df), f"{root}/{name}_{run_stamp(run_time)}.csv", single_file)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> str:
    """Write a parquet table; returns the path."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_json_document(doc: DataFrame, path: str) -> str:
    """Write a one-column ``document`` table as JSON text, one document per line."""
    doc.select("document").repartition(1).write.mode("overwrite").text(path)
    return path
