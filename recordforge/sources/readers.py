"""Readers that apply an explicit schema; types are never inferred."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordforge import entity


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType | None = None,
    header: bool = True,
    sep: str = ",",
    encoding: str = "UTF-8",
    source_column: str | None = entity.SOURCE_FILE,
    **options: str,
) -> DataFrame:
    """Read delimited text permissively under ``schema`` (default: the 13 text fields).

    Fields bind by position: short rows are padded with NULL and extra fields
    are dropped.  A quoted field may hold the separator, and a doubled quote
    inside it stands for one quote.  Empty fields, quoted or not, read as NULL.
    Each file's header line is skipped, with or without a byte-order mark.
    A line of blanks gives a row, as any line but an empty one does.  Spark's
    reader skips such lines, so a second scan looks for them alone; not with
    the option ``multiLine``, where they may lie inside a value.
    ``source_column`` receives the file name each row came from.
    """
    schema = schema or entity.extract_schema()
    paths = paths if isinstance(paths, str) else list(paths)
    parsing = {
        "sep": sep, "quote": '"', "escape": '"', "mode": "PERMISSIVE",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    } | options
    rows = spark.read.schema(schema).options(header=header, encoding=encoding, enforceSchema=True, **parsing).csv(paths)
    scans = [rows]
    if str(options.get("multiLine", "false")).lower() != "true":
        blank = spark.read.options(**options).text(paths).where(F.col("value").rlike(r"^[\x00-\x20]+$"))
        fields = F.from_csv("value", ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema), parsing)
        scans.append(blank.withColumn("__row", fields).select("*", *[F.col("__row")[f.name].alias(f.name) for f in schema]))
    if source_column:
        scans = [s.withColumn(source_column, F.col("_metadata.file_name")) for s in scans]
    columns = [*rows.columns, *([source_column] if source_column else [])]
    return reduce(DataFrame.unionByName, [s.select(columns) for s in scans])


def read_format(
    spark: SparkSession,
    path: str,
    fmt: str,
    schema: T.StructType | None = None,
    **options: str,
) -> DataFrame:
    """Read any file format Spark knows (json, parquet, orc, csv ...) under an explicit schema."""
    schema = schema or entity.extract_schema()
    return spark.read.format(fmt).schema(schema).options(**options).load(path)


def extract_table_schema() -> T.StructType:
    """The 13 text fields plus provenance: file, line and arrival time."""
    return T.StructType(
        entity.extract_schema().fields
        + [
            T.StructField(entity.SOURCE_FILE, T.StringType()),
            T.StructField(entity.SOURCE_LINE, T.LongType()),
            T.StructField(entity.RECEIVED_AT, T.TimestampType()),
        ]
    )


def read_extract(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a parquet extract under the explicit text schema with provenance columns."""
    return spark.read.schema(schema or extract_table_schema()).parquet(path)
