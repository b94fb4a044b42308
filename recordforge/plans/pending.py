"""Restartable loading: process only files without a successful attempt, and verify appends."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordforge import entity
from recordforge.plans import batch
from recordforge.plans.settings import PipelineSettings
from recordforge.operators.target import add_load_columns
from recordforge.sources.sinks import write_table

def succeeded_files(log: DataFrame) -> DataFrame:
    return log.where(F.col("outcome") == "succeeded").select("source_file").distinct()


def pending_files(raw: DataFrame, log: DataFrame, file_col: str = entity.SOURCE_FILE) -> list[str]:
    """Names of the source files with no successful attempt in ``log``, in order."""
    names = raw.select(F.col(file_col).alias("source_file")).distinct().join(succeeded_files(log), "source_file", "left_anti")
    return [r["source_file"] for r in names.orderBy("source_file").collect()]


def pending_rows(raw: DataFrame, log: DataFrame, file_col: str = entity.SOURCE_FILE) -> DataFrame:
    """Rows of files with no successful attempt in ``log``.

    The file names become a filter on the scan, which skips the partitions and
    row groups of other files.
    """
    return raw.where(F.col(file_col).isin(pending_files(raw, log, file_col)))


@dataclass(frozen=True)
class PendingOutputs:
    loaded: DataFrame
    log_path: str
    run: batch.RunOutputs | None


def load_pending(
    spark: SparkSession,
    raw: DataFrame,
    value_map: DataFrame,
    log: DataFrame,
    out_root: str,
    log_path: str,
    run_time: dt.datetime,
    settings: PipelineSettings | None = None,
) -> PendingOutputs:
    """Run the batch over pending files only, then append one attempt per processed file to ``log_path``.

    Attempts that earlier runs left at ``log_path`` count like those of ``log``.
    Deduplication spans all pending rows together.  On failure the attempts
    are recorded as failed with the error, and the error is raised again.
    """
    earlier = batch.read_optional(spark, log_path)
    attempts = log if earlier is None else log.unionByName(earlier, allowMissingColumns=True)
    files = pending_files(raw, attempts)
    last_run = attempts.agg(F.max("run_id")).first()[0] or 0
    todo = raw.where(F.col(entity.SOURCE_FILE).isin(files))
    try:
        out = batch.run(spark, todo, value_map, out_root, run_time, settings)
    except Exception as e:
        _record(spark, files, last_run, run_time, "failed", str(e), log_path)
        raise
    _record(spark, files, last_run, run_time, "succeeded", None, log_path)
    return PendingOutputs(out.loaded, log_path, out)


def _record(
    spark: SparkSession, files: list[str], last_run: int, started: dt.datetime, outcome: str, message: str | None, log_path: str
) -> None:
    """Append one attempt per processed file; run ids continue after the log's largest."""
    rows = [(last_run + k, name, started, outcome, message) for k, name in enumerate(files, 1)]
    attempts = spark.createDataFrame(
        rows, "run_id bigint, source_file string, started_at timestamp, outcome string, error_message string"
    ).withColumn("finished_at", F.current_timestamp())
    if rows:
        write_table(attempts, log_path, mode="append")


def verify_append(spark: SparkSession, registry_path: str, rows: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Append ``rows`` (with load columns) to the registry at ``registry_path`` and check the growth.

    The count before and the appended count are taken from their own jobs;
    the count after reads the registry back, so a concurrent writer shows up
    as ``verified`` false.
    """
    before_df = spark.read.parquet(registry_path)
    rows_before = before_df.count()
    to_append = add_load_columns(rows, load_time, before_df).select(*before_df.columns)
    appended = spark.read.parquet(write_table(to_append, f"{registry_path}.__append_{load_time:%Y%m%d%H%M%S}"))
    rows_appended = appended.count()
    appended.write.mode("append").parquet(registry_path)
    after = spark.read.parquet(registry_path)
    return after.agg(F.count("*").alias("rows_after")).select(
        F.lit(rows_before).cast("bigint").alias("rows_before"),
        F.lit(rows_appended).cast("bigint").alias("rows_appended"),
        "rows_after",
        (F.col("rows_after") == F.lit(rows_before + rows_appended)).alias("verified"),
    )
