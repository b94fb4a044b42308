"""Streaming quality checks: hourly arrival and rejection counts, and a live quarantine.

Rows are cleaned and judged one by one, without deduplication.  Both queries
checkpoint their progress, so a restart neither loses nor double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordforge import entity
from recordforge.operators.clean import clean
from recordforge.operators.rules import rejection_reasons, validation_flags
from recordforge.sources.readers import extract_table_schema


def _judged(spark: SparkSession, source_dir: str, value_map: DataFrame, max_files: int) -> DataFrame:
    stream = (
        spark.readStream.schema(extract_table_schema()).option("maxFilesPerTrigger", max_files).parquet(source_dir)
    )
    return validation_flags(clean(stream, value_map))


def start_rejection_counts(
    spark: SparkSession,
    source_dir: str,
    value_map: DataFrame,
    root: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
):
    """Hourly windows of arrival time with rows and rejected rows.

    No watermark, so late rows of any age update their hour; the state is one
    row per hour.  Each trigger writes the complete result under
    ``counts/batch_id=<id>``, idempotently; readers take the latest batch.
    """
    judged = _judged(spark, source_dir, value_map, max_files_per_trigger)
    counts = judged.groupBy(F.window(entity.RECEIVED_AT, "1 hour").alias("w")).agg(
        F.count("*").alias("rows"), F.count_if(~F.col("is_valid")).alias("rejected")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.col("w.start").alias("window_start"), "rows", "rejected").write.mode("overwrite").parquet(
            f"{root}/counts/batch_id={batch_id}"
        )

    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{root}/checkpoints/counts")
        .trigger(**trigger)
        .start()
    )


def rejection_counts(spark: SparkSession, root: str) -> DataFrame:
    """The latest complete result of the counting query."""
    all_batches = spark.read.parquet(f"{root}/counts")
    latest = all_batches.select(F.max("batch_id")).scalar()
    return all_batches.where(F.col("batch_id") == latest).drop("batch_id")


def start_stream_quarantine(
    spark: SparkSession,
    source_dir: str,
    value_map: DataFrame,
    root: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
):
    """Append each micro-batch's rejected rows, with reasons, through the exactly-once file sink."""
    judged = _judged(spark, source_dir, value_map, max_files_per_trigger)
    rejects = judged.where(~F.col("is_valid")).select(
        entity.SOURCE_FILE, entity.SOURCE_LINE, entity.RECEIVED_AT, rejection_reasons().alias("rejection_reasons")
    )
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return (
        rejects.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{root}/quarantine")
        .option("checkpointLocation", f"{root}/checkpoints/quarantine")
        .trigger(**trigger)
        .start()
    )


def stream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/quarantine")

