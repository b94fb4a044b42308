"""Loading an extract as a stream, so the registry equals the batch result at every restart.

Each micro-batch is deduplicated by itself, and its survivors are flagged and
written, idempotently, to ``changes/batch_id=<id>``; a restart replays the same
batch id over the same folder.  The best of the batches' survivors is the
survivor of all rows, whatever the order and split in which they came.  So no
state is carried from batch to batch, a batch costs what its own rows cost, and
rows late by any amount still count.

The registry is read as the best change per group whose row is valid (merge on
read), the quarantine as the best invalid ones plus the keyless rows, which a
second query appends through the exactly-once file sink.
``snapshot`` folds the changes so far into one table, after which reads merge
only the newer changes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordforge.operators.clean import clean
from recordforge.operators.dedup import deduplicate, group_key
from recordforge.operators.rules import quarantine_reasons, validation_flags
from recordforge.operators.target import map_to_target
from recordforge.sources.readers import extract_table_schema


@dataclass(frozen=True)
class StreamPaths:
    root: str

    @property
    def changes(self) -> str:
        return f"{self.root}/changes"

    @property
    def keyless(self) -> str:
        return f"{self.root}/keyless"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def _source(spark: SparkSession, source_dir: str, max_files: int) -> DataFrame:
    return (
        spark.readStream.schema(extract_table_schema())
        .option("maxFilesPerTrigger", max_files)
        .parquet(source_dir)
    )


def start_stream_load(
    spark: SparkSession,
    source_dir: str,
    value_map: DataFrame,
    root: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
):
    """Start the two streaming queries; returns them (await or stop them as needed)."""
    paths = StreamPaths(root)
    rows = clean(_source(spark, source_dir, max_files_per_trigger), value_map)
    kind, value = group_key()

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        survivors = validation_flags(deduplicate(batch)).select(kind.alias("key_kind"), value.alias("key_value"), "*")
        survivors.write.mode("overwrite").parquet(f"{paths.changes}/batch_id={batch_id}")

    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    q1 = (
        rows.where(kind.isNotNull()).writeStream
        .foreachBatch(write_changes)
        .option("checkpointLocation", paths.checkpoint("survivors"))
        .trigger(**trigger)
        .start()
    )
    keyless = validation_flags(rows.where(kind.isNull()))
    q2 = (
        keyless.writeStream.outputMode("append")
        .format("parquet")
        .option("path", paths.keyless)
        .option("checkpointLocation", paths.checkpoint("keyless"))
        .trigger(**trigger)
        .start()
    )
    return q1, q2


def run_stream_load(
    spark: SparkSession,
    source_dir: str,
    value_map: DataFrame,
    root: str,
    max_files_per_trigger: int = 1,
) -> None:
    """Process every file available now, in micro-batches, and stop."""
    for q in start_stream_load(spark, source_dir, value_map, root, max_files_per_trigger):
        q.awaitTermination()


def _latest_snapshot(spark: SparkSession, root: str) -> tuple[DataFrame | None, int]:
    """The newest snapshot and the last batch id it covers, or (None, -1)."""
    try:
        snaps = spark.read.parquet(f"{root}/snapshots")
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None, -1
        raise
    upto = snaps.select(F.max("upto")).collect()[0][0]
    return snaps.where(F.col("upto") == upto).drop("upto"), int(upto)


def current_survivors(spark: SparkSession, root: str) -> DataFrame:
    """The flagged survivor of every group: the newest snapshot merged with the changes after it."""
    snap, upto = _latest_snapshot(spark, root)
    changes = spark.read.parquet(StreamPaths(root).changes).where(F.col("batch_id") > upto)
    if snap is not None:
        changes = snap.withColumn("batch_id", F.lit(upto).cast(changes.schema["batch_id"].dataType)).unionByName(
            changes
        )
    return deduplicate(changes).drop("batch_id")


def snapshot(spark: SparkSession, root: str) -> int:
    """Write the current survivors as a snapshot covering every change so far; returns its batch id.

    Readers then merge only the changes after it, so reading the registry no
    longer grows with the number of micro-batches.  Nothing is deleted.
    """
    upto = spark.read.parquet(StreamPaths(root).changes).select(F.max("batch_id")).collect()[0][0]
    if upto is None:
        return -1
    current = current_survivors(spark, root)
    current.write.mode("overwrite").parquet(f"{root}/snapshots/upto={int(upto)}")
    return int(upto)


def registry(spark: SparkSession, root: str) -> DataFrame:
    """The registry as it stands: one row per valid survivor, registry columns."""
    return map_to_target(current_survivors(spark, root))


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Invalid survivors and keyless rows with their reasons."""
    cols = list(extract_table_schema().fieldNames())
    flags = ["valid_required_fields", "valid_entity_type", "valid_status", "valid_field_lengths", "is_valid"]
    survivors = current_survivors(spark, root).select(*cols, *flags)
    keyless = spark.read.parquet(StreamPaths(root).keyless).select(*cols, *flags)
    return quarantine_reasons(survivors.unionByName(keyless))
