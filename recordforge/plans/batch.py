"""The batch pipeline: extract, clean, deduplicate, validate, load, quarantine, report.

``plan`` is lazy and triggers nothing.  ``run`` executes it with these jobs:

1. Write the deduplicated, flagged rows once, as a parquet table in the run
   folder.  Each row carries the raw-side numbers of its duplicate group, so
   the source is read once and all numbers tie, even if a file is replaced
   meanwhile or a task is run again.  Target, quarantine and report all derive
   from that table, which cuts the lineage so lost executors recompute from it
   rather than the input.
2. Append the loaded rows, with surrogate ids and the load time, to the registry.
3. Write the quarantine folder.
4. Write the report.

Any failed write raises, so a failed run is never reported as a success.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordforge import entity
from recordforge.operators import metrics
from recordforge.operators.clean import clean, clean_email
from recordforge.operators.dedup import deduplicate, deduplicate_with_totals, keep_last_order
from recordforge.operators.lookup import Lookups
from recordforge.operators.rules import quarantine_reasons, validation_flags
from recordforge.operators.target import add_load_columns, map_to_target
from recordforge.plans.settings import PipelineSettings
from recordforge.sources.sinks import write_json_document, write_quarantine, write_table


@dataclass(frozen=True)
class BatchPlan:
    """Lazy stages of one run."""

    raw: DataFrame
    cleaned: DataFrame
    flagged: DataFrame
    settings: PipelineSettings


def cleaned(raw: DataFrame, value_map: DataFrame, settings: PipelineSettings | None = None) -> DataFrame:
    s = settings or PipelineSettings()
    return clean(
        raw,
        value_map,
        date_formats=s.date_formats(),
        century_start=s.century_start,
        lookup_steps=s.lookup_steps,
        email_pattern=s.email_pattern,
    )


def deduplicated(cleaned_rows: DataFrame, settings: PipelineSettings | None = None) -> DataFrame:
    s = settings or PipelineSettings()
    return deduplicate(cleaned_rows, keep_last_order() if s.keep == "last" else None)


def plan(raw: DataFrame, value_map: DataFrame, settings: PipelineSettings | None = None) -> BatchPlan:
    s = settings or PipelineSettings()
    c = cleaned(raw, value_map, s)
    flagged = validation_flags(deduplicated(c, s), s.rules())
    return BatchPlan(raw, c, flagged, s)


def loaded_rows(flagged: DataFrame) -> DataFrame:
    """The rows a run loads: valid deduplicated rows under registry names."""
    return map_to_target(flagged)


def counted_rows(raw: DataFrame, value_map: DataFrame | Lookups, settings: PipelineSettings | None = None) -> DataFrame:
    """The flagged rows of ``plan``, each with the ``raw_counts`` of its duplicate group."""
    s = settings or PipelineSettings()
    counted = metrics.counted_cleaning(raw, value_map, lookup_steps=s.lookup_steps, date_formats=s.date_formats(), century_start=s.century_start)
    kept = deduplicate_with_totals(clean_email(counted, pattern=s.email_pattern), "raw_counts", s.keep == "last")
    return validation_flags(kept, s.rules())


def report(counted: DataFrame, settings: PipelineSettings | None = None) -> DataFrame:
    """The (section, metric, value) report from the written rows of ``counted_rows``."""
    s = settings or PipelineSettings()
    wide = metrics.summed_counts(counted)
    valid_profile = metrics.profile_non_null(counted.where(F.col("is_valid")), "valid")
    return metrics.quality_report(
        metrics.run_summary(wide.select("total_count").scalar(), counted),
        metrics.fix_counts_from(wide),
        metrics.rejection_breakdown(counted, s.rules()),
        metrics.before_after(metrics.raw_profile_from(wide, "raw"), valid_profile),
    )


def read_optional(spark: SparkSession, path: str | None) -> DataFrame | None:
    """The parquet table at ``path``, or None when there is none yet."""
    if path is None:
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


@dataclass(frozen=True)
class RunOutputs:
    loaded: DataFrame
    flagged: DataFrame
    quarantine_path: str
    report: DataFrame
    report_path: str
    registry_path: str


def run(
    spark: SparkSession,
    raw: DataFrame,
    value_map: DataFrame,
    out_root: str,
    run_time: dt.datetime,
    settings: PipelineSettings | None = None,
    registry_path: str | None = None,
    json_report: bool = False,
) -> RunOutputs:
    """Execute a whole run, writing under ``out_root``; returns the loaded rows and outputs."""
    s = settings or PipelineSettings()
    counted = spark.read.parquet(write_table(counted_rows(raw, value_map, s), f"{out_root}/flagged"))
    flagged = counted.drop("raw_counts")
    loaded = loaded_rows(flagged)

    registry_path = registry_path or f"{out_root}/registry"
    existing = read_optional(spark, registry_path)
    to_append = add_load_columns(loaded, run_time, existing)
    write_table(to_append, registry_path, mode="append")

    q_path = write_quarantine(quarantine_reasons(flagged, s.rules(), date_format=s.output_date_format), f"{out_root}/quarantine", run_time)
    rep = report(counted, s)
    rep_path = write_table(rep, f"{out_root}/report")
    if json_report:
        write_json_document(metrics.quality_report_json(spark.read.parquet(rep_path)), f"{out_root}/report_json")
    return RunOutputs(loaded, flagged, q_path, spark.read.parquet(rep_path), rep_path, registry_path)
