"""Whole runs: counts tie, writes happen, failures fail, reruns and merges behave."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from conftest import tables
from pyspark.sql import functions as F

from recordforge.operators import metrics as M
from recordforge.operators import registry as R
from recordforge.plans import batch, jobs
from recordforge.plans.pending import load_pending, verify_append
from recordforge.plans.settings import PipelineSettings, SettingsError
from recordforge.plans.sqlsteps import sql_step

SMALL = tables("sf0.001")
RUN_TIME = dt.datetime(2026, 6, 1, 12, 0, 0)


def test_batch_run_counts_tie_and_writes(spark, scratch_dir):
    raw = jobs.extract(spark, SMALL)
    out = batch.run(spark, raw, jobs.value_map(spark, SMALL), scratch_dir, RUN_TIME)
    report = {(r.section, r.metric): r.value for r in out.report.collect()}
    total = report[("summary", "total_records")]
    assert total == raw.count()
    parts = sum(report[("summary", m)] for m in ("duplicate_records", "rejected_records", "valid_records"))
    assert parts == total
    assert out.loaded.count() == report[("summary", "valid_records")]
    reg = spark.read.parquet(out.registry_path)
    assert reg.count() == out.loaded.count()
    assert reg.select("entity_id").distinct().count() == reg.count()
    assert reg.select("created_at").distinct().collect()[0][0] == RUN_TIME
    q = spark.read.option("header", True).csv(out.quarantine_path)
    assert q.count() == report[("summary", "rejected_records")]
    # Appending again is not idempotent, and ids keep growing past the first load.
    batch.run(spark, raw, jobs.value_map(spark, SMALL), f"{scratch_dir}/again", RUN_TIME, registry_path=out.registry_path)
    reg2 = spark.read.parquet(out.registry_path)
    assert reg2.count() == 2 * reg.count() and reg2.select("entity_id").distinct().count() == reg2.count()


@pytest.mark.parametrize("keep", ["most_complete", "last"])
@pytest.mark.parametrize("known_lines", [True, False])
def test_one_reading_gives_rows_and_raw_figures(spark, keep, known_lines):
    """The run's single aggregate keeps what the window keeps, and its sums are those over the raw rows."""
    raw, lookups = jobs.extract(spark, tables("odd")), jobs.lookups(spark, tables("odd"))
    if not known_lines:
        raw = raw.withColumns({c: F.lit(None).cast(raw.schema[c].dataType) for c in ("source_file", "source_line")})
        raw = raw.dropDuplicates(["received_at"]) if keep == "last" else raw
    settings = PipelineSettings(keep=keep)
    counted = batch.counted_rows(raw, lookups, settings)
    plain = [c for c in counted.columns if c not in ("raw_counts", "received_at")]
    expected = batch.plan(raw, lookups, settings).flagged.select(plain)
    assert sorted(map(str, counted.select(plain).collect())) == sorted(map(str, expected.collect()))
    assert M.summed_counts(counted).collect() == M.raw_pass(raw, lookups).collect()
    assert M.summed_counts(counted.limit(0)).first().total_count == 0


def test_failed_write_fails_the_run(spark, scratch_dir):
    blocker = os.path.join(scratch_dir, "blocked")
    with open(blocker, "w") as f:
        f.write("not a folder")
    with pytest.raises(Exception):
        batch.run(spark, jobs.extract(spark, SMALL), jobs.value_map(spark, SMALL), blocker, RUN_TIME)


def test_settings_validation_and_shipped_defaults(spark):
    with pytest.raises(SettingsError):
        PipelineSettings.from_document({"validation": {"required_fields": ["NoSuchColumn"]}})
    with pytest.raises(SettingsError):
        PipelineSettings.from_document({"dates": {"priority": "sideways"}})
    with pytest.raises(SettingsError):
        PipelineSettings.from_document({"colour": {}})
    shipped = PipelineSettings.from_document({})
    a = batch.plan(jobs.extract(spark, SMALL), jobs.value_map(spark, SMALL), shipped).flagged
    b = jobs.flagged(spark, SMALL)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_configured_settings_accept_llc(spark):
    s = PipelineSettings.from_document(jobs.CONFIGURED_SETTINGS)
    flagged = batch.plan(jobs.extract(spark, SMALL), jobs.value_map(spark, SMALL), s).flagged
    assert flagged.where((F.col("EntityType") == "LLC") & F.col("is_valid")).count() > 0
    # Only the name is required, so a missing type passes that rule (the type rule still rejects it).
    missing_type = flagged.where(F.col("EntityType").isNull() & F.col("EntityName").isNotNull())
    assert missing_type.count() > 0 and missing_type.where(~F.col("valid_required_fields")).count() == 0


def test_pending_files_and_rerun(spark, scratch_dir):
    raw, vm = jobs.extract(spark, SMALL), jobs.value_map(spark, SMALL)
    log = spark.read.parquet(f"{SMALL}/load_log.parquet")
    out = load_pending(spark, raw, vm, log, f"{scratch_dir}/run1", f"{scratch_dir}/log", RUN_TIME)
    done = {r.source_file for r in log.where("outcome = 'succeeded'").collect()}
    files = {r.source_file for r in spark.read.parquet(f"{scratch_dir}/log").collect()}
    assert files and not files & done
    assert out.loaded.count() > 0
    full_log = log.unionByName(spark.read.parquet(f"{scratch_dir}/log"))
    again = load_pending(spark, raw, vm, full_log, f"{scratch_dir}/run2", f"{scratch_dir}/log2", RUN_TIME)
    assert again.loaded.count() == 0


def test_upsert_is_idempotent(spark):
    registry, rows = jobs.registry(spark, SMALL), jobs.targeted(spark, SMALL)
    merged = R.upsert(registry, rows, RUN_TIME)
    once = spark.createDataFrame(merged.collect(), merged.schema)
    twice = R.upsert(once, rows, RUN_TIME)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
    assert once.select("entity_id").distinct().count() == once.count()
    kinds = {r.change_kind for r in R.change_detection(rows, once).collect()}
    assert kinds == {"unchanged"}


def test_verify_append(spark, scratch_dir):
    path = f"{scratch_dir}/registry"
    jobs.registry(spark, SMALL).write.parquet(path)
    row = verify_append(spark, path, jobs.targeted(spark, SMALL), RUN_TIME).collect()[0]
    assert row.verified and row.rows_after == row.rows_before + row.rows_appended


def test_sql_step_binds_and_fails_on_missing_parameter(spark):
    df = jobs.extract(spark, SMALL)
    text = "SELECT count(*) AS n FROM {extract} WHERE CountryCode = :code"
    assert sql_step(spark, text, {"extract": df}, {"code": "x' OR '1'='1"}).collect()[0].n == 0
    with pytest.raises(Exception):
        sql_step(spark, text, {"extract": df}).collect()
