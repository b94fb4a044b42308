"""Plan shape: no Python UDFs on the hot path, no shuffle while cleaning, one shuffle in deduplication,
broadcast lookups, and pushed-down filters and pruned columns at the scan."""

from __future__ import annotations

from conftest import tables
from pyspark.sql import functions as F

from recordforge.plans import jobs
from recordforge.sources.readers import read_extract

SMALL = tables("sf0.001")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def keyed_exchanges(text: str) -> list[str]:
    """Hash or range exchanges of the input; the round-robin spread of a one-split scan is not one."""
    return [
        ln for ln in text.splitlines()
        if "Exchange" in ln and ("hashpartitioning" in ln or "rangepartitioning" in ln)
    ]


def test_clean_has_no_python_no_join_and_no_keyed_shuffle(spark):
    p = plan(jobs.cleaned(spark, SMALL))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "Join" not in p
    assert keyed_exchanges(p) == []


def test_deduplicate_shuffles_once_with_a_partial_limit(spark):
    p = plan(jobs.deduplicated(spark, SMALL))
    assert len(keyed_exchanges(p)) == 1
    assert "WindowGroupLimit" in p
    assert "SortMergeJoin" not in p


def test_rank_scan_has_no_python(spark):
    text = plan(jobs.dedup_flagged(spark, SMALL)) + plan(jobs.sort_by_id(spark, SMALL)) + plan(jobs.late_rows(spark, SMALL))
    assert "Window" in text and "Python" not in text and "InPandas" not in text


def test_unmapped_values_scans_once(spark):
    text = plan(jobs.unmapped_values(spark, SMALL))
    assert text.count("entity_extract.parquet") == 1


def test_filters_and_columns_reach_the_scan(spark):
    df = read_extract(spark, f"{SMALL}/entity_extract.parquet").where(F.col("source_file") == "x.csv")
    text = df.select("EntityID")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(source_file), EqualTo(source_file,x.csv)]" in text
    assert "ReadSchema: struct<EntityID:string,source_file:string>" in text


def test_pending_files_are_loaded_once(spark):
    from recordforge.plans import jobs

    folder = tables("odd")
    first, second = jobs.load_pending_files(spark, folder).count(), jobs.load_pending_files(spark, folder).count()
    assert first > 0 and second == 0
