"""Every ready-made job runs on the smallest tables and returns rows with named columns."""

from __future__ import annotations

import inspect

import pytest
from conftest import tables

from recordforge.plans import jobs

# Helpers that build inputs for the jobs rather than answer a question themselves.
HELPERS = {"batch_outputs", "extract", "value_map", "lookups", "registry", "trimmed", "cleaned", "deduplicated", "flagged",
           "targeted", "run_folder", "kept_folder", "now", "verify_load"}
JOBS = sorted(
    name
    for name, f in vars(jobs).items()
    if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not name.startswith("_") and name not in HELPERS
)


@pytest.mark.parametrize("name", JOBS)
def test_job_runs(spark, name):
    df = getattr(jobs, name)(spark, tables("sf0.001"))
    assert df.columns and all(df.columns)
    df.collect()
