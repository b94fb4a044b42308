"""Every job with reference SQL returns exactly what DuckDB computes from the same tables."""

from __future__ import annotations

import os

import pytest
from compare import diff, duck
from conftest import tables

from recordforge.plans import jobs
from recordforge.plans.reference import reference_sql

REFERENCE = reference_sql()
# Jobs whose name differs from the query they answer.
ALIASES = {"sql_step": "sql_step_job", "sql_chain": "sql_chain_job"}
SETS = [s for s in ("sf0.001", "odd") if os.path.isdir(tables(s))]


def job(name: str):
    return getattr(jobs, ALIASES.get(name, name))


@pytest.mark.parametrize("table_set", SETS)
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference(spark, name, table_set):
    folder = tables(table_set)
    problem = diff(job(name)(spark, folder), duck(folder), REFERENCE[name])
    assert problem is None, problem
