"""User SQL as pipeline steps.

A step is SQL text that names its input tables as ``{name}`` and its
parameters as ``:name``.  Tables are bound as DataFrames and parameters are
bound by Spark, never spliced into the text, so a value holding a quote is
safe.  Defaults fill unset parameters; a parameter with neither a value nor a
default fails at analysis.
"""

from __future__ import annotations

from collections.abc import Mapping
from importlib import resources
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def sql_step(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, DataFrame],
    params: Mapping[str, Any] | None = None,
    defaults: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Apply one parameterised statement to named tables."""
    args = {**(defaults or {}), **(params or {})}
    return spark.sql(statement, args=args or None, **tables)


def sql_chain(
    spark: SparkSession,
    steps: Mapping[str, str],
    tables: Mapping[str, DataFrame],
    first_input: str,
    params: Mapping[str, Any] | None = None,
    defaults: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run steps in name order; each reads the one before as ``{previous}``; return the last.

    The first step reads ``tables[first_input]`` as ``{previous}``.  Each
    step receives only the parameters its text names.
    """
    args = {**(defaults or {}), **(params or {})}
    previous = tables[first_input]
    for name in sorted(steps):
        text = steps[name]
        used = {k: v for k, v in args.items() if f":{k}" in text}
        previous = spark.sql(text, args=used or None, **{**tables, "previous": previous})
    return previous


def packaged_steps(*names: str) -> dict[str, str]:
    """SQL steps shipped with the library, by file stem."""
    folder = resources.files("recordforge.plans").joinpath("sql")
    return {n: folder.joinpath(f"{n}.sql").read_text(encoding="utf-8") for n in names}
