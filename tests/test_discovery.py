"""Dependencies between fields and combinable file profiles, against plain counting."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import pytest
from conftest import tables
from pyspark.sql import functions as F
from rows import extract

from recordforge import entity
from recordforge.operators import dependencies as D
from recordforge.operators import profile as P
from recordforge.plans import jobs, stewardship


def decided(rows, determinant, dependent):
    """(rows, exceptions) of one rule, or None when it doesn't hold."""
    groups = defaultdict(Counter)
    for (*key, value), n in Counter(zip(*[rows[c] for c in (*determinant, dependent)], strict=True)).items():
        if None not in key and value is not None:
            groups[tuple(key)][value] = n
    repeated = [g for g in groups.values() if g.total() > 1]
    total, exceptions = sum(g.total() for g in repeated), sum(g.total() - max(g.values()) for g in repeated)
    return (total, exceptions) if total and exceptions * 20 <= total else None


def all_dependencies(rows, columns):
    out = {}
    for size in (1, 2):
        for determinant in combinations(columns, size):
            for c in set(columns) - set(determinant):
                if not any(((part,), c) in out for part in determinant) and (found := decided(rows, determinant, c)):
                    out[determinant, c] = found
    return out


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_dependencies_equal_all_sets(spark, table_set):
    folder = tables(table_set)
    lines = jobs.cleaned(spark, folder).toPandas().astype(object).drop_duplicates(["source_file", "source_line"])
    lines = lines.where(lines.notna(), None)
    expected = all_dependencies({c: lines[c].tolist() for c in stewardship.DEPENDENCY_FIELDS}, stewardship.DEPENDENCY_FIELDS)
    got = {(tuple(r.determinant.split(",")), r.dependent): (r.rows, r.exception_rows) for r in stewardship.field_dependencies(spark, folder).collect()}
    assert got == expected and expected


def test_exceptions_name_the_usual_value(spark):
    places = [{"StateCode": "CA", "CountryCode": "US"}] * 30 + [{"StateCode": "CA", "CountryCode": "CN"}, {"StateCode": "CA"}, {"StateCode": "X", "CountryCode": "Y"}]
    rows = extract(spark, places)
    found = D.find_dependencies(rows, ["CountryCode", "StateCode"])
    assert found == [D.Dependency(("StateCode",), "CountryCode", 31, 1), D.Dependency(("CountryCode",), "StateCode", 30, 0)]
    broken = D.exception_rows(rows, found, D.usual_values(rows, found), ["source_file", "source_line"]).collect()
    assert [tuple(r) for r in broken] == [("f.csv", 32, "StateCode", "CountryCode", "CN", "US")]


@pytest.mark.parametrize("common_share", [0.9, 0.1, 0.001])
def test_common_values_are_counted_like_others(spark, common_share):
    columns, draw = ["EntityName", "CountryCode", "StateCode", "Status"], random.Random(5)
    table = []
    for _ in range(600):
        state = draw.choice(["CA", "NY", "SGR", None, *map(str, range(40))])
        name = draw.choice(["Acme", "Acme", None, *map(str, range(150))])
        status = str(len(f"{name}{state}") % 3) if draw.random() < 0.98 else "x"
        table.append({"EntityName": name, "StateCode": state, "CountryCode": state and state[:1], "Status": status})
    expected = all_dependencies({c: [r[c] for r in table] for c in columns}, columns)
    got = D.find_dependencies(extract(spark, table), columns, common_share=common_share)
    assert {(d.determinant, d.dependent): (d.rows, d.exception_rows) for d in got} == expected and {len(k[0]) for k in expected} == {1, 2}


def test_search_leaves_no_shuffled_rows_on_disk(spark):
    """Each step's shuffle files go before the next step, and the session's setting for them stays."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    folders = spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()

    def shuffled() -> set[Path]:
        return {file for folder in folders for file in Path(folder).rglob("shuffle_*.data")}

    before, value = shuffled(), spark.conf.get(setting)
    D.find_dependencies(jobs.extract(spark, tables("sf0.001")), stewardship.DEPENDENCY_FIELDS)
    assert not shuffled() - before and spark.conf.get(setting) == value


def test_no_rows_have_no_dependencies(spark):
    rows = extract(spark, [])
    assert D.find_dependencies(rows, ["CountryCode", "StateCode", "Status"]) == []
    assert D.exception_rows(rows, [], D.usual_values(rows, []), ["source_line"]).collect() == []


def close(estimate, exact):
    return estimate == exact == 0 or abs(estimate - exact) <= 0.1 * exact


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_profiles_are_close_to_exact_counts(spark, table_set):
    folder = tables(table_set)
    raw = jobs.extract(spark, folder).collect()
    files = defaultdict(list)
    for r in raw:
        files[r.source_file].append(r)
    got = {(r.source_file, r.column_name): r for r in stewardship.file_profiles(spark, folder).collect()}
    assert len(got) == len(files) * len(entity.FIELDS)
    seen = defaultdict(set)
    for name in sorted(files, key=lambda f: (min(r.received_at for r in files[f]), f)):
        for c in entity.FIELDS:
            values = [r[c] for r in files[name] if r[c] is not None]
            seen[c].update(values)
            p = got[name, c]
            assert (p.rows, p.filled_rows) == (len(files[name]), len(values))
            assert close(p.distinct_values, len(set(values))) and close(p.distinct_so_far, len(seen[c])), (name, c)


def test_only_new_files_are_profiled(spark, scratch_dir):
    """A second run reads nothing again, and one for each file gives what one for all gives."""
    folder, store = tables("sf0.001"), f"{scratch_dir}/profiles"
    raw = jobs.extract(spark, folder)
    first = raw.agg(F.min("source_file")).first()[0]
    P.file_profiles(raw.where(F.col("source_file") == first)).write.parquet(store)
    parts = stewardship.file_profiles(spark, folder, store).collect()
    stored = spark.read.parquet(store)
    assert stored.count() == stored.select("source_file", "column_name").distinct().count() == len(parts)
    again = stewardship.file_profiles(spark, folder, store).collect()
    assert spark.read.parquet(store).count() == len(parts)
    whole = P.combined_profiles(P.file_profiles(raw)).collect()
    assert sorted(map(str, parts)) == sorted(map(str, again)) == sorted(map(str, whole))
