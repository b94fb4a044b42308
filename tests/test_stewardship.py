"""The steward jobs against reference SQL, and similar names against all pairs. Names and rows are made up for these tests."""

from __future__ import annotations

import random
import re

import pytest
from compare import diff, duck
from conftest import tables
from pyspark.sql import functions as F
from rows import extract

from recordforge.operators.names import similar_name_pairs
from recordforge.plans import stewardship
from recordforge.plans.reference import stewardship as reference

REFERENCE = {
    "golden_record_load": reference.GOLDEN_RECORDS,
    "quarantine_reload": reference.RELOADED_QUARANTINE,
    "registry_history": reference.REGISTRY_HISTORY,
    "registry_at_arrival": reference.REGISTRY_AT_ARRIVAL,
    "registry_link_candidates": reference.LINK_CANDIDATES,
    "alias_proposals": reference.ALIAS_PROPOSALS,
}


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference(spark, name, table_set):
    folder = tables(table_set)
    problem = diff(getattr(stewardship, name)(spark, folder), duck(folder), REFERENCE[name])
    assert problem is None, problem


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def all_pairs(rows):
    """Every pair of (name, line) that qualifies, by comparing all names."""
    known = [(re.sub(r"[\W_]+", " ", (n or "").upper()).strip(), line, n) for line, n in rows]
    out = set()
    for k, (a, line_a, own_a) in enumerate(known):
        for b, line_b, own_b in known[k + 1 :]:
            if a and b and a.split(" ")[0] == b.split(" ")[0]:
                similarity = 1 - edit_distance(a, b) / max(len(a), len(b))
                if similarity >= 0.85:
                    out.add((line_a, line_b, own_a, own_b, round(similarity, 9)))
    return out


def similar(spark, names):
    rows = extract(spark, [{"EntityName": n} for n in names])
    got = {(r.left_line, r.right_line, r.left_name, r.right_name, round(r.name_similarity, 9)) for r in similar_name_pairs(rows).collect()}
    return got, all_pairs([(k + 2, n) for k, n in enumerate(names)])


def test_similar_names_equal_all_pairs(spark):
    rnd = random.Random(4)
    names = [None, "", " . ", "Straße 1", "STRASSE 1", "Café Ltd", "Cafe Ltd", "A", "a", "A B", "A-B", "AB", "Q" * 40, "Q" * 40 + " x", "Q" * 40 + " yzzzz"]
    for _ in range(60):
        base = rnd.choice(["Acon", "Zoë", "International"]) + " " + " ".join("".join(rnd.choices("abcdeé", k=rnd.randint(1, 8))) for _ in range(rnd.randint(0, 5)))
        names.append(base)
        for _ in range(5):
            text = list(base)
            for _ in range(rnd.randint(1, 5)):
                at = rnd.randrange(len(text))
                text[at : at + rnd.randint(0, 1)] = rnd.choices("abcd ,", k=rnd.randint(0, 1))
            names.append("".join(text))
    got, expected = similar(spark, names)
    assert got == expected and len(expected) > 100


def test_one_common_first_token_spreads_over_many_keys(spark):
    """Names that share their first token and end alike meet only where a piece of them agrees."""
    rnd = random.Random(5)
    names = ["Common " + "".join(rnd.choices("abcdefghijklmnop", k=14)) for _ in range(3000)]
    rows = extract(spark, [{"EntityName": n} for n in [*names, names[0][:-1] + "z"]])
    pairs = similar_name_pairs(rows)
    assert {(r.left_line, r.right_line) for r in pairs.collect()} == {(2, 3002)}


def test_golden_rows_do_not_depend_on_order(spark):
    rnd = random.Random(6)
    rows = []
    for k in range(400):
        number = "0000" if k % 3 == 0 else rnd.choice([None, "R1", "R2"])
        fields = {c: rnd.choice([None, "", f"{c}{rnd.randint(0, 3)}"]) for c in ("EntityName", "CountryCode", "StateCode", "Industry", "ContactEmail")}
        rows.append({"EntityID": str(k % 50), "RegistrationNumber": number, **fields})
    from recordforge.operators.golden import filled_values, golden_records

    table = extract(spark, rows).withColumns({c: F.col(c).cast("date") for c in ("IncorporationDate", "LastUpdate")}).withColumn("EntityName", F.nullif("EntityName", F.lit("")))
    a, b = golden_records(table.repartition(7)), golden_records(table.orderBy(F.desc("source_line")).coalesce(1))
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    values = {(r.source_line, f): v for r in table.collect() for f, v in r.asDict().items()}
    assert all(values[f.source_line, f.field] == f.value for f in filled_values(a).collect())
    assert a.agg(F.sum("group_rows")).first()[0] == 400
    assert golden_records(table.limit(0)).count() == 0


def test_repeating_the_latest_upsert_adds_no_version(spark):
    from recordforge.operators.history import registry_history
    from recordforge.plans import jobs

    folder = tables("odd")
    cleaned, registry = jobs.cleaned(spark, folder), jobs.registry(spark, folder)
    latest = cleaned.groupBy("source_file").agg(F.max("received_at").alias("t")).orderBy(F.desc("t")).first()
    again = cleaned.where(F.col("source_file") == latest["source_file"]).withColumns(
        {"source_file": F.lit("again"), "received_at": F.lit(latest["t"]) + F.expr("interval 1 day")}
    )
    once, twice = registry_history(registry, cleaned), registry_history(registry, cleaned.unionByName(again))
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


def test_crowded_entities_have_the_same_history(spark, monkeypatch):
    from recordforge.operators import history
    from recordforge.plans import jobs

    tables_read = jobs.registry(spark, tables("odd")), jobs.cleaned(spark, tables("odd"))
    run = lambda: [sorted(map(str, f(*tables_read).collect())) for f in (history.registry_history, history.registry_at_arrival)]
    ordinary = run()
    monkeypatch.setattr(history, "CROWDED_ROWS", 2)
    monkeypatch.setattr(history, "MANY_FILES", 1)
    assert run() == ordinary and all(ordinary)


def test_history_moves_rows_twice_and_copies_none(spark):
    """Once to deduplicate each upsert, once to bring an entity's states together; the third exchange holds one row per file."""
    from recordforge.operators.history import registry_history
    from recordforge.plans import jobs

    plan = registry_history(jobs.registry(spark, tables("odd")), jobs.cleaned(spark, tables("odd")))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 3 and "ExistingRDD" not in plan


def test_reload_splits_the_quarantine(spark):
    from recordforge.plans import jobs
    from recordforge.sources.sinks import read_text_folder

    folder = tables("odd")
    first = jobs.batch_outputs(spark, folder, "entity_batch_load")
    columns = jobs.quarantine_reasons(spark, folder).columns
    quarantined = read_text_folder(spark, first.quarantine_path, columns).count()
    registered = spark.read.parquet(first.registry_path).count()
    out = stewardship.reload_quarantine(
        spark, first.quarantine_path, stewardship.CORRECTIONS, jobs.run_folder(spark, "reload"), jobs.now(), registry_path=first.registry_path
    )
    loaded = out.loaded.count()
    assert loaded > 0 and loaded + read_text_folder(spark, out.quarantine_path, columns).count() == quarantined
    assert spark.read.parquet(first.registry_path).count() == registered + loaded
    none = stewardship.reload_quarantine(spark, first.quarantine_path, {}, jobs.run_folder(spark, "reload"), jobs.now())
    assert none.loaded.count() == 0


def current_versions(con):
    """Registry columns of each entity's current version, by key."""
    return {row[:2]: row[2:12] for row in con.execute(reference.REGISTRY_HISTORY).fetchall() if row[-1] is None}


def test_withdrawn_files_leave_the_registry(spark):
    folder = tables("sf0.001")
    old, new = duck(folder), duck(folder)
    new.execute(
        f"CREATE OR REPLACE VIEW entity_extract AS SELECT * FROM read_parquet('{folder}/entity_extract.parquet') WHERE source_file NOT IN "
        "(SELECT source_file FROM load_log GROUP BY 1 HAVING NOT bool_or(outcome = 'succeeded'))"
    )
    before, after = current_versions(old), current_versions(new)
    expected = {
        (*key, "restored" if key in after else "removed", *after.get(key, [None] * 10))
        for key in before.keys() | after.keys()
        if before.get(key) != after.get(key)
    }
    got = stewardship.withdraw_failed_loads(spark, folder).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 0


def test_withdrawal_copies_no_states(spark):
    """Only the corrected registry is written; the comparison reads the tables themselves."""
    plan = stewardship.withdraw_failed_loads(spark, tables("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "ExistingRDD" not in plan


def test_withdrawal_moves_each_row_once(spark, monkeypatch):
    """One exchange brings an entity's rows together, for its version with the files and that without them; crowded entities end alike."""
    from recordforge.operators import history
    from recordforge.plans import jobs

    registry, cleaned = jobs.registry(spark, tables("odd")), jobs.cleaned(spark, tables("odd"))
    withdrawn = cleaned.groupBy("source_file").count().orderBy("source_file").limit(1)
    ordinary = history.corrected_registry(registry, cleaned, withdrawn)
    assert ordinary._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(key_kind") == 1
    monkeypatch.setattr(history, "CROWDED_ROWS", 2)
    monkeypatch.setattr(history, "MANY_FILES", 1)
    crowded = history.corrected_registry(registry, cleaned, withdrawn)
    assert sorted(map(str, crowded.collect())) == sorted(map(str, ordinary.collect()))
    assert ordinary.where("action is not null").count() > 0


def test_impact_of_settings(spark):
    from recordforge.plans import jobs

    folder = tables("odd")
    got = stewardship.settings_impact(spark, folder).collect()
    loaded = {"old": jobs.map_to_target(spark, folder), "new": jobs.configured_batch_load(spark, folder)}
    by_key = {
        run: {("registration", r.registration_number) if r.registration_number else ("name", r.entity_name): r for r in rows.collect()}
        for run, rows in loaded.items()
    }
    old, new = by_key["old"], by_key["new"]
    expected = {(*k, "loaded", "quarantined", None) for k in old.keys() - new.keys()} | {(*k, "quarantined", "loaded", None) for k in new.keys() - old.keys()}
    for k in old.keys() & new.keys():
        if changed := [c for c, a, b in zip(old[k].__fields__, old[k], new[k], strict=True) if a != b]:
            expected.add((*k, "loaded", "loaded", ",".join(changed)))
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 0
    assert stewardship.settings_impact(spark, folder, new={}).count() == 0
    with pytest.raises(ValueError):
        stewardship.settings_impact(spark, "no such folder", new={"unknown": 1})
