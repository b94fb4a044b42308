"""Registry merge and comparison rules on hand-made rows."""

from __future__ import annotations

import datetime as dt

from recordforge.operators import registry as R
from recordforge.operators.target import add_load_columns

SCHEMA = (
    "entity_id bigint, entity_name string, entity_type string, registration_number string, "
    "incorporation_date date, country_code string, state_code string, status string, industry string, "
    "contact_email string, last_update date, created_at timestamp"
)
BATCH = SCHEMA.split(", ", 1)[1].rsplit(", ", 1)[0]
T0, T1 = dt.datetime(2024, 1, 1), dt.datetime(2026, 6, 1)


def reg_row(i, name, reg, status="Active"):
    return (i, name, "Company", reg, None, "US", None, status, None, None, None, T0)


def batch_row(name, reg, status="Active"):
    return (name, "Company", reg, None, "US", None, status, None, None, None)


def test_upsert_rules(spark):
    registry = spark.createDataFrame(
        [reg_row(1, "Acme", "R1"), reg_row(2, "Acme again", "R1"), reg_row(3, "Beta", None),
         reg_row(4, "Gamma", "G1")],
        SCHEMA,
    )
    batch = spark.createDataFrame(
        [batch_row("Acme Ltd", "R1", "Inactive"), batch_row("Beta", None, "Pending"), batch_row("Gamma", None),
         batch_row("Delta", "D1")],
        BATCH,
    )
    out = {r.entity_id: r for r in R.upsert(registry, batch, T1).collect()}
    # Every registry row holding the number takes the batch values and keeps its id and load time.
    assert out[1].entity_name == out[2].entity_name == "Acme Ltd" and out[1].status == "Inactive"
    assert out[1].created_at == T0
    # A name key matches only registry rows without a number.
    assert out[3].status == "Pending"
    assert out[4].entity_name == "Gamma" and out[4].registration_number == "G1"
    new = [r for i, r in out.items() if i not in (1, 2, 3, 4)]
    assert sorted(r.entity_name for r in new) == ["Delta", "Gamma"]
    assert all(r.entity_id > 4 and r.created_at == T1 for r in new)


def test_change_kinds(spark):
    registry = spark.createDataFrame([reg_row(1, "Acme", "R1"), reg_row(2, "Beta", None)], SCHEMA)
    batch = spark.createDataFrame(
        [batch_row("Acme", "R1"), batch_row("Beta", None, "Pending"), batch_row("New", "N1")], BATCH
    )
    got = {r.entity_name: r.change_kind for r in R.change_detection(batch, registry).collect()}
    assert got == {"Acme": "unchanged", "Beta": "changed", "New": "new"}


def test_repeated_loads_and_duplicate_keys(spark):
    registry = spark.createDataFrame(
        [reg_row(5, "Acme", "R1"), reg_row(9, "Acme", "R1"), reg_row(7, "Acme", "R1", "Closed"),
         reg_row(8, "Solo", None), reg_row(11, "Solo", None)],
        SCHEMA,
    )
    pairs = sorted((r.entity_id, r.kept_entity_id) for r in R.repeated_loads(registry).collect())
    assert pairs == [(9, 5), (11, 8)]
    assert {(r.registration_number, r.row_count) for r in R.duplicate_keys(registry).collect()} == {("R1", 3)}


def test_load_columns_never_collide(spark):
    registry = spark.createDataFrame([reg_row(41, "Acme", "R1")], SCHEMA)
    batch = spark.createDataFrame([batch_row(f"N{i}", f"K{i}") for i in range(20)], BATCH).repartition(4)
    ids = [r.entity_id for r in add_load_columns(batch, T1, registry).collect()]
    assert len(set(ids)) == 20 and min(ids) > 41
