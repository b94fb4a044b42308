"""Streams stopped and restarted part-way end where the batch computation over all rows ends."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F
from rows import extract, value_map

from recordforge.operators.clean import clean
from recordforge.operators.dedup import deduplicate
from recordforge.operators.rules import quarantine_reasons, rejection_reasons, validation_flags
from recordforge.operators.target import map_to_target
from recordforge.streaming import load, quality


def arriving_rows(seed=1, n=240):
    """Made-up extract rows with repeated keys, invalid survivors and rows that arrive hours late."""
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        late = rnd.random() < 0.1
        out.append({
            "EntityID": str(1000 + i),
            "EntityName": rnd.choice([None, "Acme", "Beta", "Gamma Ltd", "x" * 160]),
            "EntityType": rnd.choice(["Company", "LLC", None, "Trust"]),
            "RegistrationNumber": rnd.choice([None, "00000000", "R1", "R2", "R3"]),
            "Status": rnd.choice(["Y", "Closed", None, "Active"]),
            "LastUpdate": rnd.choice([None, "1/2/20", "5/6/22"]),
            "ContactEmail": rnd.choice([None, "a@b.test"]),
            "source_file": f"f{i % 3}.csv",
            "source_line": i + 2,
            "received_at": dt.datetime(2026, 1, 1) + dt.timedelta(minutes=20 * i - (rnd.randint(60, 3000) if late else 0)),
        })
    return out


def write_batches(spark, rows, folder, start, stop, per_file=40):
    for k in range(start, stop, per_file):
        extract(spark, rows[k : min(k + per_file, stop)]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part_{k:05d}")


def test_stream_load_equals_batch_after_restart(spark, scratch_dir):
    rows = arriving_rows()
    # Group RX: a valid survivor first, then a more complete but invalid row (LLC) that must evict it.
    rows[5] = dict(rows[5], RegistrationNumber="RX", EntityName="Rex", EntityType="Company", Status="Active",
                   LastUpdate=None, ContactEmail=None)
    rows[200] = dict(rows[200], RegistrationNumber="RX", EntityName="Rex", EntityType="LLC", Status="Active",
                     LastUpdate="1/2/20", ContactEmail="a@b.test")
    src, root = f"{scratch_dir}/src", f"{scratch_dir}/state"
    vm = value_map(spark)
    write_batches(spark, rows, src + "/a", 0, 120)
    load.run_stream_load(spark, src + "/*/*", vm, root)
    first = Counter(load.registry(spark, root).collect())
    assert load.snapshot(spark, root) >= 0
    assert Counter(load.registry(spark, root).collect()) == first
    write_batches(spark, rows, src + "/b", 120, 240)
    load.run_stream_load(spark, src + "/*/*", vm, root)
    expected = map_to_target(validation_flags(deduplicate(clean(extract(spark, rows), vm))))
    assert Counter(load.registry(spark, root).collect()) == Counter(expected.collect())
    assert any(r.registration_number == "RX" for r in first)
    assert not any(r.registration_number == "RX" for r in expected.collect())
    load.run_stream_load(spark, src + "/*/*", vm, root)
    assert Counter(load.registry(spark, root).collect()) == Counter(expected.collect())
    batch_quarantine = quarantine_reasons(validation_flags(deduplicate(clean(extract(spark, rows), vm))))
    assert Counter(load.quarantine(spark, root).collect()) == Counter(batch_quarantine.collect())


def test_stream_load_carries_no_state(spark, scratch_dir):
    """A micro-batch costs what its own rows cost: a better row that came in an earlier batch is found on reading."""
    better = {"EntityName": "Acme", "EntityType": "Company", "RegistrationNumber": "R1", "Status": "Active"}
    for k, row in enumerate([better, {**better, "Status": None}]):
        extract(spark, [row]).coalesce(1).write.parquet(f"{scratch_dir}/src/part_{k}")
        queries = load.start_stream_load(spark, f"{scratch_dir}/src/*", value_map(spark), f"{scratch_dir}/state")
        for q in queries:
            q.awaitTermination()
        assert all(p["numInputRows"] == 0 or not p["stateOperators"] for q in queries for p in q.recentProgress)
    assert [r.status for r in load.registry(spark, f"{scratch_dir}/state").collect()] == ["Active"]


def test_stream_counts_and_quarantine_survive_restart(spark, scratch_dir):
    rows = arriving_rows(seed=2)
    src, root = f"{scratch_dir}/src", f"{scratch_dir}/state"
    vm = value_map(spark)
    write_batches(spark, rows, src + "/a", 0, 100)
    quality.start_rejection_counts(spark, src + "/*/*", vm, root).awaitTermination()
    quality.start_stream_quarantine(spark, src + "/*/*", vm, root).awaitTermination()
    write_batches(spark, rows, src + "/b", 100, 240)
    quality.start_rejection_counts(spark, src + "/*/*", vm, root).awaitTermination()
    quality.start_stream_quarantine(spark, src + "/*/*", vm, root).awaitTermination()
    judged = validation_flags(clean(extract(spark, rows), vm))
    hours = judged.groupBy(F.date_trunc("hour", "received_at").alias("window_start")).agg(
        F.count("*").alias("rows"), F.count_if(~F.col("is_valid")).alias("rejected")
    )
    assert Counter(quality.rejection_counts(spark, root).collect()) == Counter(hours.collect())
    rejects = judged.where(~F.col("is_valid")).select(
        "source_file", "source_line", "received_at", rejection_reasons().alias("rejection_reasons")
    )
    assert Counter(quality.stream_quarantine(spark, root).collect()) == Counter(rejects.collect())
