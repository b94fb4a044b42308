"""The skew-safe range scans against brute force, with a hot group and a group of identical rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from recordforge.operators.ordered import min_of_following, rank_in_groups


def data(spark, seed=3, n=3000):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", None, "c"])
        if i % 10 == 0:
            rows.append(("copies", 1, dt.datetime(2026, 1, 1)))  # a group of identical rows
        else:
            rows.append((g, rnd.randint(0, 500), dt.datetime(2026, 1, 1) + dt.timedelta(seconds=rnd.randint(0, 10**6))))
    return spark.createDataFrame(rows, "g string, v int, t timestamp")


def test_rank_in_groups_matches_brute_force(spark):
    df = data(spark)
    ranked = rank_in_groups(df, ["g"], [F.col("v").desc(), F.col("t").asc()], "r").collect()
    by_group = {}
    for row in ranked:
        by_group.setdefault(row.g, []).append(row)
    assert sum(len(v) for v in by_group.values()) == df.count()
    for rows in by_group.values():
        assert sorted(r.r for r in rows) == list(range(1, len(rows) + 1))
        ordered = sorted(rows, key=lambda r: r.r)
        keys = [(-r.v, r.t) for r in ordered]
        assert keys == sorted(keys)


def test_global_position(spark):
    df = data(spark, seed=4, n=500)
    pos = rank_in_groups(df, [], [F.col("v").asc()], "p").collect()
    assert sorted(r.p for r in pos) == list(range(1, 501))
    assert [r.v for r in sorted(pos, key=lambda r: r.p)] == sorted(r.v for r in pos)


def test_min_of_following_matches_brute_force(spark):
    df = data(spark, seed=5, n=2000)
    got = min_of_following(df, ["g"], "v", "t", "m").collect()
    rows = [(r.g, r.v, r.t) for r in got]
    for r in got:
        later = [t for g, v, t in rows if g == r.g and v > r.v]
        assert r.m == (min(later) if later else None)


def test_times_survive_the_repeated_autumn_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.range(7200).select(F.lit("a").alias("g"), "id", F.timestamp_seconds(F.lit(1793507400) + F.col("id")).alias("t"))
        got = min_of_following(df, ["g"], "id", "t", "m").where("id < 7199 and unix_seconds(m) <> unix_seconds(t) + 1")
        assert got.count() == 0
        ranked = rank_in_groups(df, ["g"], [F.col("t")], "r")
        assert ranked.where("unix_seconds(t) <> 1793507400 + r - 1").count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
