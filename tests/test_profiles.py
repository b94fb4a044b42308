"""Approximate profiles within their stated error, exact ones against plain counting."""

from __future__ import annotations

from conftest import tables
from pyspark.sql import functions as F

from recordforge import entity
from recordforge.plans import jobs

MID = tables("sf0.01")


def test_approx_distinct_within_ten_percent(spark):
    raw = jobs.extract(spark, MID)
    got = {r.column_name: r.approx_distinct for r in jobs.approx_distinct_profile(spark, MID).collect()}
    for c in entity.FIELDS:
        exact = raw.select(F.count_distinct(c)).collect()[0][0]
        assert abs(got[c] - exact) <= 0.1 * max(exact, 1), c


def test_length_quantiles_within_one_percent_of_rank(spark):
    cleaned = jobs.cleaned(spark, MID)
    got = {r.column_name: r for r in jobs.field_length_quantiles(spark, MID).collect()}
    for c in [f for f in entity.FIELDS if f not in entity.DATE_FIELDS]:
        lengths = sorted(r[0] for r in cleaned.select(F.length(c)).where(F.col(f"length({c})").isNotNull()).collect())
        n = len(lengths)
        if n == 0:
            assert got[c].p50 is None
            continue
        assert got[c].max_length == lengths[-1]
        for p, v in ((0.5, got[c].p50), (0.9, got[c].p90), (0.99, got[c].p99)):
            lo = lengths[max(0, int(p * n - 0.01 * n) - 1)]
            hi = lengths[min(n - 1, int(p * n + 0.01 * n))]
            assert lo <= v <= hi, (c, p)


def test_match_model_accuracy(spark):
    preds = jobs.match_model_train(spark, MID)
    labels = spark.read.parquet(f"{MID}/match_labels.parquet")
    j = preds.join(labels.select("pair_id", "same_entity"), "pair_id")
    acc = j.select(F.avg((F.col("predicted") == F.col("same_entity")).cast("double"))).collect()[0][0]
    assert j.count() > 0.9 * labels.count() * 0.9 and acc >= 0.9
    assert preds.select("pair_id").distinct().count() == preds.count()
