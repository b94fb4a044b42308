"""Mix sources to target weights by Poisson replication.

Each source has a rate: the mean number of times one of its documents appears
in the mix.  A document's count is the inverse of the Poisson distribution at
a uniform number drawn from its id and the seed, so a rerun makes the same mix
and no source needs to be gathered or sorted.  Copies are then shuffled
globally by a hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A term of the distribution function is added for each count; at mean 64, larger counts have no chance to occur.
#: A count with a higher mean is the sum of several that are drawn on their own.
HIGHEST_MEAN, HIGHEST_COUNT = 64.0, 160
#: Up to so many sources, their rates are sent to every task; beyond, they are joined by a shuffle.
SENT_SOURCES = 100_000


def uniform(*keys: Column) -> Column:
    """A number in [0, 1) from the hash of the keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 52)) / F.lit(float(1 << 52))


def source_rates(docs: DataFrame, source: str = "source", weights: dict[str, float] | None = None, smoothing: float = 0.5, epochs: float = 1.0) -> DataFrame:
    """(source, rate) so that the mix has about ``epochs`` times the input's rows.

    ``weights`` gives each source's share of the mix; sources it leaves out get
    no rows.  Without it, shares follow source sizes to the power ``smoothing``,
    which lifts small sources and holds back large ones.  NULL is a source of its own.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.count(F.lit(1)).alias("n"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow(F.col("n").cast("double"), F.lit(smoothing)))
    else:
        given = docs.sparkSession.createDataFrame(list(weights.items()) or [(None, 0.0)], "source string, weight double")
        weighed = sizes.withColumnRenamed("source", "_source").join(given, F.col("_source").eqNullSafe(F.col("source")), "left").select(
            F.col("_source").alias("source"), "n", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight")
        )
    sums = weighed.agg(F.sum("weight").alias("w"), F.sum("n").alias("n")).first()
    if not sums["w"]:
        return weighed.select("source", F.lit(0.0).alias("rate"))
    rate = F.col("weight") / F.lit(float(sums["w"])) * F.lit(float(sums["n"]) * epochs) / F.col("n")
    return weighed.select("source", rate.alias("rate"))


def poisson_count(rate: Column, u: Column) -> Column:
    """The smallest count whose Poisson distribution function, with mean ``rate``, exceeds ``u``."""
    start = F.struct(F.lit(0).alias("count"), F.exp(-rate).alias("term"), F.exp(-rate).alias("below"))

    def step(s: Column, k: Column) -> Column:
        term = s["term"] * rate / k
        return F.when(u < s["below"], s).otherwise(F.struct(k.alias("count"), term.alias("term"), (s["below"] + term).alias("below")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(HIGHEST_COUNT)), start, step, lambda s: s["count"])


def copy_count(rate: Column, id: Column, seed: int) -> Column:
    """A Poisson count with any positive mean ``rate``, drawn from the id and the seed."""
    parts = F.ceil(rate / HIGHEST_MEAN)
    draws = F.transform(F.sequence(F.lit(1).cast("bigint"), parts), lambda k: F.when(k == 1, uniform(id, F.lit(seed))).otherwise(uniform(id, F.lit(seed), k)))
    return F.aggregate(draws, F.lit(0), lambda n, u: n + poisson_count(rate / parts, u))


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0, id: str = "doc_id", source: str = "source") -> DataFrame:
    """Repeat each document by its count and shuffle all copies; adds ``copy_no`` (from 1), replacing a column of that name.

    ``rates`` has one row for each source.  Rows with a source that has no rate
    are left out.  Rows repeating an id are drawn together; a NULL id counts as
    one id.
    """
    own = docs.drop("copy_no")
    rates = rates.select(F.col("source").alias("_source"), F.col("rate").cast("double").alias("_rate")).where("_rate > 0").checkpoint()
    if rates.count() <= SENT_SOURCES:
        rates = F.broadcast(rates)
    rated = own.join(rates, F.col(source).eqNullSafe(F.col("_source"))).withColumn("_count", copy_count(F.col("_rate"), F.col(id), seed))
    copies = rated.where("_count > 0").withColumn("copy_no", F.explode(F.sequence(F.lit(1), F.col("_count"))))
    order = F.xxhash64(F.col(id), F.col("copy_no"), F.lit(seed + 1))
    return copies.select(*own.columns, "copy_no").withColumn("_order", order).sort("_order").drop("_order")
