"""Fuzzy duplicate pairs and their clusters.

score = w_name * name_similarity + w_reg * reg_match.  With the shipped
weights (0.4 and 0.6) and threshold (0.85), a pair can only reach the
threshold when its registration numbers match, so pairs are blocked exactly
on the normalised registration number and a log-length band: an equi-join,
never a cross join.  Neither the band nor the length filter can remove a
qualifying pair, because edit distance is at least the length difference.

Deduplicated input holds one row per exact registration number, so a block
holds only the spelling variants (case, spaces) of one number.

Clusters are connected components of the pairs, over the linked rows only.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordforge import entity
from recordforge.functions.text import normalize_spaces, strip_all_spaces
from recordforge.operators.components import connected_components

FILE, LINE = entity.SOURCE_FILE, entity.SOURCE_LINE


def name_similarity(a, b):
    """1 - edit distance / longer length, over code points."""
    longest = F.greatest(F.length(a), F.length(b))
    return F.lit(1.0) - F.levenshtein(a, b).cast("double") / longest.cast("double")


def match_pairs(
    rows: DataFrame,
    threshold: float = 0.85,
    name_weight: float = 0.4,
    reg_weight: float = 0.6,
) -> DataFrame:
    """Unordered pairs of rows scoring at least ``threshold``; left is the smaller (file, line)."""
    if name_weight >= threshold:
        raise ValueError("name-only matches can reach the threshold; they need a name blocking key")
    min_sim = (threshold - reg_weight) / name_weight
    base = rows.where(F.col(entity.NAME).isNotNull() & F.col(entity.REGISTRATION).isNotNull()).select(
        F.col(FILE).alias("f"),
        F.col(LINE).alias("l"),
        normalize_spaces(F.col(entity.NAME)).alias("n"),
        strip_all_spaces(F.col(entity.REGISTRATION)).alias("r"),
    ).withColumn("len", F.length("n"))
    # Edit distance is at least the length difference, so a qualifying pair has
    # shorter >= min_sim * longer.  Log-length bands of ratio 1 / min_sim then
    # put any such pair in the same or adjacent bands: one side keeps its band,
    # the other is offered to its band and both neighbours, and the band joins
    # the equi-join key.  Each pair still meets exactly once.
    # The bands are a millionth wider than the bound, a margin far above the
    # rounding of the logarithms, so a pair exactly at the bound stays adjacent.
    ratio = (1.0 / min_sim) * (1.0 + 1e-6) if min_sim > 0 else None
    if ratio is not None and ratio > 1.0 + 1e-6:
        band = F.floor(F.log(F.col("len").cast("double")) / F.lit(math.log(ratio)))
    else:
        band = F.lit(0)
    base = base.withColumn("band", band.cast("bigint"))
    a = base.alias("a")
    b = base.withColumn("band", F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1))).alias("b")
    before = (F.col("a.f") < F.col("b.f")) | ((F.col("a.f") == F.col("b.f")) & (F.col("a.l") < F.col("b.l")))
    longest = F.greatest(F.col("a.len"), F.col("b.len"))
    # Slack of one character keeps the pre-filter a superset of the exact test.
    length_ok = F.abs(F.col("a.len") - F.col("b.len")) <= (F.lit(1.0 - min_sim) * longest + F.lit(1.0))
    same_block = (F.col("a.r") == F.col("b.r")) & (F.col("a.band") == F.col("b.band"))
    pairs = a.join(b, same_block & before & length_ok, "inner")
    sim = name_similarity(F.col("a.n"), F.col("b.n"))
    score = F.lit(name_weight) * sim + F.lit(reg_weight) * F.lit(1.0)
    return (
        pairs.select(
            F.col("a.f").alias("left_file"),
            F.col("a.l").alias("left_line"),
            F.col("b.f").alias("right_file"),
            F.col("b.l").alias("right_line"),
            sim.alias("name_similarity"),
            score.alias("score"),
        ).where(F.col("score") >= F.lit(threshold))
    )


def clusters(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every row with a name, with the smallest (file, line) of its cluster."""
    node = F.struct(F.col(FILE).alias("f"), F.col(LINE).alias("l"))
    edges = pairs.select(
        F.struct(F.col("left_file").alias("f"), F.col("left_line").alias("l")).alias("src"),
        F.struct(F.col("right_file").alias("f"), F.col("right_line").alias("l")).alias("dst"),
    )
    labels = connected_components(edges)
    named = rows.where(F.col(entity.NAME).isNotNull()).withColumn("node", node)
    out = named.join(labels, "node", "left").withColumn("label", F.coalesce(F.col("label"), F.col("node")))
    return out.select(
        FILE, LINE, entity.ID, F.col("label.f").alias("cluster_file"), F.col("label.l").alias("cluster_line")
    )
