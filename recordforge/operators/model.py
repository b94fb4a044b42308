"""A duplicate-pair classifier trained on steward labels, with out-of-fold predictions.

Pairs of extract rows are described by comparison features of their cleaned
fields (name edit similarity and word overlap, equal registration numbers,
emails, types, dates, codes ...).  A logistic regression from Spark MLlib
is trained k times, each time predicting the one fold it did not see; folds
are split by pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordforge import entity
from recordforge.functions.text import normalize_spaces, strip_all_spaces
from recordforge.operators.dedup import keep_best
from recordforge.operators.fuzzy import name_similarity

COMPARED = (
    "EntityType",
    "IncorporationDate",
    "CountryCode",
    "StateCode",
    "Status",
    "Industry",
    "ContactEmail",
    "LastUpdate",
)


def unambiguous_rows(cleaned: DataFrame, ident: str = entity.ID, fields: Sequence[str] = entity.FIELDS) -> DataFrame:
    """One row per id whose rows all agree on the business fields; ids reused with other content drop out."""
    content = F.struct(*[F.col(c) for c in fields])
    return (
        cleaned.where(F.col(ident).isNotNull())
        .groupBy(ident)
        .agg(F.count_distinct(content).alias("__versions"), F.min(content).alias("__row"))
        .where(F.col("__versions") == 1)
        .select("__row.*")
    )


def latest_labels(labels: DataFrame) -> DataFrame:
    """The latest review of each unordered id pair."""
    lo = F.least("left_id", "right_id")
    hi = F.greatest("left_id", "right_id")
    keyed = labels.withColumns({"__lo": lo, "__hi": hi})
    return keep_best(keyed, ["__lo", "__hi"], [F.col("reviewed_at").desc(), F.col("pair_id").desc()])


def _eq(a: Column, b: Column) -> Column:
    return F.coalesce((a == b).cast("double"), F.lit(0.0))


def _both(a: Column, b: Column) -> Column:
    return (a.isNotNull() & b.isNotNull()).cast("double")


def pair_features(pairs: DataFrame, rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """Join both sides' rows onto the pairs and compute comparison features."""
    left = rows.select(*[F.col(c).alias(f"l_{c}") for c in rows.columns])
    right = rows.select(*[F.col(c).alias(f"r_{c}") for c in rows.columns])
    j = pairs.join(left, F.col("left_id") == F.col(f"l_{entity.ID}")).join(
        right, F.col("right_id") == F.col(f"r_{entity.ID}")
    )
    ln, rn = normalize_spaces(F.col("l_EntityName")), normalize_spaces(F.col("r_EntityName"))
    lw, rw = F.split(ln, " "), F.split(rn, " ")
    lr, rr = strip_all_spaces(F.col("l_RegistrationNumber")), strip_all_spaces(F.col("r_RegistrationNumber"))
    feats = {
        "f_name_sim": F.coalesce(name_similarity(ln, rn), F.lit(0.0)),
        "f_name_words": F.coalesce(
            F.size(F.array_intersect(lw, rw)).cast("double") / F.size(F.array_union(lw, rw)).cast("double"), F.lit(0.0)
        ),
        "f_name_first": _eq(F.element_at(lw, 1), F.element_at(rw, 1)),
        "f_reg_eq": _eq(lr, rr),
        "f_reg_both": _both(lr, rr),
        "f_reg_placeholder": (F.coalesce(lr, F.lit("")).rlike("^0+$") | F.coalesce(rr, F.lit("")).rlike("^0+$")).cast(
            "double"
        ),
    }
    for c in COMPARED:
        feats[f"f_{c}_eq"] = _eq(F.col(f"l_{c}"), F.col(f"r_{c}"))
        feats[f"f_{c}_both"] = _both(F.col(f"l_{c}"), F.col(f"r_{c}"))
    out = j.withColumns(feats)
    return out, list(feats)


def train_out_of_fold(
    labels: DataFrame,
    cleaned: DataFrame,
    folds: int = 5,
    seed: int = 7,
) -> DataFrame:
    """(pair_id, p_same, predicted) for every usable latest label, each from a model that did not see it."""
    pairs = latest_labels(labels)
    labelled = labels.select(F.explode(F.array("left_id", "right_id")).alias(entity.ID)).distinct()
    rows = unambiguous_rows(cleaned.join(labelled, entity.ID, "left_semi"))
    data, names = pair_features(pairs, rows)
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    data = assembler.transform(
        data.withColumn("label", F.col("same_entity").cast("double")).withColumn(
            "__fold", F.pmod(F.xxhash64("__lo", "__hi", F.lit(seed)), F.lit(folds))
        )
    ).select("pair_id", "features", "label", "__fold")
    data = data.checkpoint()
    preds = None
    for k in range(folds):
        model = LogisticRegression(maxIter=100, regParam=0.001).fit(data.where(F.col("__fold") != k))
        p = model.transform(data.where(F.col("__fold") == k)).select(
            "pair_id", vector_to_array("probability")[1].alias("p_same")
        )
        preds = p if preds is None else preds.unionByName(p)
    return preds.select("pair_id", "p_same", (F.col("p_same") >= 0.5).alias("predicted"))
