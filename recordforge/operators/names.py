"""Similar names, found exactly and without comparing all names that start alike, and rows that share a name.

Names of one pair share their first token, so only the rest of them can differ.
A longer name of length L allows ``k = (1 - similarity) * L`` edits.  If the
rest of the other name is cut into k + 1 pieces, the edits leave one of them
whole, and the longer name holds it at most a few places further left or right.
So the join key is the first token, the shorter name's length and one piece:
however common a token is, its names are spread over many keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordforge import entity
from recordforge.functions.text import normalize_name
from recordforge.operators.fuzzy import name_similarity

ORIGIN = (entity.SOURCE_FILE, entity.SOURCE_LINE)


def _range(low: Column, high: Column) -> Column:
    """low, low + 1 ... high; NULL if there is nothing between them."""
    return F.when(low <= high, F.sequence(low, high))


def _pieces(names: DataFrame) -> DataFrame:
    """Cut ``size`` characters into k + 1 pieces, the last ones longer by one: piece number, start and width."""
    return (
        names.withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("k"))))
        .withColumn("short", F.expr("k + 1 - size % (k + 1)"))
        .withColumn("width", F.expr("size div (k + 1) + if(piece >= short, 1, 0)").cast("int"))
        .withColumn("start", F.expr("piece * (size div (k + 1)) + greatest(piece - short, 0)").cast("int"))
    )


def similar_names(names: DataFrame, similarity: float = 0.85) -> DataFrame:
    """Pairs (a, b) of different normalised names in column ``name`` with one first token and at least this similarity."""
    edits = 1.0 - similarity + 1e-9
    rest = F.expr("substring(name, length(token) + 1)")
    known = names.select("name").distinct().withColumn("token", F.substring_index("name", " ", 1)).withColumns({"rest": rest, "length": F.length("name")})

    # A name can be the shorter one of pairs that allow different numbers of edits.
    most = F.floor(F.floor(F.col("length") / (1.0 - edits)) * edits)
    fewest = F.floor(F.col("length") * edits)
    shorter = _pieces(known.withColumn("size", F.length("rest")).withColumn("k", F.explode(F.sequence(fewest.cast("int"), most.cast("int")))))
    shorter = shorter.select("token", "size", "k", "piece", F.expr("substring(rest, start + 1, width)").alias("text"), F.col("name").alias("a"))

    longer = known.withColumn("k", fewest.cast("int")).withColumn("less", F.explode(F.expr("sequence(0, k)")))
    longer = _pieces(longer.withColumn("size", F.length("rest") - F.col("less")).where("size >= 0"))
    # Edits before a piece move it, and edits after it must make up for the rest of the difference in length.
    low = F.expr("greatest(0, start - piece, start + less - (k - piece))")
    high = F.expr("least(length(rest) - width, start + piece, start + less + (k - piece))")
    longer = longer.withColumn("at", F.explode(_range(low, high)))
    longer = longer.select("token", "size", "k", "piece", F.expr("substring(rest, at + 1, width)").alias("text"), F.col("name").alias("b"))

    met = shorter.join(longer, ["token", "size", "k", "piece", "text"])
    # Of two equally long names, each is once the shorter one.
    once = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    close = F.levenshtein(F.col("a"), F.col("b")) <= F.col("k")
    return met.where(once & close).select("a", "b").distinct().where(name_similarity(F.col("a"), F.col("b")) >= similarity)


def similar_name_pairs(rows: DataFrame, similarity: float = 0.85) -> DataFrame:
    """Unordered pairs of ``rows`` whose normalised names share the first token and are at least this similar.

    Left is the row with the smaller file and line.  Rows without a name, or
    whose name has no letter, mark or digit, are in no pair.
    """
    named = rows.select(F.struct(*ORIGIN).alias("at"), F.col(entity.NAME).alias("own"), normalize_name(F.col(entity.NAME)).alias("name")).where("name <> ''")
    named = named.checkpoint()
    a, b = (named.select(F.col("name").alias(k), F.col("at").alias(f"{k}_at"), F.col("own").alias(f"{k}_own")) for k in "ab")
    similar = similar_names(named, similarity).join(a, "a").join(b, "b")
    equal = a.join(b, (F.col("a") == F.col("b")) & (F.col("a_at") < F.col("b_at")))
    both = similar.unionByName(equal)
    ahead = F.col("a_at") < F.col("b_at")
    left, right = (F.when(first, F.struct(F.col("a_at").alias("at"), F.col("a_own").alias("own"))).otherwise(F.struct(F.col("b_at").alias("at"), F.col("b_own").alias("own"))) for first in (ahead, ~ahead))
    return both.select(left.alias("l"), right.alias("r"), name_similarity(F.col("a"), F.col("b")).alias("name_similarity")).select(
        F.col(f"l.at.{ORIGIN[0]}").alias("left_file"), F.col(f"l.at.{ORIGIN[1]}").alias("left_line"),
        F.col(f"r.at.{ORIGIN[0]}").alias("right_file"), F.col(f"r.at.{ORIGIN[1]}").alias("right_line"),
        F.col("l.own").alias("left_name"), F.col("r.own").alias("right_name"), "name_similarity",
    )


#: Registry columns that may confirm that two rows with one name are one entity.
CONFIRMING = ("incorporation_date", "country_code", "state_code", "contact_email")


def link_candidates(changes: DataFrame, registry: DataFrame) -> DataFrame:
    """New rows without a registration number, each with every registered entity that bears the same normalised name.

    ``changes`` has the registry columns and ``change_kind``.  ``agreeing_fields``
    counts the columns of ``CONFIRMING`` that are filled and equal on both sides.
    """
    new = changes.where("change_kind = 'new' and registration_number is null")
    new = new.select("entity_name", normalize_name(F.col("entity_name")).alias("name"), F.struct(*CONFIRMING).alias("new")).where("name <> ''")
    registered = registry.where("registration_number is not null").select(
        normalize_name(F.col("entity_name")).alias("name"), "entity_id", F.col("entity_name").alias("registered_name"), "registration_number", F.struct(*CONFIRMING).alias("known")
    )
    agreeing = [F.when(F.col(f"new.{c}") == F.col(f"known.{c}"), 1).otherwise(0) for c in CONFIRMING]
    return new.join(registered, "name").select(
        "entity_name", "entity_id", "registered_name", "registration_number", F.aggregate(F.array(*agreeing), F.lit(0), lambda a, b: a + b).alias("agreeing_fields")
    )
