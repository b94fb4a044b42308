"""The registry's change history: every state of an entity, merged into versions with the interval in which each was valid.

States come from the registry's own rows and from successive upserts.  A run of
equal successive states is one version.  Each entity's rows are brought together
once, and built-in windows do the rest.  Entities with very many rows, such as a
placeholder number's, are scanned in sorted ranges instead, so none of them
fills a task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordforge import entity
from recordforge.operators.dedup import deduplicate, group_key, survivor_sort_key
from recordforge.operators.ordered import max_of_preceding, runs_of_equal
from recordforge.operators.registry import registry_key
from recordforge.operators.rules import Rule, validation_flags
from recordforge.operators.target import map_to_target

KEY = ("key_kind", "key_value")

#: An entity with more rows than this is scanned in sorted ranges.
CROWDED_ROWS = 100_000
#: Entities are counted in so many hashed buckets, and all entities of a crowded bucket are taken as crowded.
KEY_BUCKETS = 1 << 16
#: Up to so many files, their times are sent to every task instead of sorting the rows by file.
MANY_FILES = 100_000


def _parts(registry: DataFrame, cleaned: DataFrame) -> list[tuple[DataFrame, DataFrame, bool]]:
    """(registry rows, cleaned rows, crowded): the rows of ordinary entities and those without a key, then those of crowded entities, if any.

    Only bucket counts are shuffled, never the keys.  The driver receives the crowded buckets: at most one for each ``CROWDED_ROWS`` rows.
    """
    bucket = lambda key: F.when(key[0].isNotNull(), F.pmod(F.xxhash64(*key), F.lit(KEY_BUCKETS)))
    placed = [t.withColumn("__bucket", bucket(key)) for t, key in ((registry, registry_key()), (cleaned, group_key()))]
    buckets = placed[0].select("__bucket").unionAll(placed[1].select("__bucket")).where("__bucket is not null")
    crowded = buckets.groupBy("__bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWDED_ROWS).drop("n").collect()
    if not crowded:
        return [(registry, cleaned, False)]
    listed = F.broadcast(registry.sparkSession.createDataFrame(crowded, "__bucket bigint"))
    ways = (("left_anti", False), ("left_semi", True))
    return [(*[t.join(listed, "__bucket", how).drop("__bucket") for t in placed], is_crowded) for how, is_crowded in ways]


def registry_states(registry: DataFrame, time_col: str = "created_at", id_col: str = "entity_id") -> DataFrame:
    """Each registry row as a state of its entity from ``time_col`` on; of rows with one time the greatest id counts."""
    kind, value = registry_key()
    return registry.select(
        kind.alias("key_kind"), value.alias("key_value"), *entity.TARGET_NAMES, F.col(time_col).alias("at"), F.lit(0).alias("turn"), F.col(id_col).alias("place")
    )


def upsert_times(cleaned: DataFrame, withdrawn: DataFrame | None = None) -> DataFrame:
    """(file, at): when each file's upsert happens, its latest arrival.  A file without any arrival time has none.

    With ``withdrawn``, a table of files, ``kept`` tells which files are not in it.
    """
    times = cleaned.groupBy(entity.SOURCE_FILE).agg(F.max(entity.RECEIVED_AT).alias("at")).where("at is not null")
    if withdrawn is not None:
        listed = withdrawn.select(entity.SOURCE_FILE, F.lit(False).alias("kept")).distinct()
        times = times.join(listed, entity.SOURCE_FILE, "left").withColumn("kept", F.coalesce("kept", F.lit(True)))
    return F.broadcast(times) if times.limit(MANY_FILES + 1).count() <= MANY_FILES else times


def _with_times(cleaned: DataFrame, times: DataFrame) -> DataFrame:
    """``cleaned`` with the columns of ``times``, without the rows of files that have none."""
    # The second key keeps the join from reusing the aggregate's partitions, so that Spark can split the rows of a large file.
    check = F.xxhash64(entity.SOURCE_FILE)
    return cleaned.withColumn("__check", check).join(times.withColumn("__check", check), [entity.SOURCE_FILE, "__check"]).drop("__check")


def upsert_states(cleaned: DataFrame, rules: Sequence[Rule] | None = None, times: DataFrame | None = None) -> DataFrame:
    """The states that successive upserts bring: one for each valid deduplicated row of an upsert.

    An upsert holds the files whose latest arrival is the same time, and
    happens then.  Pass ``times`` when ``cleaned`` holds only some rows of its files.
    """
    times = upsert_times(cleaned) if times is None else times
    flagged = validation_flags(deduplicate(_with_times(cleaned, times), within=["at"]), rules)
    columns = (*entity.TARGET_COLUMNS, ("at", "at"))
    kind, value = registry_key()
    return map_to_target(flagged, columns).select(
        kind.alias("key_kind"), value.alias("key_value"), *entity.TARGET_NAMES, "at", F.lit(1).alias("turn"), F.lit(0).cast("bigint").alias("place")
    )


def versions(states: DataFrame, crowded: bool = True) -> DataFrame:
    """(key, registry columns, valid_from, valid_to): one row for each run of equal successive states of an entity.

    Of several states at one instant the last counts: the one with the greatest
    turn, then place.  ``valid_to`` is the next version's start and NULL for the
    current version.  Unless entities may be ``crowded``, one task handles each.
    """
    last = Window.partitionBy(*KEY, "at").orderBy(F.col("turn").desc(), F.col("place").desc(), *[F.col(c) for c in entity.TARGET_NAMES])
    # Rows dealt out by key serve the windows over (key, at) and those over the key alike.
    dealt = states if crowded else states.repartition(*KEY)
    single = dealt.withColumn("__rank", F.row_number().over(last)).where("__rank = 1").select(*KEY, *entity.TARGET_NAMES, F.col("at").alias("valid_from"))
    if crowded:
        return runs_of_equal(single, KEY, "valid_from", entity.TARGET_NAMES, "valid_to")
    in_time, value = Window.partitionBy(*KEY).orderBy("valid_from"), F.struct(*entity.TARGET_NAMES)
    starts = single.withColumn("__previous", F.lag(value).over(in_time)).where(~F.col("__previous").eqNullSafe(value)).drop("__previous")
    return starts.withColumn("valid_to", F.lead("valid_from").over(in_time))


def _histories(registry: DataFrame, cleaned: DataFrame, rules: Sequence[Rule] | None) -> list[tuple[DataFrame, DataFrame, bool]]:
    """(cleaned rows, versions, crowded) for each of ``_parts``."""
    times = upsert_times(cleaned)
    return [
        (rows, versions(registry_states(loaded).unionByName(upsert_states(rows, rules, times)), crowded), crowded)
        for loaded, rows, crowded in _parts(registry, cleaned)
    ]


def registry_history(registry: DataFrame, cleaned: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """The versions of every entity over the registry's loads and the upserts of ``cleaned``."""
    return reduce(DataFrame.unionByName, [history for _, history, _ in _histories(registry, cleaned, rules)])


def registry_at_arrival(registry: DataFrame, cleaned: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """``at_arrival`` for every row of ``cleaned`` and the history that it makes with ``registry``."""
    return reduce(DataFrame.unionByName, [at_arrival(*part) for part in _histories(registry, cleaned, rules)])


def at_arrival(cleaned: DataFrame, history: DataFrame, crowded: bool = True) -> DataFrame:
    """For every row of ``cleaned``, the version of its entity that stood just before the row arrived.

    Returns file, line, id, key, ``version_from`` and ``changed_fields``: in how
    many registry columns the row has a value that the version lacks.  Both are
    NULL where the row has no key or no version stood.  Unless entities may be
    ``crowded``, one task handles each.
    """
    kind, value = group_key()
    own = (entity.SOURCE_FILE, entity.SOURCE_LINE, entity.ID)
    fields = F.struct(*[F.col(src).alias(dst) for src, dst in entity.TARGET_COLUMNS])
    rows = cleaned.select(kind.alias("key_kind"), value.alias("key_value"), F.col(entity.RECEIVED_AT).alias("at"), F.lit(0).alias("turn"), *own, fields.alias("row"))
    # A version never precedes the rows that arrive at its own instant.
    stood = history.select(*KEY, F.col("valid_from").alias("at"), F.lit(1).alias("turn"), F.struct("valid_from", *entity.TARGET_NAMES).alias("version"))
    keyed = rows.where("key_kind is not null and at is not null").unionByName(stood, allowMissingColumns=True)
    order = [F.col("at").asc(), F.col("turn").asc()]
    before = Window.partitionBy(*KEY).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = max_of_preceding(keyed, KEY, order, "version", "found") if crowded else keyed.withColumn("found", F.max("version").over(before))
    found = scanned.where("turn = 0")
    changed = [F.when(F.col(f"row.{c}").isNotNull() & ~F.col(f"row.{c}").eqNullSafe(F.col(f"found.{c}")), 1).otherwise(0) for c in entity.TARGET_NAMES]
    count = F.aggregate(F.array(*changed), F.lit(0), lambda a, b: a + b)
    met = found.select(*own, *KEY, F.col("found.valid_from").alias("version_from"), F.when(F.col("found").isNotNull(), count).alias("changed_fields"))
    rest = rows.where("key_kind is null or at is null").select(
        *own, *KEY, F.lit(None).cast("timestamp").alias("version_from"), F.lit(None).cast("int").alias("changed_fields")
    )
    return met.unionByName(rest)


def _last_states(registry: DataFrame, cleaned: DataFrame, times: DataFrame, rules: Sequence[Rule] | None, crowded: bool) -> DataFrame:
    """(key, old, new) of the entities in one of ``_parts``; see ``corrected_registry``."""
    loaded = registry.select(
        *[F.col(name).alias(source) for source, name in entity.TARGET_COLUMNS],
        F.col("created_at").alias("at"), F.lit(0).alias("turn"), F.col("entity_id").alias("place"), F.lit(True).alias("kept"),
    )
    upserts = _with_times(cleaned, times).select(*entity.FIELDS, entity.SOURCE_FILE, entity.SOURCE_LINE, "at", F.lit(1).alias("turn"), "kept")
    kind, value = group_key()
    rows = loaded.unionByName(upserts, allowMissingColumns=True).withColumns({"key_kind": kind, "key_value": value}).where("key_kind is not null")
    # Rows dealt out by key serve both aggregates.  Those of crowded entities are reduced within tasks before each exchange instead.
    flagged = validation_flags(rows if crowded else rows.repartition(*KEY), rules)
    best = F.struct(
        F.col("place").isNull().alias("no_place"),
        (-F.col("place")).alias("place"),
        F.when(F.col("turn") == 1, survivor_sort_key(flagged)).alias("order"),
        ((F.col("turn") == 0) | F.col("is_valid")).alias("valid"),
        F.struct(*[F.col(source).alias(name) for source, name in entity.TARGET_COLUMNS]).alias("row"),
    )
    states = flagged.groupBy(*KEY, "at", "turn").agg(F.min(best).alias("old"), F.min(F.when(F.col("kept"), best)).alias("new"))
    last = [F.max_by(f"{name}.row", F.when(F.col(f"{name}.valid"), F.struct("at", "turn"))).alias(name) for name in ("old", "new")]
    return states.groupBy(*KEY).agg(*last)


def corrected_registry(registry: DataFrame, cleaned: DataFrame, withdrawn: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """(key, action, registry columns): every entity's current version without the files in ``withdrawn``.

    ``action`` is NULL where that is also its version with them, else
    ``restored``.  Entities that only those files brought are ``removed``, with
    NULL columns.  An entity's last state is its current version, so no history
    is built: each row is moved once, and both versions come from it.
    """
    times = upsert_times(cleaned, withdrawn)
    states = reduce(DataFrame.unionByName, [_last_states(loaded, rows, times, rules, crowded) for loaded, rows, crowded in _parts(registry, cleaned)])
    action = F.when(F.col("new").isNull(), "removed").when(~F.col("old").eqNullSafe(F.col("new")), "restored")
    return states.where("old is not null or new is not null").select(*KEY, action.alias("action"), *[F.col(f"new.{c}").alias(c) for c in entity.TARGET_NAMES])
