"""Fields that decide others, as a state code decides the country code, and the rows that break such a rule.

A set of columns decides another column when rows that agree on the set nearly
always agree on that column too.  A larger set counts only for columns that no
part of it decides alone.

Rows are brought together once for each column, by its value, and a task then
counts every set that holds this value.  Values too common for one task are left
out there: sets of common values only are few, and are counted as combinations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A value is common when more than this share of the rows holds it.
COMMON_SHARE = 0.005
#: Rows that a task counts at once, besides those of one value.
ROWS_PER_TASK = 25_000
#: More than ``ROWS_PER_SLICE`` rows are shuffled in up to so many slices, one after the other.
SLICES = 4
ROWS_PER_SLICE = 1_000_000


@dataclass(frozen=True)
class Dependency:
    """``determinant`` decides ``dependent`` in all but ``exception_rows`` of ``rows`` rows."""

    determinant: tuple[str, ...]
    dependent: str
    rows: int
    exception_rows: int


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query as soon as it ends, so that those of successive queries don't add up."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def slices(df: DataFrame, keys: Sequence[str], rows: int) -> list[DataFrame]:
    """``df`` of about ``rows`` rows in parts of about one size; rows with equal ``keys`` stay together."""
    n = min(SLICES, rows // ROWS_PER_SLICE + 1)
    return [df.where(F.pmod(F.xxhash64(*keys), F.lit(n)) == k) for k in range(n)] if n > 1 else [df]


def _combination_counts(
    df: DataFrame, columns: Sequence[str], sets: Sequence[tuple[Sequence[str], Sequence[str]]], weight: Column | None = None
) -> DataFrame:
    """(set, dependent, group, value, n) for each of ``sets``, a pair of its columns and those to be decided by the others.

    ``set`` is the position in ``sets`` and ``dependent`` the position in that set.
    Rows with a NULL in any column of a set don't count for it.  All sets must be of one size.
    A row counts ``weight`` times, or once.
    """
    size = len(sets[0][0])
    members = F.lit([[columns.index(c) for c in names] for names, _ in sets])
    dependents = F.lit([[list(names).index(c) for c in decided] for names, decided in sets])
    values = df.select(F.array(*[F.col(c).cast("string") for c in columns]).alias("values"), (F.lit(1) if weight is None else weight).alias("weight"))
    found = values.select("values", "weight", F.posexplode(members).alias("set", "members")).select(
        "set", "weight", F.array(*[F.col("values")[F.col("members")[k]] for k in range(size)]).alias("found")
    )
    counts = found.where(" AND ".join(f"found[{k}] IS NOT NULL" for k in range(size))).groupBy("set", "found").agg(F.sum("weight").alias("n"))
    at = F.col("dependent")
    return counts.select("*", F.explode(dependents[F.col("set")]).alias("dependent")).select(
        "set", "dependent", F.concat(F.slice("found", F.lit(1), at), F.slice("found", at + 2, F.lit(size))).alias("group"), F.col("found")[at].alias("value"), "n"
    )


def _group_counts(group: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each group with its rows and those of its most frequent value; rows with a negative value don't count."""
    known = value >= 0
    if not known.any():
        return (np.zeros(0, np.int64),) * 3
    width = value.max() + 1
    pairs, n = np.unique(group[known] * width + value[known], return_counts=True)
    groups = pairs // width
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    return groups[starts], np.add.reduceat(n, starts), np.maximum.reduceat(n, starts)


def _counter(
    columns: Sequence[str], at: int, rules: Mapping[tuple[int, ...], Mapping[int, int]], common: Sequence[Sequence[str]]
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the rules that a partition by the column at position ``at`` decides, where it holds all rows of each of its values.

    A determinant's group belongs to its first column with a value that isn't common; its
    counts are complete and come summed, with a NULL group.  Groups of common values only
    are counted for the values of column ``at``, and come one by one.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if not table:
            return
        texts, codes, usual = [], [], []
        for name, values in zip(columns, common, strict=True):
            coded = pc.dictionary_encode(table[name].combine_chunks())
            coded = coded.combine_chunks() if isinstance(coded, pa.ChunkedArray) else coded
            code = coded.indices.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
            is_common = pc.is_in(coded.dictionary, value_set=pa.array(values, coded.dictionary.type)).to_numpy(zero_copy_only=False)
            texts.append(coded.dictionary)
            codes.append(code)
            usual.append(np.append(is_common, False)[code])
        out = []
        for determinant, dependents in rules.items():
            own = at in determinant
            if not own and at not in dependents:
                continue
            rows = np.flatnonzero(reduce(np.logical_and, [usual[c] if c < at or not own else codes[c] >= 0 for c in determinant]))
            group = np.zeros(len(rows), np.int64)
            for c in determinant:
                _, first, group, n = np.unique(group * len(texts[c]) + codes[c][rows], return_index=True, return_inverse=True, return_counts=True)
            if not len(rows):
                continue
            if own:
                repeated = n[group] > 1
                rows, group = rows[repeated], group[repeated]
                for c, rule in dependents.items():
                    _, n, most = _group_counts(group, codes[c][rows])
                    out.append((rule, None, int(n[n > 1].sum()), int(most[n > 1].sum())))
            else:
                found, n, most = _group_counts(group, codes[at][rows])
                names = zip(*[texts[c].take(pa.array(codes[c][rows[first[found]]])).to_pylist() for c in determinant], strict=True)
                out.extend(zip([dependents[at]] * len(found), map(list, names), n.tolist(), most.tolist(), strict=True))
        kinds = {"rule": pa.int32(), "group": pa.list_(pa.string()), "rows": pa.int64(), "usual": pa.int64()}
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*out, strict=True), kinds.values(), strict=True)], list(kinds))

    return count


def find_dependencies(
    df: DataFrame, columns: Sequence[str], largest: int = 2, max_percent: int = 5, common_share: float = COMMON_SHARE
) -> list[Dependency]:
    """The smallest sets of up to ``largest`` columns that decide another one of ``columns``.

    Rows count where all columns concerned are non-NULL and at least two rows
    share the determinant's values.  Exceptions are rows without their group's
    most frequent value; at most ``max_percent`` of the rows may be.  The driver
    receives one row per dependency and the common values.  An empty table has none.

    ``df`` is read for each column, so pass a written table.  ``common_share``
    only balances the tasks.  The session needs a checkpoint directory.
    """
    with brief_shuffles(df.sparkSession):
        total = df.count()
        if not total:
            return []
        names = [f"c{k}" for k in range(len(columns))]
        texts = df.select(*[F.col(c).cast("string").alias(name) for c, name in zip(columns, names, strict=True)])
        common = [[v for v in values if v is not None] for values in texts.freqItems(names, common_share).first()]
        is_common = [F.col(name).isin(values) for name, values in zip(names, common, strict=True)]

        largest = min(largest, len(columns) - 1)
        order, rules = [], {}
        for size in range(1, largest + 1):
            for determinant in combinations(range(len(columns)), size):
                rules[determinant] = {}
                for c in sorted({*range(len(columns))} - {*determinant}):
                    rules[determinant][c] = len(order)
                    order.append((determinant, c))

        parts = []
        schema = "rule int, group array<string>, rows bigint, usual bigint"
        sums = [F.sum("rows").alias("rows"), F.max("usual").alias("most"), F.sum("usual").alias("usual")]
        for at, name in enumerate(names):
            parted = slices(texts.where(F.col(name).isNotNull() & ~is_common[at]), [name], total)
            for rare in parted:
                counts = rare.repartition(total // (len(parted) * ROWS_PER_TASK) + 1, name).mapInArrow(_counter(names, at, rules, common), schema)
                parts.append(counts.groupBy("rule", "group").agg(*sums).checkpoint())
        together = texts.select(*[F.when(c, F.col(name)).alias(name) for c, name in zip(is_common, names, strict=True)])
        together = together.groupBy(*names).agg(F.count(F.lit(1)).alias("n"))
        for size in range(1, largest + 1):
            sets = [*combinations(range(len(columns)), size + 1)]
            ids = F.lit([[rules[tuple(c for c in members if c != d)][d] for d in members] for members in sets])
            counts = _combination_counts(together, names, [([names[c] for c in members],) * 2 for members in sets], F.col("n"))
            grouped = counts.groupBy("set", "dependent", "group").agg(F.sum("n").alias("rows"), F.max("n").alias("most"))
            parts.append(grouped.select(ids[F.col("set")][F.col("dependent")].alias("rule"), "group", "rows", "most", F.lit(0).cast("bigint").alias("usual")))
        groups = reduce(DataFrame.unionByName, parts).groupBy("rule", "group").agg(F.sum("rows").alias("rows"), F.max("most").alias("most"), F.sum("usual").alias("usual"))
        usual = F.when(F.col("group").isNull(), F.col("usual")).otherwise(F.col("most"))
        totals = groups.where("rows > 1").groupBy("rule").agg(F.sum("rows").alias("rows"), F.sum(F.col("rows") - usual).alias("exceptions"))
        found = totals.where(F.col("exceptions") * 100 <= F.col("rows") * max_percent).collect()

    known: dict[tuple[tuple[int, ...], int], Dependency] = {}
    for r in sorted(found, key=lambda r: (len(order[r["rule"]][0]), sorted([*order[r["rule"]][0], order[r["rule"]][1]]), order[r["rule"]][1])):
        determinant, c = order[r["rule"]]
        if not any(dependent == c and {*part} < {*determinant} for part, dependent in known):
            known[determinant, c] = Dependency(tuple(columns[k] for k in determinant), columns[c], r["rows"], r["exceptions"])
    return list(known.values())


def usual_values(df: DataFrame, dependencies: Sequence[Dependency]) -> DataFrame:
    """(determinant, dependent, group, usual_value, group_rows) of every group with exceptions.

    ``group`` holds the determinant's values.  Of equally frequent values the smallest is the usual one.
    """
    out = df.sparkSession.createDataFrame([], "determinant string, dependent string, group array<string>, usual_value string, group_rows bigint")
    for size in sorted({len(d.determinant) for d in dependencies}):
        chosen = [d for d in dependencies if len(d.determinant) == size]
        columns = sorted({c for d in chosen for c in (*d.determinant, d.dependent)})
        counts = _combination_counts(df, columns, [((*d.determinant, d.dependent), [d.dependent]) for d in chosen])
        groups = counts.groupBy("set", "group").agg(F.min(F.struct((-F.col("n")).alias("n"), "value")).alias("usual"), F.sum("n").alias("group_rows"))
        names = F.lit([[",".join(d.determinant), d.dependent] for d in chosen])[F.col("set")]
        broken = groups.where("group_rows + usual.n > 0")
        out = out.unionByName(broken.select(names[0].alias("determinant"), names[1].alias("dependent"), "group", F.col("usual.value").alias("usual_value"), "group_rows"))
    return out


def exception_rows(df: DataFrame, dependencies: Sequence[Dependency], usual: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys`` of each row that breaks a dependency, with its own value and the usual one.

    Pass ``usual`` as a written table: Spark can then split a very common group in the join.
    """
    tried = [
        F.struct(
            F.lit(",".join(d.determinant)).alias("determinant"),
            F.lit(d.dependent).alias("dependent"),
            F.array(*[F.col(c).cast("string") for c in d.determinant]).alias("group"),
            F.col(d.dependent).cast("string").alias("value"),
        )
        for d in dependencies
    ]
    kind = "array<struct<determinant:string,dependent:string,group:array<string>,value:string>>"
    rows = df.select(*keys, F.inline(F.array(*tried).cast(kind) if tried else F.from_json(F.lit("[]"), kind))).where("value IS NOT NULL")
    return rows.join(usual, ["determinant", "dependent", "group"]).where("value <> usual_value").select(*keys, "determinant", "dependent", "value", "usual_value")
