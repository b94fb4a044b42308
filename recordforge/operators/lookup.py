"""Case-insensitive, many-to-one value lookups against a lookup table.

A lookup table has columns ``field``, ``alias`` and ``canonical``.  Aliases are
matched on their upper-cased text (upper-cased by Spark, as the probe is).
Two aliases of one field that collide ignoring case but map to different
values are an error.

A lookup table is part of a run's configuration.  It is checked for conflicts
as a whole, read once, and becomes literal maps in generated code: no join, no
shuffle, one projection for all fields.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Lookups:
    """The literal map of each field, from upper-cased alias to canonical value."""

    maps: dict[str, dict[str, str | None]]

    def literal(self, name: str) -> Column | None:
        """The literal map of one field; None when the table has none of its aliases."""
        entries = self.maps.get(name, {})
        args = []
        for k, v in sorted(entries.items()):
            args += [F.lit(k), F.lit(v).cast("string")]
        return F.create_map(*args).cast("map<string,string>") if args else None


def load_lookups(value_map: DataFrame) -> Lookups:
    """Check and read a lookup table; conflicting aliases raise ``ValueError`` before anything else runs."""
    keys = value_map.select("field", F.upper("alias").alias("key"), "canonical").where("field is not null and key is not null").distinct()
    maps: dict[str, dict[str, str | None]] = {}
    for r in keys.collect():
        known = maps.setdefault(r.field, {})
        if r.key in known:
            raise ValueError(f"conflicting {r.field} aliases for key {r.key}")
        known[r.key] = r.canonical
    return Lookups(maps)


def _loaded(value_map: DataFrame | Lookups) -> Lookups:
    return value_map if isinstance(value_map, Lookups) else load_lookups(value_map)


def literal_lookup(m: Column, key: Column, target: Column) -> tuple[Column, Column]:
    """(new target, hit) for a literal map probe."""
    hit = F.coalesce(F.map_contains_key(m, key), F.lit(False))
    return F.when(hit, F.try_element_at(m, key)).otherwise(target), hit


def apply_literal_steps(
    df: DataFrame, lookups: Lookups, steps: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Apply lookup steps as projections; steps that read an earlier step's target get their own."""
    out, batch, written = df, {}, set()
    for name, source, target in steps:
        if source in written or target in batch:
            out, batch, written = out.withColumns(batch), {}, set()
        m = lookups.literal(name)
        if m is not None:
            batch[target] = literal_lookup(m, F.upper(F.col(source)), F.col(target))[0]
            written.add(target)
    return out.withColumns(batch) if batch else out


def map_values(
    df: DataFrame,
    value_map: DataFrame | Lookups,
    field: str,
    source: str,
    target: str,
) -> DataFrame:
    """Overwrite ``target`` with the canonical value of ``source`` on a hit; keep it on a miss."""
    return apply_literal_steps(df, _loaded(value_map), [(field, source, target)])


def map_values_coalesced(
    df: DataFrame,
    value_map: DataFrame | Lookups,
    field: str,
    sources: list[str],
    output: str,
) -> DataFrame:
    """Resolve ``output`` from the first non-NULL of ``sources``; a miss gives the key upper-cased."""
    key = F.upper(F.coalesce(*[F.col(s) for s in sources]))
    m = _loaded(value_map).literal(field)
    return df.withColumn(output, key if m is None else literal_lookup(m, key, key)[0])


def propose_aliases(trimmed: DataFrame, value_map: DataFrame, names: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Aliases for names that ``value_map`` lacks, from the codes that stand beside them.

    ``names`` gives the name and code column of each field.  Case is ignored.
    The proposed code is the one on most rows of a name, of equally frequent
    ones the first; names that never stand beside a code get no proposal.
    ``changed_rows`` are those whose own code is missing or written otherwise.
    """
    pairs = F.array(*[F.struct(F.lit(field).alias("field"), F.col(name).alias("name"), F.col(code).alias("code")) for field, (name, code) in names.items()])
    rows = trimmed.select(F.explode(pairs).alias("p")).select("p.*").where("name is not null")
    # One row for each name and code first, so a very common name fills no task.
    counts = rows.groupBy("field", F.upper("name").alias("alias"), F.upper("code").alias("canonical")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("code") == F.upper("code")).alias("exact")
    )
    unmapped = counts.join(value_map.select("field", F.upper("alias").alias("alias")), ["field", "alias"], "left_anti")
    coded = F.when(F.col("canonical").isNotNull(), F.struct(-F.col("n"), "canonical"))
    best = unmapped.groupBy("field", "alias").agg(F.sum("n").alias("name_rows"), F.min_by(F.struct("canonical", "n", "exact"), coded).alias("best"))
    return best.where("best.canonical is not null").select(
        "field", "alias", "best.canonical", "name_rows", F.col("best.n").alias("agreeing_rows"), (F.col("name_rows") - F.col("best.exact")).alias("changed_rows")
    )
