"""Near-duplicate documents by HyperMinHash signatures and exact confirmation.

Every distinct set of word shingles becomes one class, so copies cost nothing
further on.  A class carries a signature of registers.  A register is the
smallest of the set's values under its own permutation, kept as the number of
leading zeros and the next few bits (HyperMinHash).  Each register having its
own permutation, short texts leave none empty.

Classes that agree on all registers of one band are tied to the smallest class
of that bucket, whatever the bucket's size, which takes one row for each
member.  The connected groups of these ties hold every pair that agrees on
some band.  Inside a group, the estimate from the registers, corrected for
chance collisions, says which pairs are worth confirming, and the full shingle
sets decide.  One unit of work returns at most one link for each of its
classes: those that join what is not joined yet.

A large group is cut into blocks.  First each block is confirmed alone, along
with a few pilots that all blocks of the group get, so near copies of one text
join at a cost that grows with their number and not with its square.

What is left are links between classes of different blocks that nothing joins
yet.  Sets that are 80 percent similar have one of the rarest fifth of their
shingles in common, whatever order of rarity both are sorted by.  Here the
pilots set it: what many of them hold comes last.  So lines that a whole group
shares tie nothing, and only classes that share a rare shingle with one they
are not joined to are compared again.

At the default 32 bands of 6 registers, a pair at similarity 0.85 agrees on no
band with probability 3e-7, at 0.8 with 6e-5.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordforge.llm.words import mix, shingle_sets
from recordforge.operators.components import connected_components

BANDS, BAND_REGISTERS = 32, 6
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
#: Classes and shingles that a block of a large group holds on average.
BLOCK_CLASSES, BLOCK_SHINGLES = 400, 1_000_000
#: Classes that every block of a large group gets, on average.
PILOTS = 32
#: Edges that a task joins at a time.
FOREST_EDGES = 1_000_000
#: Standard errors by which an estimate may miss the threshold before a pair is given up.
MARGIN = 5.0

_SEEDS = mix(np.arange(1, 2 * REGISTERS + 1, dtype=np.uint64))
_FLIP = (_SEEDS[:REGISTERS] >> np.uint64(32)).astype(np.uint32)
_FACTOR = (_SEEDS[REGISTERS:] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 16-bit registers for each set; no set may be empty."""
    if not sets:
        return np.zeros((0, REGISTERS), np.uint16)
    values = (np.concatenate(sets) >> np.uint64(17)).astype(np.uint32)
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1]))
    least = np.empty((len(sets), REGISTERS), np.uint32)
    for k in range(REGISTERS):
        x = (values ^ _FLIP[k]) * _FACTOR[k]
        least[:, k] = np.minimum.reduceat(x ^ (x >> np.uint32(15)), starts)
    part, power = np.frexp(least.astype(np.float64))
    return ((32 - power).astype(np.uint16) << MANTISSA_BITS) | ((part * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.uint16)


def estimated_similarity(a: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Jaccard similarity of all pairs of signatures, less the registers that agree by chance.

    Two unrelated minima share zeros and mantissa with probability
    0.72 * 2**-MANTISSA_BITS * n * m / (n + m)**2, for sets of n and m.
    """
    same = np.stack([(row == a).mean(axis=1) for row in a])
    chance = 0.72 / (1 << MANTISSA_BITS) * np.outer(sizes, sizes) / np.add.outer(sizes, sizes) ** 2.0
    return (same - chance) / (1 - chance)


def _sign(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes, counts, bands, held, size = [], [], [], [], 0

            def sign() -> None:
                rows = signatures(held).reshape(len(held), BANDS, BAND_REGISTERS).astype(np.uint64)
                keys = np.zeros(rows.shape[:2], np.uint64)
                for k in range(BAND_REGISTERS):
                    keys = mix(keys + rows[:, :, k] + np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(1 << 32))
                bands.extend(keys.view(np.int64))
                held.clear()

            for s in shingle_sets(batch.column("text"), words):
                counts.append(len(s))
                classes.append(_digest(s))
                if len(s):
                    held.append(s)
                    size += len(s)
                    if size > 200_000:
                        sign()
                        size = 0
            if held:
                sign()
            keys = iter(bands)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(counts, pa.int64()),
                    pa.array(classes, pa.binary()),
                    pa.array([next(keys) if c else None for c in classes], pa.list_(pa.int64())),
                ],
                ["id", "n_shingles", "class", "bands"],
            )

    return run


def _digest(shingles: np.ndarray) -> bytes | None:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def _join_within(sets: list[np.ndarray], side: np.ndarray, joined: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links between sets that are at least ``percent`` similar, enough of them to connect all that links connect.

    ``side`` tells two blocks apart: where both occur, pairs within one block
    are left to other units of work.  Sets with the same number in ``joined``
    are connected already.
    """
    sizes = np.array([len(s) for s in sets], np.float64)
    guess = estimated_similarity(signatures(sets), sizes)
    least = percent / 100
    hopeful = guess >= least - MARGIN * (least * (1 - least) / REGISTERS) ** 0.5
    if side.any() and not side.all():
        hopeful &= side[:, None] != side[None, :]
    hopeful &= joined[:, None] != joined[None, :]
    rows = np.flatnonzero(hopeful.any(axis=1))
    if not len(rows):
        return
    _, column, n = np.unique(np.concatenate([sets[r] for r in rows]), return_inverse=True, return_counts=True)
    place = np.cumsum(n > 1) - 1
    shared = n[column] > 1
    row = np.repeat(np.arange(len(rows)), sizes[rows].astype(np.int64))[shared]
    column = place[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(rows), len(rows)), np.float32)
    width = max(1, 4_000_000 // len(rows))
    for low in range(0, int(place[-1]) + 1, width):
        a, b = np.searchsorted(column, [low, low + width])
        part = np.zeros((len(rows), min(width, int(place[-1]) + 1 - low)), np.float32)
        part[row[a:b], column[a:b] - low] = 1
        common += part @ part.T
    both = np.rint(common).astype(np.int64)
    size = sizes[rows].astype(np.int64)
    linked = (100 * both >= percent * (size[:, None] + size[None, :] - both)) & hopeful[np.ix_(rows, rows)]
    todo = np.ones(len(rows), bool)
    for root in range(len(rows)):
        if not todo[root]:
            continue
        todo[root], front = False, [root]
        while front:
            at = front.pop()
            new = np.flatnonzero(linked[at] & todo)
            todo[new] = False
            front.extend(new)
            for other in new:
                yield int(rows[at]), int(rows[other])


def _rare_shingles(sets: list[np.ndarray], pilots: list[np.ndarray], percent: int) -> Iterator[np.ndarray]:
    """The least common shingles of each set, so many that two sets ``percent`` similar share one of them."""
    common, n = np.unique(np.concatenate([*pilots, np.zeros(0, np.uint64)]), return_counts=True)
    common, n = common[n > 1], n[n > 1]
    for s in sets:
        at = np.minimum(np.searchsorted(common, s), max(len(common) - 1, 0))
        held = np.where(common[at] == s, n[at], 0) if len(common) else np.zeros(len(s), np.int64)
        yield s[np.argsort(held, kind="stable")[: len(s) - -(-percent * len(s) // 100) + 1]]


def _confirm(words: int, percent: int, rare: bool = False):
    """Links between the classes of one unit of work; with ``rare``, also rows (class, bucket) for their rare shingles."""

    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        classes, parts = group.column("class").to_pylist(), group.column("part").to_pylist()
        sets, rows, seen = [], [], set()
        for k, s in enumerate(shingle_sets(group.column("text").combine_chunks(), words)):
            # A repeated id brings its other texts along, and repeated rows bring the same one.
            if classes[k] not in seen and _digest(s) == classes[k]:
                seen.add(classes[k])
                sets.append(s)
                rows.append(k)
        links = []
        if len(sets) > 1:
            side = (group.column("block").to_numpy() != group.column("low").to_numpy())[rows]
            numbers = {part: k for k, part in enumerate(dict.fromkeys(parts))}
            joined = np.array([numbers[parts[k]] for k in rows])
            links = [(parts[rows[a]], parts[rows[b]]) for a, b in _join_within(sets, side, joined, percent)]
        found = pa.table({"src": pa.array([a for a, _ in links], pa.binary()), "dst": pa.array([b for _, b in links], pa.binary())})
        if not rare:
            return found
        found = found.append_column("bucket", pa.nulls(len(found), pa.int64()))
        home, pilot = (np.array(group.column(c).to_pylist(), bool)[rows] for c in ("home", "pilot"))
        if not pilot.any() and not home.any():
            return found
        own = np.flatnonzero(home)
        label = np.uint64(int.from_bytes(group.column("label")[0].as_py()[:8]))
        buckets = list(_rare_shingles([sets[k] for k in own], [sets[k] for k in np.flatnonzero(pilot)], percent))
        names = pa.array([classes[rows[k]] for k in own], pa.binary()).take(pa.array(np.repeat(np.arange(len(own)), [len(b) for b in buckets])))
        keys = mix(np.concatenate([*buckets, np.zeros(0, np.uint64)]) ^ label).view(np.int64)
        return pa.concat_tables([found, pa.table({"src": names, "dst": pa.nulls(len(names), pa.binary()), "bucket": keys})])

    return run


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fewer edges that connect the same nodes: of each FOREST_EDGES edges, one for every node to the smallest it is connected to."""
    held: list[pa.RecordBatch] = []

    def forest() -> pa.RecordBatch:
        edges = pa.Table.from_batches(held).combine_chunks()
        both = pa.concat_arrays([c for name in ("src", "dst") for c in edges.column(name).chunks]).dictionary_encode()
        order = pc.array_sort_indices(both.dictionary).to_numpy()
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        a, b = np.split(place[both.indices.to_numpy()], 2)
        least, before = np.arange(len(order)), None
        while before is None or (least != before).any():
            before, up = least.copy(), least[least]
            for x, y in ((a, b), (b, a)):
                np.minimum.at(least, before[x], up[y])
                np.minimum.at(least, x, up[y])
            least = np.minimum(least, up)
        nodes, far = both.dictionary.take(pa.array(order)), np.flatnonzero(least != np.arange(len(order)))
        held.clear()
        return pa.RecordBatch.from_arrays([nodes.take(pa.array(far)), nodes.take(pa.array(least[far]))], ["src", "dst"])

    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= FOREST_EDGES:
            yield forest()
    if sum(map(len, held)):
        yield forest()


def _components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (src, dst), after each task has joined what its own edges connect."""
    written = edges.checkpoint()
    few = written.coalesce(written.count() // FOREST_EDGES + 1)
    return connected_components(few.mapInArrow(_forests, "src binary, dst binary"))


def _shared(members: DataFrame, node: str) -> DataFrame:
    """The members of all buckets that hold different values of ``node``, with the smallest of them as ``hub``."""
    hubs = members.groupBy("bucket").agg(F.min(node).alias("hub"), F.max(node).alias("last")).where("hub <> last").drop("last")
    return _matched(members, hubs, "bucket")


def _matched(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Join ``rows`` with one row for each ``key``.

    The second key keeps the join from reusing the partitions of an aggregate,
    so that Spark can split the rows of a very common key.
    """
    check = F.xxhash64(key)
    return rows.withColumn("check", check).join(groups.withColumn("check", check), [key, "check"]).drop("check")


def _blocks(n: Column, n_shingles: Column) -> Column:
    return F.greatest(F.ceil(n / BLOCK_CLASSES), F.ceil(n_shingles / BLOCK_SHINGLES)).cast("int")


def _block(first: Column, blocks: Column) -> Column:
    return (first + F.pmod(F.xxhash64("class"), blocks)).cast("int")


def _units(placed: DataFrame, own: DataFrame) -> DataFrame:
    """Texts for units of work (label, low, high): every class meets those in its own ``block`` or in one of ``others``."""
    units = placed.join(own.where(F.col("id").isNotNull()), "id").withColumn("other", F.explode("others"))
    return units.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("id", "n_shingles", "other", "others")


def _first_links(grouped: DataFrame, own: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (src, dst) within each block and its group's pilots, which are all there are for a group of one block.

    For larger groups also rows of ``src`` and ``bucket``, one for each rare shingle of a class.
    """
    sizes = grouped.groupBy("label").agg(F.count(F.lit(1)).alias("n"), _blocks(F.count(F.lit(1)), F.sum("n_shingles")).alias("blocks"))
    sized = _matched(grouped, sizes, "label")
    large, home = F.col("blocks") > 1, _block(F.lit(0), F.col("blocks"))
    pilot = large & (F.pmod(F.xxhash64("class", F.lit(1)), F.ceil(F.col("n") / PILOTS)) == 0)
    # A pilot joins every block as one of its own members.
    places = F.when(pilot, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(home))
    placed = sized.select("label", "class", "id", F.col("class").alias("part"), pilot.alias("pilot"), large.alias("large"), home.alias("own"), F.explode(places).alias("block"))
    placed = placed.withColumn("home", F.expr("large and block = own")).drop("large", "own").withColumn("others", F.array("block"))
    return _units(placed, own).groupBy("label", "low", "high").applyInArrow(_confirm(words, percent, rare=True), "src binary, dst binary, bucket bigint")


def _last_links(again: DataFrame, own: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between components (column ``part``): the largest of each group meets the others, and these each other."""
    parts = again.groupBy("label", "part").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("size"))
    main = F.max_by("part", F.struct("n", "part"))
    size = F.max(F.struct("n", "part", "size"))["size"]
    counts = parts.groupBy("label").agg(
        main.alias("main"), _blocks(F.max("n"), size).alias("main_blocks"), _blocks(F.sum("n") - F.max("n"), F.sum("size") - size).alias("other_blocks")
    )
    is_main = F.col("part") == F.col("main")
    last = F.col("main_blocks") + F.col("other_blocks") - 1
    placed = _matched(again, counts, "label").select(
        "label", "class", "id", "part",
        F.when(is_main, _block(F.lit(0), F.col("main_blocks"))).otherwise(_block(F.col("main_blocks"), F.col("other_blocks"))).alias("block"),
        F.sequence(F.when(is_main, F.col("main_blocks")).otherwise(0), last).alias("others"),
    )
    return _units(placed, own).groupBy("label", "low", "high").applyInArrow(_confirm(words, percent), "src binary, dst binary")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents whose shingle sets are at least ``percent`` similar, directly or through others.

    Returns one row for each input row: the id, ``n_shingles``,
    ``component_id`` (the smallest id of the group) and ``kept`` (whether the
    id is that one).  Texts are compared in lower case A-Z.  A text of fewer
    than ``words`` words is one shingle.  A NULL or blank text has no shingle
    and stands alone.  A row with a NULL id still takes part in its group; it
    is kept only when the group has no id at all.  Rows repeating an id and a
    text are one document.  Other columns are ignored.
    """
    own = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = own.schema["id"].dataType.simpleString()
    signed = own.mapInArrow(
        _sign(words), f"id {kind}, n_shingles bigint, class binary, bands array<bigint>"
    ).checkpoint()

    classes = signed.where(F.col("class").isNotNull()).groupBy("class").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")
    ).checkpoint()
    near = _shared(classes.select("class", F.explode("bands").alias("bucket")), "class")
    groups = _components(near.select(F.col("class").alias("src"), F.col("hub").alias("dst")))

    grouped = classes.drop("bands").join(groups.withColumnRenamed("node", "class"), "class").checkpoint()
    first = _first_links(grouped, own, words, percent).checkpoint()
    joined = _components(first.where("bucket is null").select("src", "dst"))
    parts = grouped.join(joined.select(F.col("node").alias("class"), F.col("label").alias("part")), "class", "left")
    parts = parts.withColumn("part", F.coalesce("part", "class")).checkpoint()

    rare = first.where("bucket is not null").select(F.col("src").alias("class"), "bucket").join(parts.drop("label"), "class")
    open_rows = _shared(rare, "part").drop("bucket").distinct().checkpoint()
    again = _components(open_rows.select(F.col("part").alias("src"), F.col("hub").alias("dst"))).withColumnRenamed("node", "part")
    again = _matched(open_rows.drop("hub").distinct(), again, "part").checkpoint()
    last = _components(_last_links(again, own, words, percent)).select(F.col("node").alias("part"), F.col("label").alias("whole"))

    whole = parts.select("class", "id", "part").join(last, "part", "left").select("class", "id", F.coalesce("whole", "part").alias("whole"))
    component = _matched(whole, whole.groupBy("whole").agg(F.min("id").alias("component_id")), "whole").select("class", "component_id")
    found = classes.select("class", "id").join(component, "class", "left").select("class", F.coalesce("component_id", "id").alias("component_id"))
    found = found.checkpoint()  # as a plain table, the rows of a class with very many copies can be split in the next join
    out = signed.select("id", "n_shingles", "class").join(found, "class", "left")
    component_id = F.when(F.col("class").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return out.select(
        F.col("id").alias(id), "n_shingles", component_id.alias("component_id"), component_id.eqNullSafe(F.col("id")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, with all their columns.

    Rows with a NULL id stay, as no other row can be told to stand for them.
    """
    dropped = near_duplicates(docs, id, text, words, percent).where(F.col(id).isNotNull() & ~F.col("kept"))
    return docs.join(dropped.select(F.col(id)).distinct(), id, "left_anti").select(docs.columns)
