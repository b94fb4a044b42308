"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are learned by ball k-means, in whole numbers, so the result does
not depend on the order of rows or on partitions.  The vectors that an entry
holds form a ball around it, and another entry can only be nearer to one of
them if it lies within twice the vector's distance to its own entry.  So, for
each ball:

- entries further away than twice the radius are no neighbours and are left out;
- vectors in the stable core, nearer than half way to the closest neighbour, stay;
- the others lie in rings, and each ring is compared with the neighbours that
  its distance reaches, and with no more.

Vectors travel in blocks: a row of Spark's table holds some thousand vectors as
one matrix, with their codes and the sums for the next codebook.  A block
measures the balls of its own vectors.  A round reads the blocks of the round
before from the executors' disks; what a lost executor held is computed again.
Only the sums, whose number depends on the codebooks' size alone, reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of whole-number components that a block holds at most, unless one vector has more.
BLOCK_BYTES = 2 << 20
#: Components are kept in 32 bits.
LARGEST = (1 << 31) - 1


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, entry]`` holds the whole-number components of one entry."""

    entries: np.ndarray

    def sha256(self) -> str:
        """Checksum of all components as decimal text, by part, entry and position, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def nearest_entries(x: np.ndarray, own: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(entry, squared distance) for each row of ``x``; of equally near entries the first.

    ``own`` is any entry for each row.  The nearer it is, the fewer distances are computed.
    """
    between = ((book[:, None, :] - book[None, :, :]) ** 2).sum(axis=2)
    distance = ((x - book[own]) ** 2).sum(axis=1)
    entry, least = own.copy(), distance.copy()
    for ball in range(len(book)):
        members = np.flatnonzero(own == ball)
        if not len(members):
            continue
        # Squared distances: twice as far is four times as much.
        members = members[np.argsort(-distance[members], kind="stable")]
        reach = 4 * distance[members]
        for other in np.argsort(between[ball], kind="stable"):
            if between[ball, other] > reach[0]:
                break
            if other == ball:
                continue
            ring = members[: np.searchsorted(-reach, -between[ball, other], "right")]
            d = ((x[ring] - book[other]) ** 2).sum(axis=1)
            better = (d < least[ring]) | ((d == least[ring]) & (other < entry[ring]))
            entry[ring[better]], least[ring[better]] = other, d[better]
    return entry, least


def _pack(scale: int, length: int, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(1, BLOCK_BYTES // (4 * length))
        for batch in batches:
            for first in range(0, batch.num_rows, size):
                rows = batch.slice(first, size)
                vectors = rows.column("vector")
                if (np.diff(vectors.offsets.to_numpy()) != length).any():
                    raise ValueError(f"vectors of other lengths than {length}")
                x = np.floor(scale * vectors.flatten().to_numpy().astype(np.float64))
                if np.abs(x).max() > LARGEST:
                    raise ValueError(f"components beyond {LARGEST // scale}")
                yield _block(rows.column("own"), x.astype("<i4"), np.zeros((rows.num_rows, parts), np.uint8), np.zeros(0, np.int64))

    return run


def _block(own: pa.Array, x: np.ndarray, codes: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    offsets = pa.array([0, len(own)], pa.int32())
    arrays = [pa.ListArray.from_arrays(offsets, own), pa.array([x.tobytes()]), pa.array([codes.tobytes()]), pa.array([sums], pa.list_(pa.int64()))]
    return pa.RecordBatch.from_arrays(arrays, ["own", "x", "codes", "sums"])


def _coded(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """(own columns, components by part, codes, squared distances) of each block under ``books``."""
    parts, _, width = books.shape
    for batch in batches:
        for k in range(batch.num_rows):
            own = batch.column("own").slice(k, 1).flatten()
            x = np.frombuffer(batch.column("x")[k].as_buffer(), "<i4").reshape(-1, parts, width).astype(np.int64)
            codes = np.frombuffer(batch.column("codes")[k].as_buffer(), np.uint8).reshape(-1, parts).astype(np.int64)
            found = [nearest_entries(x[:, p], codes[:, p], books[p]) for p in range(parts)]
            yield own, x, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _assign(books: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = books.shape
        for own, x, codes, _ in _coded(batches, books):
            sums = np.zeros((parts, entries, width + 1), np.int64)
            for p in range(parts):
                sums[p, :, width] = np.bincount(codes[:, p], minlength=entries)
                for k in range(width):
                    # A block's sums stay far below 2 ** 53, so they are exact as floating point.
                    sums[p, :, k] = np.bincount(codes[:, p], x[:, p, k], entries)
            yield _block(own, x.astype("<i4"), codes.astype(np.uint8), sums.ravel())

    return run


def _describe(books: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, _, codes, distances in _coded(batches, books):
            text = codes.astype(np.uint8).tobytes().hex()
            size = 2 * codes.shape[1]
            code = pa.array([text[k : k + size] for k in range(0, len(text), size)], pa.string())
            yield pa.RecordBatch.from_arrays([own, code, pa.array(distances.sum(axis=1))], ["own", "code", "error"])

    return run


def usable(vector: str):
    """Whether a vector and all its components are there and finite; an empty vector isn't."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def compress_vectors(
    vectors: DataFrame,
    id: str = "vec_id",
    vector: str = "embedding",
    keep: Sequence[str] = (),
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> tuple[DataFrame, Codebooks]:
    """Learn codebooks from all vectors and encode every vector with them.

    Returns one row for each usable vector, with the columns ``id`` and
    ``keep``, its ``code`` (two hex digits a part) and its ``error`` (squared
    distance to the entries), and the codebooks.  Components are scaled and
    rounded down to whole numbers, and so are the entries' means.  A codebook
    starts as the parts of the vectors with the smallest ids (NULL last, equal
    ids by vector), repeats included, and has fewer than ``entries`` entries if
    there are fewer vectors.  An entry that holds no vector stays as it is.

    Vectors that are NULL, empty, or hold a NULL or non-finite component are
    left out.  Repeated rows and ids are encoded one by one; other columns are
    ignored.  A table without a usable vector gives no rows and empty codebooks.
    Vectors of different lengths, a length that ``parts`` doesn't divide and
    scaled components beyond 32 bits are errors.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has two hex digits a part, so a codebook has 1 to 256 entries")
    names = [id, *keep]
    own = F.struct(*[F.col(c).alias(f"c{k}") for k, c in enumerate(names)])
    rows = vectors.where(usable(vector)).select(own.alias("own"), F.col(vector).cast("array<double>").alias("vector"))
    kind = rows.schema["own"].dataType.simpleString()
    columns = [F.col(f"own.c{k}").alias(c) for k, c in enumerate(names)]
    first = [r["vector"] for r in rows.orderBy(F.col("own.c0").asc_nulls_last(), "vector").limit(entries).collect()]
    if not first:
        nothing = rows.select(*columns, F.lit("").alias("code"), F.lit(0).cast("bigint").alias("error"))
        return nothing, Codebooks(np.zeros((parts, 0, 0), np.int64))
    length = len(first[0])
    if length % parts or any(len(v) != length for v in first):
        raise ValueError(f"vectors must have one length that {parts} parts divide")
    books = np.floor(scale * np.array(first)).astype(np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)

    block = f"own array<{kind}>, x binary, codes binary, sums array<bigint>"
    blocks, before = rows.mapInArrow(_pack(scale, length, parts), block), None
    for _ in range(rounds):
        blocks = blocks.mapInArrow(_assign(books), block).persist(StorageLevel.DISK_ONLY)
        totals = blocks.select(F.posexplode("sums").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
        sums = np.zeros(books.size + books.shape[0] * books.shape[1], object)
        for r in totals.collect():
            sums[r["at"]] = r["value"]
        sums = sums.reshape(*books.shape[:2], -1)
        used = sums[:, :, -1] > 0
        books = books.copy()
        books[used] = sums[used][:, :-1] // sums[used][:, -1:]
        if before is not None:
            before.unpersist()
        before = blocks
    coded = blocks.mapInArrow(_describe(books), f"own {kind}, code string, error bigint").select(*columns, "code", "error").checkpoint()
    if before is not None:
        before.unpersist()
    return coded, Codebooks(books)


def with_group_error(coded: DataFrame, group: str, name: str = "group_error") -> DataFrame:
    """Add the summed ``error`` of all rows that share a value of ``group``; NULLs are one group."""
    # As a plain table, the sums are shuffled for the join, so that Spark can split the rows of a frequent value.
    totals = coded.groupBy(F.col(group).alias("__group")).agg(F.sum("error").alias(name)).checkpoint()
    return coded.join(totals, F.col(group).eqNullSafe(F.col("__group")), "left").drop("__group")
