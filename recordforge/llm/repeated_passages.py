"""Passages that occur in several documents, by content-defined chunks.

A gear rolling hash over the last 16 bytes is read where each word begins, and a
text is cut where it is smaller than at the neighbouring words.  So the cuts
depend on the text around them alone, come at fairly even distances, and an
insertion moves only the chunk it falls into.  Neighbouring chunks are deduplicated in pairs by
digest: a pair that two documents share continues a passage, while common
lines that merely stand next to each other do not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordforge.llm.words import mix, text_slices, word_hashes, word_spans

#: A cut has the smallest hash among so many words on either side; a chunk has about twice as many.
NEIGHBOURS = 2
#: The rolling hash forgets what lies further back.
GEAR_BYTES = 16
_GEAR = (mix(np.arange(1001, 1257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def gear_hash(data: np.ndarray) -> np.ndarray:
    """For each byte, the sum of the last 16 bytes' gears, each older one shifted left once more."""
    out = _GEAR[data]
    for width in (1, 2, 4, 8):
        older = out[:-width] << np.uint32(width)
        out = out.copy()
        out[width:] += older
    return out


def chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text number, start, end) of every chunk, in order, and how many words begin before each byte.

    Text in scripts without spaces may also be cut before any character of
    three bytes or more.
    """
    text, starts, _ = word_spans(data, offsets)
    begins = np.zeros(len(data), bool)
    begins[starts] = True
    n_before = np.concatenate(([0], np.cumsum(begins)))
    begins |= data >= 0xE0
    at = np.flatnonzero(begins)
    owner = np.searchsorted(offsets, at, "right") - 1
    whole = at - offsets[owner] >= GEAR_BYTES  # closer to its start, the hash would reach into another text
    at, owner = at[whole], owner[whole]
    value = gear_hash(data)[at - 1]
    least = np.ones(len(at), bool)
    for k in range(1, NEIGHBOURS + 1):
        near = owner[k:] == owner[:-k]
        least[k:] &= ~near | (value[k:] < value[:-k])
        least[:-k] &= ~near | (value[:-k] <= value[k:])
    cut = at[least]
    filled = offsets[:-1][np.diff(offsets) > 0]
    starts = np.unique(np.concatenate((filled, cut)))
    ends = np.append(starts[1:], len(data)) if len(starts) else starts
    return np.searchsorted(offsets, starts, "right") - 1, starts, ends, n_before


def _pairs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text number, digest) of every chunk with the next one of its text; the last one goes with nothing."""
    text, starts, ends, _ = chunks(data, offsets)
    digests = word_hashes(data, starts, ends, fold_case=False)
    after = np.append(np.where(text[1:] == text[:-1], digests[1:], 0), 0).astype(np.uint64) if len(text) else digests
    return text, mix(mix(digests) + after)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_slices(batch.column("text")):
            text, digests = _pairs(data, offsets)
            if len(text):
                place = np.arange(len(text)) - np.searchsorted(text, text)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(first + text)), pa.array(place, pa.int32()), pa.array(digests.view(np.int64))], ["id", "place", "digest"]
                )


def _runs(least_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                text, starts, ends, n_before = chunks(data, offsets)
                bounds = np.searchsorted(text, np.arange(len(offsets)))
                shared = batch.column("shared").slice(first, len(offsets) - 1)
                rows, found = [], []
                for k, pairs in enumerate(shared):
                    a, b = bounds[k], bounds[k + 1]
                    places = pairs.values.field("place").to_numpy()
                    order = np.argsort(places)
                    places, origin = places[order], pairs.values.field("first_id").take(pa.array(order))
                    cuts = np.flatnonzero(np.diff(places, prepend=-2) > 1)
                    passages = []
                    for i, j in zip(cuts, np.append(cuts[1:], len(places)), strict=True):
                        low, high = a + places[i], min(a + places[j - 1] + 1, b - 1)  # the last pair ends with the chunk after it
                        # Cuts at a passage's very ends still depend on the text around it.
                        earliest = max(offsets[k], starts[max(a, low - 1)] - GEAR_BYTES)
                        if n_before[ends[min(b - 1, high + 1)]] - n_before[earliest] + 2 * NEIGHBOURS > least_words:
                            passages.append(
                                {
                                    "start": int(starts[low] - offsets[k]),
                                    "end": int(ends[high] - offsets[k]),
                                    "n_words": int(n_before[ends[high]] - n_before[starts[low]]),
                                    "first_id": origin[int(i)].as_py(),
                                }
                            )
                    if passages:
                        rows.append(first + k)
                        found.append(passages)
                if rows:
                    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("n_words", pa.int32()), ("first_id", batch.column("id").type)]))
                    yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows)), pa.array(found, kind)], ["id", "passages"])

    return run


def repeated_passages(docs: DataFrame, least_words: int = 50, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document that shares a passage with another: its id and ``passages``.

    A passage has its place in the UTF-8 text (``start``, ``end``), its words
    and the smallest id that has its beginning (``first_id``; where that is the
    row's own id, the passage is the one to keep).  Found are passages of whole
    chunks whose true extent, which ends somewhere in the chunks around them,
    can be over ``least_words``; some a little shorter are found too.  A longer
    one is missed if no whole pair of chunks lies in it, which is rare but for
    a stretch that says one word over and over: it looks alike everywhere and
    has no cut inside.  Repetition within one document is not counted.  Rows
    with a NULL id or without text are left out; rows repeating an id count as
    one document.
    """
    own = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).where("id is not null and text is not null")
    kind = own.schema["id"].dataType.simpleString()
    pairs = own.mapInArrow(_digest, f"id {kind}, place int, digest bigint")
    known = pairs.groupBy("digest").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id <> last_id")
    # With the second key the join can't reuse the aggregate's partitions, so Spark can split the rows of a very common pair.
    check = F.xxhash64("digest")
    common = pairs.withColumn("check", check).join(known.drop("last_id").withColumn("check", check), ["digest", "check"])
    shared = common.groupBy("id").agg(F.collect_set(F.struct("place", "first_id")).alias("shared"))
    found = own.join(shared, "id").mapInArrow(_runs(least_words), f"id {kind}, passages array<struct<start:int,end:int,n_words:int,first_id:{kind}>>")
    return found.withColumnRenamed("id", id)
