"""Audit how corpus filters interact: what each one removes, in every order they could be applied.

``measure_texts`` reads every text once, byte by byte in UTF-8, with a
table-driven transducer.  It has two states, outside and inside a word.  A
table tells for each state and byte what to count: a code point, a capital, a
symbol, a word that starts or ends.  As the byte alone decides the next state,
the state before each byte is known at once, and whole batches of text run
through the tables together.  The word spans that come out go into an open hash
table.  A slot counts as the same word only if the bytes agree, so the number
of distinct words is exact.

``failure_counts`` reduces the documents to one row for each part and set of
failed filters, and ``interactions`` derives every order's steps from these few
rows, without looking at a document again.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordforge.llm.words import mix, text_slices, word_hashes

OUTSIDE, INSIDE = 0, 1
CODE_POINT, CAPITAL, SYMBOL, STARTS, ENDS = 1, 2, 4, 8, 16
#: Characters that count as symbols unless others are given.
SYMBOLS = "#$%&*|"
COUNTS = ("n_words", "n_distinct_words", "n_capitals", "n_code_points", "n_symbols")


def transducer(symbols: str = SYMBOLS) -> tuple[np.ndarray, np.ndarray]:
    """(state after each byte, what to count for each state and byte); a word ends before the byte that says so."""
    after = np.full(256, INSIDE, np.uint8)
    after[[9, 10, 11, 12, 13, 32]] = OUTSIDE
    output = np.zeros((2, 256), np.uint8)
    output[:, :128] |= CODE_POINT
    output[:, 192:] |= CODE_POINT  # bytes 128 to 191 go on with a code point
    output[:, 65:91] |= CAPITAL
    output[:, list(symbols.encode("ascii"))] |= SYMBOL
    output[OUTSIDE, after == INSIDE] |= STARTS
    output[INSIDE, after == OUTSIDE] |= ENDS
    return after, output


def _same_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether the spans that start at ``a`` and ``b`` hold the same bytes; no length may be 0."""
    if not len(a):
        return np.zeros(0, bool)
    first = np.cumsum(length) - length
    step = np.arange(int(length.sum())) - np.repeat(first, length)
    return np.logical_and.reduceat(data[np.repeat(a, length) + step] == data[np.repeat(b, length) + step], first)


def first_uses(data: np.ndarray, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each word is the one that its text's equal words are counted by."""
    keys = mix(word_hashes(data, starts, ends, fold_case=False) + text.astype(np.uint64))
    mask = (1 << (2 * len(keys)).bit_length()) - 1
    slots = np.full(mask + 1, -1, np.int64)
    at = (keys & np.uint64(mask)).astype(np.int64)
    length = ends - starts
    counted = np.zeros(len(keys), bool)
    waiting = np.arange(len(keys))
    while len(waiting):
        free = waiting[slots[at[waiting]] < 0]
        slots[at[free]] = free  # of several words for one free slot, one gets it
        owner = slots[at[waiting]]
        settled = owner == waiting
        counted[waiting[settled]] = True
        alike = np.flatnonzero(~settled & (keys[owner] == keys[waiting]) & (text[owner] == text[waiting]) & (length[owner] == length[waiting]))
        settled[alike] = _same_bytes(data, starts[owner[alike]], starts[waiting[alike]], length[waiting[alike]])
        waiting = waiting[~settled]
        at[waiting] = (at[waiting] + 1) & mask
    return counted


def count_texts(column: pa.Array, symbols: str = SYMBOLS) -> np.ndarray:
    """One row of COUNTS for each text."""
    after, output = transducer(symbols)
    rows = np.zeros((len(column), len(COUNTS)), np.int64)
    for first, data, offsets in text_slices(column):
        state = np.concatenate(([OUTSIDE], after[data])).astype(np.uint8)
        at_end = state[offsets[1:]] == INSIDE
        at_end &= np.diff(offsets) > 0
        state[offsets] = OUTSIDE
        seen = output[state[:-1], data]
        ended = np.append(seen & ENDS > 0, False)
        ended[offsets[1:][at_end]] = True
        starts, ends = np.flatnonzero(seen & STARTS), np.flatnonzero(ended)
        text = np.searchsorted(offsets, starts, "right") - 1
        n = len(offsets) - 1
        own = rows[first : first + n]
        own[:, 0] = np.bincount(text, minlength=n)
        own[:, 1] = np.bincount(text[first_uses(data, text, starts, ends)], minlength=n)
        for k, bit in enumerate((CAPITAL, CODE_POINT, SYMBOL), 2):
            own[:, k] = np.diff(np.concatenate(([0], np.cumsum(seen & bit > 0)))[offsets])
    return rows


def measure_texts(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text", symbols: str = SYMBOLS) -> DataFrame:
    """The columns ``keep``, the counts and a ``digest`` of each whole text.

    Words are runs of characters other than space and the controls 9 to 13, in
    their own case; capitals are A to Z.  A NULL text counts as empty.  There is
    one row for each input row, and none for an empty table.
    """
    own = F.struct(*[F.col(c).alias(f"c{k}") for k, c in enumerate(keep)])
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(own.alias("own"), F.unhex(F.sha2(whole, 256)).alias("digest"), whole.alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = count_texts(batch.column("text"), symbols)
            columns = [batch.column("own"), batch.column("digest"), *[pa.array(c) for c in counts.T]]
            yield pa.RecordBatch.from_arrays(columns, ["own", "digest", *COUNTS])

    kind = rows.schema["own"].dataType.simpleString()
    measured = rows.mapInArrow(run, f"own {kind}, digest binary, " + ", ".join(f"{c} bigint" for c in COUNTS))
    return measured.select(*[F.col(f"own.c{k}").alias(c) for k, c in enumerate(keep)], "digest", *COUNTS)


def failure_counts(
    measured: DataFrame,
    part: Column,
    failures: Mapping[str, str],
    repeated: str | None = None,
    tallies: Mapping[str, str] | None = None,
    id: str = "doc_id",
) -> DataFrame:
    """One row for each ``part`` and set of failed filters: ``failed``, ``n_docs`` and the tallies' counts.

    ``failures`` maps a letter to a filter's failure condition in SQL; unknown
    counts as passed.  ``repeated`` is the letter of one more filter, which fails every
    document of the whole table whose text (column ``digest``) a smaller id
    has; of rows with equal ids and texts, one passes.  ``failed`` has a bit for
    each letter, in alphabetical order.  Repeats are found by aggregates alone,
    so a text with very many copies fills no task.
    """
    tallies = tallies or {}
    letters = sorted([*failures, *([repeated] if repeated else [])])
    bits = [F.when(F.expr(condition), 1 << letters.index(k)).otherwise(0) for k, condition in failures.items()]
    counted = {"n_docs": F.lit(1), **{k: F.when(F.expr(c), 1).otherwise(0) for k, c in tallies.items()}}
    rows = measured.select(
        F.col(id).alias("id"),
        "digest",
        part.alias("part"),
        reduce(lambda a, b: a.bitwiseOR(b), bits, F.lit(0)).alias("failed"),
        *[c.cast("bigint").alias(k) for k, c in counted.items()],
    )

    def summed(df: DataFrame) -> DataFrame:
        return df.groupBy("part", "failed").agg(*[F.sum(k).alias(k) for k in counted])

    if repeated is None:
        return summed(rows)
    rows = rows.checkpoint()
    smallest = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "part", "failed", *counted)).alias("doc")
    first = summed(rows.groupBy("digest").agg(smallest).select("doc.*"))
    # All documents count as repeats, then the first of each text are moved to those that pass.
    as_repeat = F.col("failed").bitwiseOR(F.lit(1 << letters.index(repeated))).alias("failed")
    moved = first.select("part", as_repeat, *[(-F.col(k)).alias(k) for k in counted])
    return summed(summed(rows).select("part", as_repeat, *counted).unionByName(moved).unionByName(first)).where("n_docs > 0")


def interactions(counts: DataFrame, letters: Sequence[str], tallies: Sequence[str] = ()) -> DataFrame:
    """One row for each part, order of the filters and step, from ``failure_counts``.

    Counts of documents: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing its filter, but removed earlier), ``unique_fails``
    (failing no other filter), each tally among the removed, and ``shapley``
    (removed by the step's filter, summed over all orders).  The number of
    orders is the factorial of the number of filters, which should stay small.
    """
    letters = sorted(letters)
    roles = []
    for order in permutations(range(len(letters))):
        name, earlier = "".join(letters[k] for k in order), 0
        for step, k in enumerate(order, 1):
            for failed in range(1 << len(letters)):
                fails, gone = failed >> k & 1, int(failed & earlier > 0)
                share = factorial(len(letters)) // failed.bit_count() if fails else 0
                roles.append((name, step, failed, (1 - fails) * (1 - gone), fails * (1 - gone), fails * gone, int(failed == 1 << k), share))
            earlier |= 1 << k
    names = ["kept", "removed", "redundant", "unique_fails", "shapley"]
    table = counts.sparkSession.createDataFrame(roles, "filter_order string, step int, failed int, " + ", ".join(f"__{n} bigint" for n in names))
    joined = counts.join(F.broadcast(table), "failed")
    found = {n: F.sum(F.col("n_docs") * F.col(f"__{n}")).alias(n) for n in names}
    found |= {t: F.sum(F.col(t) * F.col("__removed")).alias(t) for t in tallies}
    shapley = found.pop("shapley")
    return joined.groupBy("part", "filter_order", "step").agg(*found.values(), shapley)
