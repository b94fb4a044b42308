"""Which languages a document is written in, and in what proportions.

Every language gets a distribution over hashed runs of four bytes, counted
over all documents that carry its label.  A document is cut into segments of a
few words.  Expectation-maximisation finds the proportions of languages under
which its segments are likeliest, and a further language is accepted only if it
raises the likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordforge.llm.words import text_slices, word_spans

BINS = 1 << 16
SEGMENT_WORDS = 6
STEPS = 8
#: What a further language must add to the log likelihood, for each sqrt of the segments.
PENALTY = 12.0
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[9, 10, 11, 12, 13]] = 32


def grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The bin of the run of four bytes that ends at each byte; A-Z is read as a-z, and blanks are alike.

    A text begins as if after blanks, so no run holds bytes of two texts.
    """
    x = _FOLD[data]
    run = x.copy()
    starts = offsets[:-1][np.diff(offsets) > 0]
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    for k in range(1, 4):
        run[k:] |= np.where(place[k:] >= k, x[:-k], 32).astype(np.uint32) << np.uint32(8 * k)
        run[:k] |= np.uint32(32 << 8 * k)
    run *= np.uint32(0x9E3779B1)
    return (run ^ (run >> np.uint32(15))) * np.uint32(0x85EBCA77) >> np.uint32(16)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        labels = batch.column("label").dictionary_encode()
        names, codes = labels.dictionary.to_pylist(), labels.indices.to_numpy()
        for first, data, offsets in text_slices(batch.column("text")):
            bins = grams(data, offsets)
            code = np.repeat(codes[first : first + len(offsets) - 1], np.diff(offsets))
            for k in np.unique(code):
                sums[names[k]] = sums.get(names[k], 0) + np.bincount(bins[code == k], minlength=BINS)
    for name, n in sums.items():
        at = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(n[at], pa.int64())], ["label", "bin", "n"])


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Language names and, for each, the log probability of every bin, from all labelled rows of ``docs``.

    The model takes 256 KB for each language.  Rows without a label or text are left out.
    """
    labelled = docs.select(F.col(lang).cast("string").alias("label"), F.col(text).alias("text")).where("label is not null and text is not null")
    counts = labelled.mapInArrow(_count, "label string, bin int, n bigint").groupBy("label", "bin").agg(F.sum("n").alias("n"))
    packed = counts.groupBy("label").agg(F.collect_list(F.struct("bin", "n")).alias("bins"))
    names, tables = [], []
    for row in packed.orderBy("label").toLocalIterator():
        n = np.full(BINS, 0.5)
        for b in row["bins"]:
            n[b["bin"]] += b["n"]
        names.append(row["label"])
        tables.append(np.log(n / n.sum()).astype(np.float32))
    return names, np.array(tables, np.float32).reshape(len(names), BINS)


def _segments(data: np.ndarray, offsets: np.ndarray, tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text number of every segment and its log likelihood in each language."""
    text, starts, ends = word_spans(data, offsets)
    if not len(text):
        return text, np.zeros((0, len(tables)))
    first = np.searchsorted(text, text)
    begins = np.flatnonzero((np.arange(len(text)) - first) % SEGMENT_WORDS == 0)
    bins = grams(data, offsets)
    ends = np.minimum(np.append(starts[begins[1:]], len(data)), offsets[text[begins] + 1])
    edges = np.stack([starts[begins], ends], axis=1).ravel()
    edges = edges[:-1] if edges[-1] == len(data) else edges
    # Every other sum lies between segments; an empty one would give its first value, and is not read.
    parts = [np.add.reduceat(table[bins], edges, dtype=np.float64)[::2] for table in tables]
    return text[begins], np.stack(parts, axis=1)


def mixture(text: np.ndarray, likely: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the languages in each of ``n`` texts, and how many languages are in its set."""
    many = likely.shape[1]
    size = np.maximum(np.bincount(text, minlength=n), 1)
    top = likely.max(axis=1, keepdims=True)
    chance = np.exp(np.maximum(likely - top, -60.0))

    def fit(share: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = np.full(n, -1)
        place[texts] = np.arange(len(texts))
        own = place[text] >= 0
        at, odds = place[text[own]], chance[own]
        starts = np.flatnonzero(np.diff(at, prepend=-1))
        filled = at[starts]
        for _ in range(STEPS):
            part = odds * share[at]
            part /= part.sum(axis=1, keepdims=True)
            share = share.copy()
            share[filled] = np.add.reduceat(part, starts, axis=0) / size[texts[filled], None]
        value = np.zeros(len(texts))
        value[filled] = np.add.reduceat(np.log((odds * share[at]).sum(axis=1)), starts)
        return share, value

    whole, _ = fit(np.full((n, many), 1.0 / many), np.arange(n))
    rank = np.argsort(np.argsort(-whole, axis=1, kind="stable"), axis=1, kind="stable")
    best, value, chosen = whole, np.full(n, -np.inf), np.ones(n, np.int64)
    for k in range(1, many + 1):
        cost = PENALTY * (k - 1) * np.sqrt(size)
        open_texts = np.flatnonzero(value < -cost)  # no log likelihood is above 0, so k languages cannot improve the others
        if not len(open_texts):
            break
        share, now = fit(np.where(rank[open_texts] < k, 1.0 / k, 1e-300), open_texts)
        now -= cost[open_texts]
        better = now > value[open_texts]
        at = open_texts[better]
        best[at], value[at], chosen[at] = share[better], now[better], k
    return best, chosen


def identify_languages(docs: DataFrame, model: tuple[list[str], np.ndarray], text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (its share of the text) and ``languages`` (every accepted language and its share).

    A text that is NULL or has no letter is ``und`` with score 0, as is every
    text under a model without languages.  Columns of these names are replaced.
    """
    names, tables = model
    sent = docs.sparkSession.sparkContext.broadcast(tables)
    own = docs.drop("lang_pred", "score", "languages")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered = pc.fill_null(pc.match_substring_regex(batch.column("_text"), r"\p{L}"), False).to_numpy(zero_copy_only=False)
            for first, data, offsets in text_slices(batch.column("_text")):
                n = len(offsets) - 1
                found = [[] for _ in range(n)]
                if names:
                    share, chosen = mixture(*_segments(data, offsets, sent.value), n)
                    order = np.argsort(-share, axis=1, kind="stable")
                    for k in np.flatnonzero(lettered[first : first + n]):
                        found[k] = [{"lang": names[j], "share": float(min(share[k, j], 1.0))} for j in order[k, : chosen[k]]]
                row = batch.column("row").slice(first, n)
                yield pa.RecordBatch.from_arrays([row, pa.array(found, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))], ["row", "languages"])

    rows = own.select(F.struct(*own.columns).alias("row"), F.col(text).alias("_text"))
    out = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, languages array<struct<lang:string,share:double>>")
    best: Column = F.get("languages", F.lit(0))
    return out.select(
        "row.*", F.coalesce(best["lang"], F.lit("und")).alias("lang_pred"), F.coalesce(best["share"], F.lit(0.0)).alias("score"), "languages"
    )
