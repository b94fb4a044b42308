"""Toxicity of texts whose insults may be disguised.

Disguised words go through a noisy-channel decoder first.  Their characters
form a lattice: a digit or sign may stand for the letters it looks like, a
letter said three times for one or two, signs at a word's end for themselves,
and separators between single letters for nothing or a blank.  Viterbi search finds the likeliest letters under a character
model counted over the whole corpus.  A linear classifier then scores the
restored text by how much of it consists of which word beginnings.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordforge.llm.words import text_slices, word_hashes, word_spans

#: What a sign may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "*": "aeiou",
}
_SIGNS = re.escape("".join(LOOKALIKES))
#: Three or more single letters or signs with a separator between any two; or a word with signs or a run.
_DISGUISED = re.compile(
    rf"(?<![^\W_])(?:[^\W\d_]|(?<![{_SIGNS}])[{_SIGNS}])(?:[ .\-_](?:[^\W\d_]|[{_SIGNS}])){{2,}}(?![^\W_])"
    rf"|(?<![a-z{_SIGNS}])(?=[a-z{_SIGNS}]{{3}})[a-z{_SIGNS}]*(?:[a-z][{_SIGNS}]|[{_SIGNS}][a-z]|([a-z])\1\1)[a-z{_SIGNS}]*",
    re.IGNORECASE,
)
_SINGLE = rf"[\p{{L}}{_SIGNS}]"
#: Finds every text that has such a word, and some others, in one fast pass.
_HINT = (
    rf"(?i)[{_SIGNS}][a-z]|[a-z][{_SIGNS}]|(?:^|[^\p{{L}}\p{{N}}]){_SINGLE}[ .\-_]{_SINGLE}[ .\-_]{_SINGLE}(?:$|[^\p{{L}}\p{{N}}])|"
    + "|".join(c * 3 for c in "abcdefghijklmnopqrstuvwxyz")
)

_SYMBOL = np.full(256, 27, np.int32)
_SYMBOL[[*range(65, 91)]] = _SYMBOL[[*range(97, 123)]] = np.arange(1, 27)
_SYMBOL[:65][~np.isin(np.arange(65), np.arange(48, 58))] = 0
_SYMBOLS = 28

#: What it costs to read a letter of a run as mere emphasis, as a log probability.
REPEAT_COST = 2.0
#: The same for taking a sign at a word's end for itself; !, * and any sign said three times often close a word and are free.
CLOSING_COST = 12.0
#: The same for reading a blank between letters that all stand apart.
BLANK_COST = 6.0

BINS = 1 << 17
PREFIXES = (4, 6, 8)
#: The classifier learns weights for so many word beginnings, from so many labelled rows at most.
MOST_FEATURES, SAMPLE_ROWS = 4096, 20_000
#: A word beginning counts in full when one word in this many has it.
FULL_SHARE = 50.0
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def _count_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(_SYMBOLS**3, np.int64)
    for batch in batches:
        for _, data, offsets in text_slices(batch.column("text")):
            x = _SYMBOL[data]
            if len(x) > 2:
                whole = np.ones(len(x), bool)  # runs that lie within one text
                for k in (1, 2):
                    whole[offsets[offsets >= k] - k] = False
                runs = (x[:-2] * _SYMBOLS + x[1:-1]) * _SYMBOLS + x[2:]
                sums += np.bincount(runs[whole[:-2]], minlength=len(sums))
    at = np.flatnonzero(sums)
    yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(sums[at])], ["run", "n"])


def fit_letters(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log probability of each letter, blank or other sign after any two, counted over all texts."""
    counts = docs.select(F.col(text).alias("text")).mapInArrow(_count_symbols, "run int, n bigint").groupBy("run").agg(F.sum("n").alias("n"))
    n = np.full(_SYMBOLS**3, 0.05)
    for row in counts.collect():  # 28 ** 3 rows at most
        n[row["run"]] += row["n"]
    n = n.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)
    return np.log(n / n.sum(axis=2, keepdims=True))


class Decoder:
    """Restore disguised words under a character model."""

    def __init__(self, letters: np.ndarray) -> None:
        self.letters = letters.tolist()
        self.word = lru_cache(100_000)(self._word)

    def _word(self, word: str) -> str:
        if not any(c.isalpha() for c in word):
            return word
        spaced = len(word) > 2 and all(c in " .-_" for c in word[1::2])
        source = word[::2].lower() if spaced else word.lower()
        closing, run = len(source.rstrip("".join(LOOKALIKES))), 0
        costs = [0.0] * (len(source) + 1)  # of taking all signs from here on for themselves
        for k in range(len(source) - 1, closing - 1, -1):
            run = run + 1 if source[k] == source[k + 1 : k + 2] else 1
            costs[k] = costs[k + run] + (0.0 if source[k] in "!*" or run > 2 else CLOSING_COST)
        best: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
        closed = -math.inf, ""
        for k, c in enumerate(source):
            if k >= closing:
                for (a, b), (score, out) in best.items():
                    if score + self.letters[a][b][0] - costs[k] > closed[0]:
                        closed = score + self.letters[a][b][0] - costs[k], out + source[k:]
            elif spaced and k:
                for (a, b), (score, out) in list(best.items()):
                    value = score + self.letters[a][b][0] - BLANK_COST
                    if b and value > best.get((b, 0), (-math.inf, ""))[0]:
                        best[b, 0] = value, out + " "
            run = k >= 2 and source[k - 2] == source[k - 1] == c or 0 < k < len(source) - 1 and source[k - 1] == c == source[k + 1]
            after: dict[tuple[int, int], tuple[float, str]] = {}
            readings = LOOKALIKES.get(c, c)
            for (a, b), (score, out) in best.items():
                for letter in readings:
                    symbol = ord(letter) - 96 if "a" <= letter <= "z" else 27
                    value = score + self.letters[a][b][symbol] - math.log(len(readings))
                    if value > after.get((b, symbol), (-math.inf, ""))[0]:
                        after[b, symbol] = value, out + letter
                if run and score - REPEAT_COST > after.get((a, b), (-math.inf, ""))[0]:
                    after[a, b] = score - REPEAT_COST, out
            best = after
        return max(closed, *[(score + self.letters[a][b][0], out) for (a, b), (score, out) in best.items()])[1]

    def text(self, text: str) -> str:
        return _DISGUISED.sub(lambda m: self.word(m[0]), text)

    def column(self, texts: pa.Array) -> pa.Array:
        """Texts with their disguised words restored; most have none and pass as they are."""
        hinted = pc.fill_null(pc.match_substring_regex(texts, _HINT), False)
        at = np.flatnonzero(hinted.to_numpy(zero_copy_only=False))
        if not len(at):
            return texts
        new = pa.array([self.text(texts[int(k)].as_py()) for k in at], texts.type)
        return pc.replace_with_mask(texts, hinted, new)


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, bin) of every beginning of every word, and the words of each text."""
    text, starts, ends = word_spans(data, offsets, _BETWEEN)
    texts, bins = [text], [word_hashes(data, starts, ends) ^ np.uint64(1)]
    for size in PREFIXES:
        long = np.flatnonzero(ends - starts > size)
        texts.append(text[long])
        bins.append(word_hashes(data, starts[long], starts[long] + size))
    return np.concatenate(texts), (np.concatenate(bins) % np.uint64(BINS)).astype(np.int64), np.bincount(text, minlength=len(offsets) - 1)


class Model:
    """The character model, and the classifier's bias and weight for each bin."""

    def __init__(self, letters: np.ndarray, bias: float, weights: np.ndarray) -> None:
        self.letters, self.bias, self.weights = letters, bias, weights


def _fit_weights(rows: np.ndarray, features: np.ndarray, values: np.ndarray, labels: np.ndarray, n: int) -> tuple[float, np.ndarray]:
    """Logistic regression with a small quadratic penalty, by accelerated gradient steps."""
    weights, bias = np.zeros(n), math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    ahead, ahead_bias = weights, bias
    size = max(1.0, np.bincount(rows, values**2, minlength=1).max(initial=0.0) + 1)
    rate, penalty = 4.0 / size, 2e-5
    share = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
    for step in range(1, 1501):
        odds = ahead_bias + np.bincount(rows, values * ahead[features], minlength=len(labels))
        error = share * (1 / (1 + np.exp(-np.clip(odds, -50, 50))) - labels)
        new = ahead - rate * (np.bincount(features, values * error[rows], minlength=n) + penalty * ahead)
        new_bias = ahead_bias - rate * error.sum()
        push = (step - 1) / (step + 2)
        ahead, ahead_bias = new + push * (new - weights), new_bias + push * (new_bias - bias)
        weights, bias = new, new_bias
    return bias, weights


def fit(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic") -> Model:
    """Learn from the texts of ``docs`` and the 0/1 ``label`` that ``labels`` gives some of their ids.

    The character model counts every row of ``docs``.  The classifier is fitted
    to SAMPLE_ROWS labels at most, chosen by a hash of the id.  Labels other than 0
    and 1, NULL ids and NULL texts are left out.  With one label only, every text gets the same score.
    """
    letters = fit_letters(docs, text)
    usable = labels.select(F.col(id).alias("id"), F.col(label).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    sample = usable.orderBy(F.xxhash64("id"), "id", "label").limit(SAMPLE_ROWS).checkpoint()
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).where("text is not null").join(F.broadcast(sample), "id").select("text", "label")
    sent = docs.sparkSession.sparkContext.broadcast(letters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder, sums, size = Decoder(sent.value), np.zeros((2, BINS), np.int64), [0, 0]
        for batch in batches:
            labels = batch.column("label").to_numpy()
            for first, data, offsets in text_slices(decoder.column(batch.column("text"))):
                at, bins, _ = _features(data, offsets)
                own = np.unique(at * BINS + bins)
                which = labels[first + own // BINS]
                for k in (0, 1):
                    sums[k] += np.bincount(own[which == k] % BINS, minlength=BINS)
                    size[k] += int((labels[first : first + len(offsets) - 1] == k).sum())
        at = np.append(np.flatnonzero(sums.any(axis=0)), -1)
        clean, toxic = np.append(sums[0], size[0]), np.append(sums[1], size[1])
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(clean[at]), pa.array(toxic[at])], ["bin", "clean", "toxic"])

    counts = rows.mapInArrow(count, "bin int, clean bigint, toxic bigint").groupBy("bin").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).checkpoint()
    total = counts.where("bin = -1").first()
    if total is None or not total["clean"] or not total["toxic"]:
        only = 0.0 if total is None or not total["toxic"] else 1.0
        return Model(letters, 4.0 * only - 2.0, np.zeros(BINS, np.float32))
    n, t = total["clean"] + total["toxic"], total["toxic"]
    all_rows = F.col("clean") + F.col("toxic")
    surprise = F.abs(F.col("toxic") - all_rows * (t / n)) / F.sqrt(all_rows * (t / n) + 1)
    chosen = [r["bin"] for r in counts.where("bin >= 0 and clean + toxic >= 3").orderBy(surprise.desc(), "bin").limit(MOST_FEATURES).collect()]
    place = np.full(BINS, -1)
    place[chosen] = np.arange(len(chosen))
    placed = docs.sparkSession.sparkContext.broadcast(place)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(sent.value)
        for batch in batches:
            for first, data, offsets in text_slices(decoder.column(batch.column("text"))):
                at, bins, words = _features(data, offsets)
                features = placed.value[bins]
                own, n = np.unique(at[features >= 0] * len(chosen) + features[features >= 0], return_counts=True)
                at = own // max(len(chosen), 1)
                bounds = np.searchsorted(at, np.arange(len(offsets)))
                shares = np.minimum(n * FULL_SHARE / np.maximum(words[at], FULL_SHARE / 2), 3.0)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("label").slice(first, len(offsets) - 1),
                        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(own % max(len(chosen), 1), pa.int32())),
                        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(shares, pa.float32())),
                    ],
                    ["label", "features", "shares"],
                )

    table = rows.mapInArrow(describe, "label int, features array<int>, shares array<float>").toArrow().combine_chunks()
    labels = table.column("label").to_numpy().astype(np.float64)
    lists = table.column("features")
    rows_at = np.repeat(np.arange(len(labels)), pc.list_value_length(lists).to_numpy())
    values = pc.list_flatten(table.column("shares")).to_numpy().astype(np.float64)
    bias, fitted = _fit_weights(rows_at, pc.list_flatten(lists).to_numpy(), values, labels, len(chosen))
    weights = np.zeros(BINS, np.float32)
    weights[chosen] = fitted
    return Model(letters, bias, weights)


def score(docs: DataFrame, model: Model, text: str = "text", name: str = "score") -> DataFrame:
    """Add the probability that a text is toxic, replacing a column of that name; a NULL text is scored as an empty one."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    own = docs.drop(name) if name != text else docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        decoder = Decoder(model.letters)
        for batch in batches:
            for first, data, offsets in text_slices(decoder.column(batch.column("_text"))):
                at, bins, words = _features(data, offsets)
                weighed = np.flatnonzero(model.weights[bins])
                own, n = np.unique(at[weighed] * BINS + bins[weighed], return_counts=True)
                at = own // BINS
                shares = np.minimum(n * FULL_SHARE / np.maximum(words[at], FULL_SHARE / 2), 3.0)
                odds = model.bias + np.bincount(at, shares * model.weights[own % BINS], minlength=len(offsets) - 1)
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(first, len(odds)), pa.array(1 / (1 + np.exp(-np.clip(odds, -50, 50))))], ["row", "_score"])

    rows = own.select(F.struct(*own.columns).alias("row"), F.col(text).cast("string").alias("_text"))
    out = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, _score double")
    return out.select("row.*", F.col("_score").alias(name))


def drop_toxic(docs: DataFrame, model: Model, text: str = "text", limit: float | Column = 0.5) -> DataFrame:
    """The documents that score below ``limit``, with all their columns."""
    return score(docs, model, text, "_toxicity").where(F.col("_toxicity") < limit).select(docs.columns)
