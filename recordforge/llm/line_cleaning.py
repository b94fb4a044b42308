"""Line-first cleaning: judge every line, remove those that fail, then judge what is left.

A line fails when it is mostly symbols or punctuation, is a bar of navigation
entries, is short and has no end mark (as the entries of a menu), repeats an
earlier line of its text, says the same few words over and over, or is known
boilerplate.  A document is rejected when it fails the basic limits on
length and repetition, or when the failed lines held too much of its text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordforge.llm.words import mix, text_slices, word_hashes, word_spans

#: A document needs so many words, and at most this share of them may lie in repeated three-word windows.
LEAST_WORDS, MOST_REPEATED = 50, 0.5
#: A line fails with more symbols or more bars to a word than these.
SYMBOLS_A_WORD, BARS_A_WORD = 0.3, 0.3
#: A line of at least this many words fails when repeated windows cover over half of it.
LONG_LINE = 6
#: A line of at most this many words fails without an end mark.
SHORT_LINE = 5
#: A document that loses more than this share of its words is rejected.
MOST_LOST = 0.5

#: In a line of more words than this, only the sentences that begin as a notice go, not the whole line.
LONG_NOTICE = 30

#: Notices that carry no content of their own, as they begin.
BOILERPLATE = [
    "accept all cookies",
    "all rights reserved",
    "click here to subscribe",
    "licensed under",
    "share this article",
    "sign up for our newsletter",
    "this site uses cookies",
    "this work is licensed",
]

#: A mark that ends a sentence or announces what follows; quotes and brackets may close after it.
_END_MARK = r"[.!?…:;。！？：；।؟۔][\p{P}\s]*$"
_PUNCTUATION = r"[\p{P}\p{Sc}\p{Sk}\p{Sm}]"
_NOTICE = re.compile(rb"\s*(" + "|".join(BOILERPLATE).encode() + rb")", re.IGNORECASE)
_SENTENCE_END = re.compile("(?:[.!?][\"')\\]]*(?:\\s+|$)|。|！|？|।)\\s*".encode())

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost_words"]


def _repeated(text: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Whether each word lies in a three-word window that its text has twice or more."""
    out = np.zeros(len(words), bool)
    if len(words) < 3:
        return out
    at = np.flatnonzero(text[:-2] == text[2:])
    window = mix(mix(mix(words[at]) + words[at + 1]) + words[at + 2]) + mix(text[at].astype(np.uint64) + np.uint64(1))
    _, which, n = np.unique(window, return_inverse=True, return_counts=True)
    twice = at[n[which] > 1]
    for k in range(3):
        out[twice + k] = True
    return out


def _notice_bytes(line: bytes) -> int:
    """How much of a line its first sentences take that begin as a notice."""
    at = 0
    while _NOTICE.match(line, at):
        end = _SENTENCE_END.search(line, at)
        if not end:
            return len(line)
        at = end.end()
    return at


def _clean(data: np.ndarray, offsets: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Counts for each text, the bytes of the lines that pass, and their offsets."""
    n = len(offsets) - 1
    text, starts, ends = word_spans(data, offsets)
    words = word_hashes(data, starts, ends, fold_case=False)
    repeated = _repeated(text, words)
    letters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    symbols = np.concatenate(([0], np.cumsum(_SYMBOL[data])))
    bars = np.concatenate(([0], np.cumsum(data == ord("|"))))

    filled = offsets[:-1][np.diff(offsets) > 0]
    breaks = np.flatnonzero(data == 10)
    begins = np.unique(np.concatenate((filled, breaks[breaks + 1 < len(data)] + 1)))
    ends_at = np.append(begins[1:], len(data))
    owner = np.searchsorted(offsets, begins, "right") - 1
    broken = data[ends_at - 1] == 10 if len(begins) else np.zeros(0, bool)
    line = np.searchsorted(begins, starts, "right") - 1
    in_line = np.bincount(line, minlength=len(begins))
    again_in_line = np.bincount(line, repeated, minlength=len(begins))

    hashes = word_hashes(data, begins, ends_at - broken, fold_case=False) + mix(owner.astype(np.uint64) + np.uint64(1))
    worded = np.flatnonzero(in_line > 0)
    _, first = np.unique(hashes[worded], return_index=True)
    copy = np.zeros(len(begins), bool)
    copy[worded] = True
    copy[worded[first]] = False

    span = lambda sums: sums[ends_at] - sums[begins]
    fails = copy | (span(symbols) > SYMBOLS_A_WORD * in_line) & (span(symbols) > 2) | (span(bars) > BARS_A_WORD * in_line) & (span(bars) > 1)
    fails |= (in_line >= LONG_LINE) & (2 * again_in_line > in_line)
    lines = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(np.append(begins, len(data)).astype(np.int64)), pa.py_buffer(data))
    in_words = np.bincount(line, letters[ends] - letters[starts], minlength=len(begins))
    fails |= 2 * pc.count_substring_regex(lines, _PUNCTUATION).to_numpy() > np.maximum(in_words, 1)
    short = np.flatnonzero((in_line > 0) & (in_line <= SHORT_LINE))
    fails[short] |= ~pc.match_substring_regex(lines.take(pa.array(short)), _END_MARK).to_numpy(zero_copy_only=False)
    notice = pc.match_substring_regex(lines, r"(?i)^\s*(" + "|".join(BOILERPLATE) + ")").to_numpy(zero_copy_only=False)
    fails |= notice & (in_line <= LONG_NOTICE)
    keep = np.repeat(~fails, ends_at - begins)
    for k in np.flatnonzero(notice & ~fails):
        size = _notice_bytes(data[begins[k] : ends_at[k]].tobytes())
        keep[begins[k] : begins[k] + size] = False
        fails[k] = size == ends_at[k] - begins[k]

    by_text = lambda values, at=text: np.bincount(at, values, minlength=n).astype(np.int64)
    counts = [
        np.bincount(text, minlength=n),
        by_text(letters[ends] - letters[starts]),
        symbols[offsets[1:]] - symbols[offsets[:-1]],
        by_text(copy, owner),
        by_text(repeated),
        by_text(~keep[starts]),
    ]
    last = np.flatnonzero(~fails)
    if len(last):  # the break after the last line that stays goes, unless it ended the text
        last = last[np.append(owner[last[1:]] != owner[last[:-1]], True)]
        keep[ends_at[last[broken[last] & (ends_at[last] < offsets[owner[last] + 1])]] - 1] = False
    kept = np.concatenate(([0], np.cumsum(keep)))[offsets]
    return counts, data[keep], kept


def _run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_slices(batch.column("_text")):
            counts, clean, kept = _clean(data, offsets)
            size = len(offsets) - 1
            texts = pa.LargeStringArray.from_buffers(size, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(clean)).cast(pa.string())
            row = batch.column("row").slice(first, size)
            yield pa.RecordBatch.from_arrays([row, texts, *[pa.array(c, pa.int64()) for c in counts]], ["row", "clean_text", *COUNTS])


def clean_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the text without its failed lines, the counts behind the verdict, ``base_failed`` and ``kept``.

    ``clean_text`` joins the lines that pass.  ``n_lost_words`` counts the words
    of the others.  A NULL or empty text has no words and fails.  Added
    columns replace columns of the same name; repeated rows are judged alike.
    """
    added = ["clean_text", *COUNTS, "base_failed", "kept"]
    own = docs.drop(*[c for c in added if c != text])
    rows = own.select(F.struct(*[F.col(c) for c in own.columns if c != text] or [F.lit(0).alias("_")]).alias("row"), F.col(text).alias("_text"))
    judged = rows.mapInArrow(
        _run, f"row {rows.schema['row'].dataType.simpleString()}, clean_text string, " + ", ".join(f"{c} bigint" for c in COUNTS)
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return judged.select("row.*", "clean_text", *COUNTS).withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("n_lost_words") <= MOST_LOST * F.col("n_words"))
    )
