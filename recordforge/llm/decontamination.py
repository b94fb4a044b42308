"""Benchmark decontamination by pigeonhole edit matching.

A test item that occurs in a document with at most k edits, cut into k + 1
pieces, has at least one piece there without an edit.  An automaton over the
pieces finds all exact hits in one pass over each text.  A hit says where the
item would lie, and Myers' bit-parallel edit distance decides over that window.

Items and texts are compared as their words in lower case, with single spaces
between them, so layout and punctuation cost no edits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of items that are sent to the tasks at a time; a larger benchmark takes several passes.
BLOCK_CHARS = 2_000_000
#: One edit is allowed for so many characters, so every piece has at least about as many.
CHARS_AN_EDIT = 20
#: Shorter items are matched whole and only as whole words.
LEAST_CHARS = 2 * CHARS_AN_EDIT

_WORD = re.compile(r"[^\W_]+")


def plain(text: str | None) -> str:
    """Words in lower case with single spaces around them."""
    return f" {' '.join(_WORD.findall(text.lower()))} " if text else "  "


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """The item cut into ``edits`` + 1 pieces of nearly equal length, with their places."""
    cuts = [len(item) * k // (edits + 1) for k in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def best_match(item: str, window: str) -> tuple[int, int]:
    """(distance, end): the fewest edits that turn the item into some part of the window, and where that part ends."""
    masks: dict[str, int] = {}
    for k, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << k
    full, high = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, now = full, 0, len(item)
    best, end = now, 0
    for k, c in enumerate(window, 1):
        match = masks.get(c, 0)
        vertical = match | minus
        across = (((match & plus) + plus) ^ plus) | match
        up, down = minus | (full & ~(across | plus)), plus & across
        now += bool(up & high) - bool(down & high)
        up, down = (up << 1) & full, (down << 1) & full
        plus, minus = down | (full & ~(vertical | up)), up & vertical
        if now < best:
            best, end = now, k
    return best, end


def _automaton(items: list[tuple[int, str]]):
    """An automaton whose matches tell (item number, place of the piece in the item)."""
    import ahocorasick

    found: dict[str, list[tuple[int, int]]] = {}
    for number, (_, item) in enumerate(items):
        for at, piece in pieces(item, allowed_edits(item)):
            found.setdefault(piece, []).append((number, at))
    machine = ahocorasick.Automaton()
    for piece, places in found.items():
        machine.add_word(piece, (len(piece), places))
    machine.make_automaton()
    return machine


def allowed_edits(item: str) -> int:
    return len(item) // CHARS_AN_EDIT if len(item) >= LEAST_CHARS else 0


def leaks(text: str, items: list[tuple[int, str]], machine) -> dict[int, int]:
    """For each item number that occurs in the plain text, the fewest edits it takes."""
    found: dict[int, int] = {}
    tried: dict[int, int] = {}
    for end, (size, places) in machine.iter(text):
        for number, at in places:
            if found.get(number) == 0:
                continue
            item = items[number][1]
            edits, start = allowed_edits(item), end + 1 - size - at
            if start >= 0 and text.startswith(item, start):
                found[number] = 0
                continue
            if not edits or tried.get(number, -1) == start:
                continue
            tried[number] = start  # the next pieces of one occurrence point at the same place
            distance, _ = best_match(item, text[max(0, start - edits) : start + len(item) + edits])
            if distance <= edits:
                found[number] = min(distance, found.get(number, distance))
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each document and the benchmark item that it holds: ``doc_id``, ``item_id``, ``edits``.

    Items of 40 characters and more may differ by one edit in 20 characters;
    shorter ones must occur as they are, as whole words.  NULL texts and items,
    and items without a word, match nothing.  The benchmark is read in blocks
    of bounded size, each of which meets all documents.
    """
    own = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text")).where("text is not null")
    schema = f"doc_id {own.schema['doc_id'].dataType.simpleString()}, number int, edits int"
    names = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).where("text is not null").distinct()
    out = None

    def search(block: list) -> DataFrame:
        items = [(row, p) for row, p in block]
        sent = docs.sparkSession.sparkContext.broadcast([(0, p) for _, p in items])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            machine = _automaton(sent.value)
            for batch in batches:
                rows, numbers, edits = [], [], []
                for k, value in enumerate(batch.column("text")):
                    for number, distance in leaks(plain(value.as_py()), sent.value, machine).items():
                        rows.append(k)
                        numbers.append(number)
                        edits.append(distance)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()), pa.array(edits, pa.int32())],
                    ["doc_id", "number", "edits"],
                )

        kind = names.schema["item_id"].dataType.simpleString()
        listed = docs.sparkSession.createDataFrame([(k, row) for k, (row, _) in enumerate(items)], f"number int, item_id {kind}")
        return own.mapInArrow(run, schema).join(F.broadcast(listed), "number").select("doc_id", "item_id", "edits")

    block, size = [], 0
    for row in names.toLocalIterator():
        item = plain(row["text"])
        if item.strip():
            block.append((row["item_id"], item))
            size += len(item)
        if size >= BLOCK_CHARS:
            out = search(block) if out is None else out.unionByName(search(block))
            block, size = [], 0
    if block or out is None:
        out = search(block) if out is None else out.unionByName(search(block))
    return out.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; rows with a NULL id stay."""
    found = find_leaks(docs, benchmark, id, text).select(F.col("doc_id").alias(id)).where(F.col(id).isNotNull()).distinct()
    return docs.join(found, id, "left_anti").select(docs.columns)
