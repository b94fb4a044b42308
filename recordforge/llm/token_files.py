"""Token files: flat unsigned integers with 64-bit document offsets, ready to be memory-mapped.

A corpus is a folder of numbered parts, in ascending order of document id or of another given value:

- ``NAME.ids``: the token ids of the part, little-endian, two bytes each if the
  vocabulary fits and four otherwise;
- ``NAME.docs``: a pair of signed 64-bit integers for each document: its id and
  the number of tokens in the whole corpus before it.

Each task writes the ids of its part once and hands on where each document
begins in it.  The sizes of the parts are summed in order, which gives every
part its base, and a small second pass writes the offsets.  A task that runs again writes files with new names; the
``parts`` table, which Spark commits once, lists the files that count.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bytes of text that are encoded together; a longer text is taken alone.
SLICE_BYTES = 4 << 20
#: Pieces that the tokenizer gets as one text.
JOINED_PIECES = 500


class TextEncoder:
    """Encode many texts with a byte-level tokenizer, each distinct piece once.

    The tokenizer never joins what stands before a single space with what
    follows it, so texts are cut at their spaces and the pieces' ids are put
    together.  For the same reason pieces can be encoded as one text: a new one
    starts with each id that begins with a space.  A text with two spaces in a
    row is encoded as a whole.
    """

    def __init__(self, file: str, end_id: int) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        vocabulary = self.tokenizer.get_vocab()
        self.kind = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self.end = np.array([end_id], self.kind)
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[k for token, k in vocabulary.items() if token.startswith("\u0120")]] = True  # how such tokenizers write a space

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each has."""
        ids = [np.array(e.ids, self.kind) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate([*ids, self.end[:0]]), np.array([len(i) for i in ids], np.int64)

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for pieces that follow a space, with that space."""
        ids, _ = self._encode([" " + " ".join(pieces[k : k + JOINED_PIECES]) for k in range(0, len(pieces), JOINED_PIECES)])
        starts = np.flatnonzero(self.opens[ids])
        if len(starts) != len(pieces):
            raise ValueError("the tokenizer is not a byte-level one that keeps words apart")
        return ids, np.diff(np.append(starts, len(ids)))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, each followed by the end id, and how many each text has."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pc.match_substring(texts, "  ")
        cut = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        first = cut.offsets.to_numpy()[:-1] - cut.offsets[0].as_py()
        pieces = cut.flatten()
        starts = pc.if_else(whole, texts, pieces.take(pa.array(first))).dictionary_encode()
        pieces = pieces.dictionary_encode()

        known = pieces.dictionary.to_pylist()
        empty = np.array([not p for p in known], bool)  # a space that ends its text
        ids, sizes = self._encode_pieces([p for p in known if p])
        last, last_size = self._encode([" "])
        more, more_sizes = self._encode(starts.dictionary.to_pylist())
        lengths = np.empty(len(known), np.int64)
        lengths[~empty], lengths[empty] = sizes, last_size
        places = np.empty(len(known), np.int64)
        places[~empty], places[empty] = np.cumsum(sizes) - sizes, len(ids)
        table = np.concatenate([ids, last, more, self.end])
        lengths = np.concatenate([lengths, more_sizes, [1]])
        places = np.concatenate([places, np.cumsum(more_sizes) - more_sizes + len(ids) + len(last), [len(table) - 1]])

        codes = pieces.indices.to_numpy().astype(np.int64)
        codes[first] = starts.indices.to_numpy() + np.int64(len(known))
        codes = np.insert(codes, np.append(first[1:], len(codes)), len(lengths) - 1)
        n = lengths[codes]
        before = np.cumsum(n) - n
        out = table[np.repeat(places[codes] - before, n) + np.arange(n.sum())]
        return out, np.add.reduceat(n, first + np.arange(len(first)))


@lru_cache(1)
def _encoder(file: str, end_id: int) -> TextEncoder:
    """One encoder for all tasks of a Python worker."""
    return TextEncoder(file, end_id)


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive texts of about SLICE_BYTES together."""
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(size, (size[first - 1] if first else 0) + SLICE_BYTES, "right")))
        yield texts.slice(first, last - first)
        first = last


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{os.path.abspath(folder)}")


def _uri(folder: str) -> str:
    return "file://" + folder.removeprefix("file:") if folder.startswith("file:/") and not folder.startswith("file://") else folder


def write_tokens(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, id: str = "doc_id", text: str = "text", order: Column | None = None
) -> DataFrame:
    """Write the corpus to ``folder``, a new one that all executors share; returns the table of its parts.

    Every row becomes a document that ends with ``end_id``; a NULL text is
    empty, and a NULL id is stored as the smallest 64-bit integer.  Documents
    lie in ascending ``order``, which is the id unless given; ties lie by id
    and text.  ``tokenizer`` is a tokenizers JSON file that every executor can
    open.
    """
    folder = _uri(folder)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        files, root = _open(folder)
        encoder, name, out, ids, sizes, part = None, uuid.uuid4().hex, None, [], [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                encoder, part = _encoder(tokenizer, end_id), batch.column("part")[0].as_py()
                files.create_dir(root, recursive=True)
                out = files.open_output_stream(f"{root}/{name}.ids")
            for texts in _slices(batch.column("text")):
                coded, own_sizes = encoder(texts)
                sizes.append(own_sizes)
                out.write(coded.tobytes())
            ids.append(batch.column("id").to_numpy(zero_copy_only=False))
        if out is not None:
            out.close()
            before = np.cumsum(np.concatenate([[0], *sizes]))
            docs = np.stack([np.concatenate(ids), before[:-1]], axis=1).astype("<i8").tobytes()
            row = {"part": part, "name": name, "width": encoder.kind.itemsize, "n_docs": len(before) - 1, "n_tokens": int(before[-1]), "docs": docs}
            yield pa.RecordBatch.from_pylist([row])

    smallest = F.lit(-(1 << 63)).cast("bigint")
    own_id = F.coalesce(F.col(id).cast("bigint"), smallest)
    keys = ["id"] if order is None else ["order", "id"]
    rows = docs.select(own_id.alias("id"), F.col(text).cast("string").alias("text"), *([] if order is None else [order.alias("order")]))
    sorted_rows = rows.repartitionByRange(keys[0]).sortWithinPartitions(*keys, "text")
    ranges = sorted_rows.select("id", "text", F.spark_partition_id().alias("part"))
    described = "part bigint, name string, width bigint, n_docs bigint, n_tokens bigint"
    written = ranges.mapInArrow(encode, f"{described}, docs binary").checkpoint()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = written.select("name", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(folder)
        for batch in batches:
            for row in batch.to_pylist():
                docs = np.frombuffer(row["docs"], "<i8").reshape(-1, 2) + np.array([0, row["base"]])
                with files.open_output_stream(f"{root}/{row['name']}.docs") as out:
                    out.write(docs.astype("<i8").tobytes())
            yield batch.drop_columns(["docs"])

    placed = written.join(bases, "name").select(*[c.split()[0] for c in described.split(", ")], "base", "docs")
    placed.mapInArrow(place, f"{described}, base bigint").write.parquet(f"{folder}/parts")
    return docs.sparkSession.read.parquet(f"{folder}/parts")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document of a corpus: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``part``.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    Files on a mounted file system are memory-mapped, others are read in runs of documents.
    """
    folder = _uri(folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(folder)
        local = isinstance(files, fs.LocalFileSystem)
        for batch in batches:
            for row in batch.to_pylist():
                path, kind = f"{root}/{row['name']}", np.dtype(f"<u{row['width']}")
                with files.open_input_stream(f"{path}.docs") as docs:
                    docs = np.frombuffer(docs.read(), "<i8").reshape(-1, 2)
                starts = np.append(docs[:, 1], row["base"] + row["n_tokens"])
                with pa.memory_map(f"{path}.ids") if local else files.open_input_file(f"{path}.ids") as ids:
                    sums = []
                    for a, b in zip(starts[:-1] - row["base"], starts[1:] - row["base"], strict=True):
                        raw = ids.read_at(int(b - a) * kind.itemsize, int(a) * kind.itemsize)
                        sums.append(zlib.crc32(np.frombuffer(raw, kind).astype("<u4").tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([None if d == -(1 << 63) else d for d in docs[:, 0].tolist()], pa.int64()),
                        pa.array(docs[:, 1]),
                        pa.array(np.diff(starts)),
                        pa.array(sums, pa.int64()),
                        pa.array([row["part"]] * len(docs), pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32", "part"],
                )

    parts = spark.read.parquet(f"{folder}/parts").repartition("name")
    return parts.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, part bigint")
