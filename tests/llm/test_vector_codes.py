"""Vector codes against plain k-means over all pairs. All vectors are made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from recordforge.llm.vector_codes import compress_vectors, nearest_entries, with_group_error

SCHEMA = "vec_id bigint, embedding array<float>, label int, own string, code string, x string"


def table(spark, vectors, ids=None):
    ids = range(len(vectors)) if ids is None else ids
    return spark.createDataFrame([(i, v, None if k % 4 == 0 else k % 3, "a", "b", "c") for k, (i, v) in enumerate(zip(ids, vectors, strict=True))], SCHEMA)


def plain_codes(x, parts, entries, rounds):
    """The same codebooks with every distance computed; ``x`` in order of ids."""
    x = np.floor(4096 * np.array(x, np.float32).astype(np.float64)).astype(np.int64).reshape(len(x), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for k in range(rounds + 1):
        distance = ((x[:, :, None, :] - books[None]) ** 2).sum(axis=3)
        codes = distance.argmin(axis=2)
        for p in range(parts if k < rounds else 0):
            for e in set(codes[:, p].tolist()):
                books[p, e] = x[codes[:, p] == e, p].sum(axis=0) // (codes[:, p] == e).sum()
    return [bytes(c.tolist()).hex() for c in codes], distance.min(axis=2).sum(axis=1).tolist(), books


def test_codes_equal_plain_k_means(spark):
    rnd = random.Random(1)
    centres = [[rnd.gauss(0, 1) for _ in range(12)] for _ in range(9)]
    x = [[c + rnd.gauss(0, 0.2) for c in rnd.choice(centres)] for _ in range(700)]
    x += [x[0]] * 5 + [[0.0] * 12] * 3  # repeated rows and ties
    order = random.Random(2).sample(range(len(x)), len(x))
    coded, books = compress_vectors(table(spark, [x[k] for k in order], order).repartition(5), keep=["label"], parts=4, entries=7, rounds=5)
    codes, errors, entries = plain_codes(x, 4, 7, 5)
    got = {r["vec_id"]: (r["code"], r["error"]) for r in coded.collect()}
    assert got == {k: (c, e) for k, (c, e) in enumerate(zip(codes, errors, strict=True))}
    assert (books.entries == entries).all()
    totals = {}
    for r in coded.collect():
        totals[r["label"]] = totals.get(r["label"], 0) + r["error"]
    assert all(r["group_error"] == totals[r["label"]] for r in with_group_error(coded, "label").collect())


def test_unusable_vectors_are_left_out(spark):
    good = [[1.0, 2.0], [1.0, 2.0], [-3.0, 0.5]]
    bad = [None, [], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, float("-inf")]]
    coded, books = compress_vectors(table(spark, bad + good, [None, 1, 2, 3, 4, 5, None, 7, 7]), parts=2)
    # The missing id comes last, and the equal ones go by vector.
    assert sorted((r["vec_id"] or 99, r["code"], r["error"]) for r in coded.collect()) == [(7, "0000", 0), (7, "0101", 0), (99, "0101", 0)]
    assert books.entries.shape == (2, 3, 1)


def test_no_vectors(spark):
    coded, books = compress_vectors(table(spark, [None, []]), keep=["label"])
    assert coded.columns == ["vec_id", "label", "code", "error"] and coded.count() == 0 and books.entries.size == 0
    assert with_group_error(coded, "label").count() == 0


def test_vectors_of_other_lengths_are_an_error(spark):
    with pytest.raises(ValueError, match="length"):
        compress_vectors(table(spark, [[1.0, 2.0], [1.0]]), parts=2)


def test_any_starting_entry_leads_to_the_nearest(spark):
    rnd = np.random.default_rng(3)
    x, book = rnd.integers(-40, 40, (500, 3)), rnd.integers(-40, 40, (9, 3))
    book[5] = book[2]
    distance = ((x[:, None, :] - book[None]) ** 2).sum(axis=2)
    for own in (np.zeros(500, np.int64), rnd.integers(0, 9, 500), distance.argmin(axis=1)):
        entry, least = nearest_entries(x, own, book)
        assert (entry == distance.argmin(axis=1)).all() and (least == distance.min(axis=1)).all()
