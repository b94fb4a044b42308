"""The filter audit against a plain run of every order. All texts are made up for these tests."""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np
import pyarrow as pa

from recordforge.llm import filter_audit
from recordforge.llm.filter_audit import COUNTS, count_texts, failure_counts, first_uses, interactions, measure_texts

SCHEMA = "doc_id bigint, text string, source string, n_words string, own string, digest string, part string, failed string"
ODD = [None, "", " \n\t ", "a", "A a", "a b", "é  é   é", "🙂🙂 🙂 #", "x" * 50_000, "ab " * 40_000, "$%&*|# A\x0bB\x0cC", "end", "start end"]


def table(spark, texts):
    return spark.createDataFrame([(k, t, None if k % 5 == 0 else f"s{k % 3}", "q", "w", "e", "r", "t") for k, t in enumerate(texts)], SCHEMA)


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return [len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text))]


def test_counts_equal_plain_ones():
    rnd = random.Random(1)
    texts = ODD + ["".join(rnd.choices("aAbB é🙂\n\t #", k=rnd.randint(0, 60))) for _ in range(3000)]
    assert count_texts(pa.array(texts)).tolist() == [plain_counts(t) for t in texts]
    assert count_texts(pa.array([], pa.string())).shape == (0, len(COUNTS))


def test_words_with_equal_hashes_are_told_apart(monkeypatch):
    monkeypatch.setattr(filter_audit, "word_hashes", lambda data, starts, ends, fold_case: np.zeros(len(starts), np.uint64))
    data = np.frombuffer(b"ab cd ab cd cd ef", np.uint8)
    starts = np.arange(0, 17, 3)
    assert first_uses(data, np.zeros(6, np.int64), starts, starts + 2).sum() == 3


def test_every_order_equals_a_plain_run(spark):
    rnd = random.Random(2)
    texts = ODD + [" ".join(rnd.choices(["aa", "bb", "Cc", "#"], k=rnd.randint(1, 8))) for _ in range(150)]
    failures = {"A": "n_words < 4", "C": "n_capitals > 1", "D": "n_symbols > 0"}
    rows = measure_texts(table(spark, texts).repartition(4), keep=["doc_id", "source"])
    source = rows["source"]
    counts = failure_counts(rows, source, failures, repeated="B", tallies={"even": "doc_id % 2 = 0"})
    got = {tuple(r[c] for c in ("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "even", "shapley"))
           for r in interactions(counts, "ABCD", ["even"]).collect()}

    docs, first = {}, {}
    for k, t in enumerate(texts):
        words, _, capitals, _, symbols = plain_counts(t)
        failed = "A" * (words < 4) + "B" * ((t or "") in first) + "C" * (capitals > 1) + "D" * (symbols > 0)
        first.setdefault(t or "", k)
        docs.setdefault(None if k % 5 == 0 else f"s{k % 3}", []).append((k, failed))
    expected = set()
    for part, own in docs.items():
        steps, removed = [], dict.fromkeys("ABCD", 0)
        for order in permutations("ABCD"):
            left = own
            for step, f in enumerate(order, 1):
                here = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                removed[f] += len(here)
                steps.append((f, part, "".join(order), step, len(left), len(here), sum(f in d[1] for d in own) - len(here),
                              sum(d[1] == f for d in own), sum(d[0] % 2 == 0 for d in here)))
        expected |= {(*s[1:], removed[s[0]]) for s in steps}
    assert got == expected


def test_no_documents(spark):
    rows = measure_texts(table(spark, ["a"]).limit(0))
    assert rows.columns == ["doc_id", "digest", *COUNTS]
    counts = failure_counts(rows, rows["doc_id"].cast("string"), {"A": "n_words < 4"}, repeated="B")
    assert interactions(counts, "AB").count() == 0
