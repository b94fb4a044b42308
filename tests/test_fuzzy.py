"""Fuzzy pairs against an all-pairs brute force, and clusters against union-find."""

from __future__ import annotations

import random

from rows import extract

from recordforge.operators.fuzzy import clusters, match_pairs


def edit(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def norm(s):
    return " ".join(s.upper().split(" ")).replace("  ", " ") if s else s


def made_up_rows(seed=9, n=160):
    rnd = random.Random(seed)
    names = ["Acme Holdings", "ACME  holdings", "Acme Holding", "Beta Partners", "Beta Partner Ltd", "Gamma", "Gamme"]
    regs = ["R1", "r1", "R 1", "R2", "R2 ", None, "00000000"]
    return [
        {"EntityID": str(i), "EntityName": rnd.choice(names + [None]), "RegistrationNumber": rnd.choice(regs),
         "source_file": rnd.choice(["a.csv", "b.csv"]), "source_line": i}
        for i in range(n)
    ]


def brute(rows):
    import re

    out = {}
    good = [r for r in rows if r["EntityName"] is not None]
    for x in good:
        for y in good:
            if (x["source_file"], x["source_line"]) >= (y["source_file"], y["source_line"]):
                continue
            rx, ry = x["RegistrationNumber"], y["RegistrationNumber"]
            reg = 1.0 if rx is not None and ry is not None and rx.upper().replace(" ", "") == ry.upper().replace(" ", "") else 0.0
            a, b = re.sub(" +", " ", x["EntityName"].upper()), re.sub(" +", " ", y["EntityName"].upper())
            sim = 1.0 - edit(a, b) / max(len(a), len(b))
            score = 0.4 * sim + 0.6 * reg
            if score >= 0.85:
                out[(x["source_file"], x["source_line"], y["source_file"], y["source_line"])] = round(score, 9)
    return out


def test_pairs_match_brute_force(spark):
    rows = made_up_rows()
    got = {
        (r.left_file, r.left_line, r.right_file, r.right_line): round(r.score, 9)
        for r in match_pairs(extract(spark, rows)).collect()
    }
    expected = brute(rows)
    assert got == expected and expected


def test_clusters_are_components(spark):
    rows = made_up_rows(seed=4, n=120)
    df = extract(spark, rows)
    pairs = match_pairs(df)
    got = {(r.source_file, r.source_line): (r.cluster_file, r.cluster_line) for r in clusters(df, pairs).collect()}
    parent = {(r["source_file"], r["source_line"]): (r["source_file"], r["source_line"]) for r in rows if r["EntityName"]}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for p in pairs.collect():
        a, b = find((p.left_file, p.left_line)), find((p.right_file, p.right_line))
        parent[max(a, b)] = min(a, b)
    assert got == {k: find(k) for k in parent}


def test_pairs_at_the_length_bound_are_kept(spark):
    # Lengths 5 and 8 give a similarity of exactly 0.625 when one name extends the other.
    rows = [
        {"EntityID": "1", "EntityName": "ABCDE", "RegistrationNumber": "R9", "source_line": 1},
        {"EntityID": "2", "EntityName": "ABCDEXYZ", "RegistrationNumber": "r 9", "source_line": 2},
    ]
    got = [(r.left_line, r.right_line, r.name_similarity) for r in match_pairs(extract(spark, rows)).collect()]
    assert got == [(1, 2, 0.625)]
