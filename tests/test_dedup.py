"""Deduplication: survivor order, key tiers, keyless rows and the one-window plan."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from rows import extract, value_map

from recordforge.operators import clean as C
from recordforge.operators import dedup as D


def ids(df):
    return sorted(r.EntityID for r in df.collect())


FULL = dict(EntityName="Acme", EntityType="Company", RegistrationNumber="R1", IncorporationDate="2001-01-01",
            CountryCode="US", StateCode="CA", Status="Active", Industry="Retail", ContactEmail="a@b.test",
            LastUpdate="1/2/20")


def cleaned(spark, rows):
    return C.clean(extract(spark, rows), value_map(spark))


def test_score_counts_ten_fields(spark):
    rows = [dict(FULL, EntityID="1"), dict(FULL, EntityID="2", Industry=None, ContactEmail=None, StateCode=" "),
            {"EntityID": "3", "EntityName": "X", "EntityType": "Trust", "CountryCode": "US"}]
    c = cleaned(spark, rows)
    got = {r.EntityID: r.s for r in c.select("EntityID", D.completeness_score(c).alias("s")).collect()}
    assert got == {"1": 10, "2": 7, "3": 3}


def test_recency_wins_among_equal_scores(spark):
    rows = [dict(FULL, EntityID=str(i), LastUpdate=u) for i, u in ((1, "1/5/21"), (2, "6/5/21"), (3, "3/5/21"))]
    assert ids(D.deduplicate(cleaned(spark, rows))) == ["2"]


def test_key_tiers_and_keyless_rows(spark):
    rows = [
        dict(FULL, EntityID="1001", LastUpdate="1/1/20"),
        dict(FULL, EntityID="1002", LastUpdate="2/1/20"),
        dict(FULL, EntityID="1003", RegistrationNumber="R2", EntityName="Beta"),
        dict(FULL, EntityID="1004", RegistrationNumber="R2", EntityName="Gamma"),
        dict(FULL, EntityID="1005", RegistrationNumber=None, EntityName="Delta", StateCode=None),
        dict(FULL, EntityID="1006", RegistrationNumber=None, EntityName="Delta"),
        dict(FULL, EntityID="1007", RegistrationNumber="R3", EntityName="Epsilon"),
        {"EntityID": "1008"},
        {"EntityID": "1008"},
        dict(FULL, EntityID="1009", RegistrationNumber=None, EntityName="R3"),
    ]
    out = D.deduplicate(cleaned(spark, rows))
    # Keyless repeats are both kept; a name equal to another row's number is its own group.
    assert Counter(r.EntityID for r in out.collect()) == Counter(
        ["1002", "1004", "1006", "1007", "1008", "1008", "1009"]
    )


def test_ids_compare_as_text(spark):
    rows = [dict(FULL, EntityID="9"), dict(FULL, EntityID="10"), dict(FULL, EntityID=None)]
    assert ids(D.deduplicate(cleaned(spark, rows))) == ["10"]


def test_null_id_can_win(spark):
    rows = [dict(FULL, EntityID=None), dict(FULL, EntityID="5", ContactEmail=None)]
    assert [r.EntityID for r in D.deduplicate(cleaned(spark, rows)).collect()] == [None]


def test_all_duplicates_and_empty_input(spark):
    rows = [dict(FULL, EntityID=str(i)) for i in range(3)]
    assert D.deduplicate(cleaned(spark, rows)).count() == 1
    assert D.deduplicate(cleaned(spark, [])).count() == 0


def random_rows(seed: int, n: int):
    rnd = random.Random(seed)
    regs = [None, "00000000", "R1", "R2", "r1", "R1 "]
    names = [None, "A", "B", "a", "A Ltd"]
    out = []
    for i in range(n):
        out.append(
            {
                "EntityID": rnd.choice([None, str(rnd.randint(1, 40))]),
                "EntityName": rnd.choice(names),
                "EntityType": rnd.choice([None, "Company", "LLC"]),
                "RegistrationNumber": rnd.choice(regs),
                "LastUpdate": rnd.choice([None, "1/2/20", "3/4/21", "2024-01-01"]),
                "Status": rnd.choice([None, "Y", "Closed"]),
                "source_file": rnd.choice(["a.csv", "b.csv"]),
                "source_line": rnd.randint(1, 30),
                "received_at": dt.datetime(2026, 1, 1) + dt.timedelta(hours=rnd.randint(0, 100)),
            }
        )
    return out


def test_one_window_equals_three_dedups(spark):
    """The single grouped window equals dedup by number, by name, plus the keyless rows."""
    for seed in range(3):
        c = cleaned(spark, random_rows(seed, 120))
        one = Counter(D.deduplicate(c).collect())
        parts = Counter(D.dedup_by_key(c).collect()) + Counter(D.dedup_by_fallback_key(c).collect())
        parts += Counter(D.dedup_keep_keyless(c).collect())
        assert one == parts
        again = D.deduplicate(D.deduplicate(c))
        assert Counter(again.collect()) == one


def test_flagged_survivors_are_the_deduplicated_rows(spark):
    c = cleaned(spark, random_rows(11, 150))
    f = D.dedup_flagged(c)
    survivors = f.where("is_survivor").drop("key_kind", "key_value", "group_rank", "is_survivor")
    assert Counter(survivors.collect()) == Counter(D.deduplicate(c).collect())
    ranks = {}
    for r in f.collect():
        if r.key_kind is not None:
            ranks.setdefault((r.key_kind, r.key_value), []).append(r.group_rank)
    for got in ranks.values():
        assert sorted(got) == list(range(1, len(got) + 1))


def test_keep_last(spark):
    t = dt.datetime(2026, 3, 1)
    rows = [dict(FULL, EntityID="1", received_at=t), dict(FULL, EntityID="2", received_at=t + dt.timedelta(hours=1)),
            dict(FULL, EntityID="3", ContactEmail=None, received_at=t + dt.timedelta(hours=2))]
    assert ids(D.dedup_keep_last(cleaned(spark, rows))) == ["3"]


def test_result_does_not_depend_on_partitioning(spark):
    c = cleaned(spark, random_rows(5, 200))
    a = Counter(D.deduplicate(c).collect())
    b = Counter(D.deduplicate(c.repartition(7)).collect())
    assert a == b


def test_sort_by_id_positions(spark):
    rows = [dict(FULL, EntityID=i, RegistrationNumber=f"R{i}") for i in ("9", "10", "\t1", None, "2")]
    out = D.sort_by_id(cleaned(spark, rows)).orderBy("position").collect()
    assert [r.EntityID for r in out] == ["\t1", "10", "2", "9", None]
    assert [r.position for r in out] == [1, 2, 3, 4, 5]
