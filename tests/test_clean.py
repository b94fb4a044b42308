"""Cleansing operators on small hand-made rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from rows import extract, value_map

from recordforge.operators import clean as C

D = dt.date


def one_col(df, col):
    return [r[col] for r in df.orderBy("source_line").collect()]


def test_trim_keeps_tabs_and_no_break_spaces(spark):
    df = extract(spark, [{"EntityName": "  Acme  "}, {"EntityName": "   "}, {"EntityName": "\tAcme"},
                         {"EntityName": "Acme "}, {"EntityName": ""}, {"EntityName": None}])
    assert one_col(C.trim_to_null(df), "EntityName") == ["Acme", None, "\tAcme", "Acme ", None, None]


def test_trim_is_idempotent(spark):
    df = extract(spark, [{"EntityName": " a b ", "Status": " Y"}])
    once = C.trim_to_null(df)
    assert once.collect() == C.trim_to_null(once).collect()


@pytest.mark.parametrize(
    "text, expected",
    [
        ("5/12/10", D(2010, 5, 12)),
        ("2020-05-12", D(2020, 5, 12)),
        ("11-26-17", D(2017, 11, 26)),
        ("2-Nov-20", D(2020, 11, 2)),
        ("invalid", None),
        (None, None),
        ("18/6/18", D(2018, 6, 18)),  # impossible month first, so day first
        ("1/2/49", D(2049, 1, 2)),
        ("1/2/50", D(1950, 1, 2)),
        ("03-04-16", D(2016, 3, 4)),
        ("2/30/20", None),
        ("31/02/2019", None),
        ("1/2/2020\t", None),
        ("2-NOV-20", None),
        ("12.05.2010", None),
        ("1/2/020", None),
    ],
)
def test_incorporation_date_formats(spark, text, expected):
    df = C.parse_dates(extract(spark, [{"IncorporationDate": text}]))
    assert one_col(df, "IncorporationDate") == [expected]


def test_last_update_accepts_iso_and_keeps_dates(spark):
    df = C.parse_dates(extract(spark, [{"LastUpdate": "3/21/20"}, {"LastUpdate": "2024-2-7"}, {"LastUpdate": "21/3/20"}]))
    assert one_col(df, "LastUpdate") == [D(2020, 3, 21), D(2024, 2, 7), None]
    assert C.parse_dates(df).collect() == df.collect()


def test_day_first_priority(spark):
    df = C.resolve_ambiguous_dates(C.trim_to_null(extract(spark, [{"IncorporationDate": "5/12/10"},
                                                                 {"IncorporationDate": "18/6/18"}])))
    got = [(r.month_first, r.day_first) for r in df.orderBy("source_line").collect()]
    assert got == [(D(2010, 5, 12), D(2010, 12, 5)), (D(2018, 6, 18), D(2018, 6, 18))]


def test_country_name_beats_code_and_miss_keeps_code(spark):
    df = extract(spark, [{"Country": "Malaysia", "CountryCode": "MY-15"}, {"Country": "usa", "CountryCode": None},
                         {"Country": "Atlantis", "CountryCode": "ZZ"}, {"Country": None, "CountryCode": "AU"}])
    assert one_col(C.standardize_country(df, value_map(spark)), "CountryCode") == ["MY", "US", "ZZ", "AU"]


def test_state_fills_and_overwrites(spark):
    df = extract(spark, [{"State": "Victoria", "StateCode": None}, {"State": "scotland", "StateCode": "SCOT"},
                         {"State": "Berlin", "StateCode": "BE"}])
    assert one_col(C.standardize_state(df, value_map(spark)), "StateCode") == ["VIC", "SCT", "BE"]


def test_status_aliases(spark):
    df = extract(spark, [{"Status": s} for s in ("Actived", "Y", "N", "ACTIVE", "pending", "Closed", None)])
    got = one_col(C.standardize_status(df, value_map(spark)), "Status")
    assert got == ["Active", "Active", "Inactive", "Active", "Pending", "Closed", None]


def test_industry_null_text_becomes_null(spark):
    df = extract(spark, [{"Industry": s} for s in ("NULL", "null", "Real", "Real Estate", "finance")])
    got = one_col(C.standardize_industry(df, value_map(spark)), "Industry")
    assert got == [None, None, "Real Estate", "Real Estate", "finance"]


def test_lookup_with_quote_and_empty_lookup(spark):
    vm = value_map(spark, [("country", "Cote d'Ivoire", "CI")])
    df = extract(spark, [{"Country": "COTE D'IVOIRE", "CountryCode": None}])
    assert one_col(C.standardize_country(df, vm), "CountryCode") == ["CI"]
    empty = vm.where("false")
    assert one_col(C.standardize_country(df, empty), "CountryCode") == [None]


def test_conflicting_aliases_fail(spark):
    vm = value_map(spark, [("country", "usa", "XX")])
    df = extract(spark, [{"Country": "Canada"}])
    with pytest.raises(Exception, match="conflicting country aliases"):
        C.standardize_country(df, vm).collect()


def test_email(spark):
    vals = ["INFO@X.EXAMPLE", "a.b+c@x.example", "no-at-sign", "user@domain", "a@@b.example", " x@y.test ",
            "é@x.example", None]
    df = C.clean_email(extract(spark, [{"ContactEmail": v} for v in vals]))
    assert one_col(df, "ContactEmail") == ["info@x.example", "a.b+c@x.example", None, None, None, "x@y.test", None,
                                           None]


def test_clean_keeps_rows_and_is_idempotent(spark):
    vm = value_map(spark)
    df = extract(spark, [{"EntityName": " A ", "Country": "UK", "Status": "Y", "IncorporationDate": "1/2/03",
                          "ContactEmail": "A@B.TEST", "Industry": "NULL"}, {}, {}])
    once = C.clean(df, vm)
    assert once.count() == 3
    assert Counter(once.collect()) == Counter(C.clean(once, vm).collect())


def test_clean_on_empty_input(spark):
    assert C.clean(extract(spark, []), value_map(spark)).count() == 0
