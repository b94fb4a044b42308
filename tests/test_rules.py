"""Validation rules, verdict, split and reasons."""

from __future__ import annotations

from rows import extract

from recordforge.operators import metrics as M
from recordforge.operators import rules as V
from recordforge.operators.clean import trim_to_null


def flagged(spark, rows):
    return V.validation_flags(trim_to_null(extract(spark, rows)))


GOOD = dict(EntityName="Acme", EntityType="Company", Status="Active")


def test_flags_and_verdict(spark):
    rows = [
        GOOD,
        dict(GOOD, EntityType="LLC"),
        dict(GOOD, EntityType=None),
        dict(GOOD, Status="Closed"),
        dict(GOOD, Status=None),
        dict(GOOD, EntityName="x" * 200),
        dict(GOOD, ContactEmail="e" * 109),
        dict(GOOD, CountryCode="GB-EAW"),
        dict(GOOD, EntityName="\t"),
        dict(GOOD, EntityName=None),
    ]
    got = [
        (r.valid_required_fields, r.valid_entity_type, r.valid_status, r.valid_field_lengths, r.is_valid)
        for r in flagged(spark, rows).orderBy("source_line").collect()
    ]
    assert got == [
        (True, True, True, True, True),
        (True, False, True, True, False),
        (False, None, True, True, False),
        (True, True, False, True, False),
        (True, True, True, True, True),
        (True, True, True, False, False),
        (True, True, True, False, True),
        (True, True, True, False, True),
        (True, True, True, True, True),
        (False, True, True, None, False),
    ]


def test_reasons_and_split(spark):
    rows = [GOOD, dict(GOOD, EntityName=None, EntityType=None), dict(GOOD, EntityType="LLC", Status="Closed")]
    f = flagged(spark, rows)
    valid, bad = V.split_valid(f)
    assert valid.count() + bad.count() == 3
    reasons = sorted(r.rejection_reasons for r in V.quarantine_reasons(f).collect())
    assert reasons == ["Invalid entity type; Invalid status value", "Missing required fields"]
    stats = M.rejection_stats(f).collect()[0]
    assert (stats.total_records, stats.valid_count, stats.invalid_count) == (3, 1, 2)
    assert stats.invalid_entity_type_count == 1 and stats.missing_required_count == 1


def test_stats_on_empty_input(spark):
    stats = M.rejection_stats(flagged(spark, [])).collect()[0]
    assert tuple(stats) == (0, 0, 0, 0, 0, 0, 0)


def test_strict_lengths_block(spark):
    rows = [dict(GOOD, CountryCode="GB-EAW")]
    strict = V.validation_flags(trim_to_null(extract(spark, rows)), V.entity_rules(strict_lengths=True))
    assert [r.is_valid for r in strict.collect()] == [False]


def test_optional_state_country_rule(spark):
    rows = [dict(GOOD, StateCode="CA", CountryCode=None), dict(GOOD, StateCode="CA", CountryCode="US")]
    df = trim_to_null(extract(spark, rows))
    reported = V.validation_flags(df, V.entity_rules(state_needs_country_rule="report"))
    assert [r.is_valid for r in reported.orderBy("source_line").collect()] == [True, True]
    blocked = V.validation_flags(df, V.entity_rules(state_needs_country_rule="block"))
    assert [r.is_valid for r in blocked.orderBy("source_line").collect()] == [False, True]
    rules = V.entity_rules(state_needs_country_rule="block")
    assert [r.rejection_reasons for r in V.quarantine_reasons(blocked, rules).collect()] == [
        "Country-State inconsistency"
    ]
