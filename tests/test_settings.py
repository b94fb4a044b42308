"""Settings documents: validation before any data is read, and settings that change the run."""

from __future__ import annotations

from collections import Counter

import pytest
from conftest import tables

from recordforge.operators.dedup import dedup_keep_last
from recordforge.plans import batch, jobs
from recordforge.plans.settings import PipelineSettings, SettingsError

SMALL = tables("sf0.001")


@pytest.mark.parametrize(
    "doc",
    [
        {"lookups": [["country", "Country", "NoSuchColumn"]]},
        {"lookups": [["country", "Country"]]},
        {"validation": {"max_lengths": {"Nope": 3}}},
        {"validation": {"blocking_length_fields": ["Nope"]}},
        {"validation": {"unknown_rule": True}},
        {"deduplication": {"keep": "first-ish"}},
        {"dates": "day_first"},
    ],
)
def test_bad_documents_fail(doc):
    with pytest.raises(SettingsError):
        PipelineSettings.from_document(doc)


def test_limits_as_mapping_and_strict_lengths():
    s = PipelineSettings.from_document({"validation": {"max_lengths": {"EntityName": 10}, "strict_lengths": True}})
    assert s.max_lengths == (("EntityName", 10),) and s.strict_lengths
    assert [r.flag for r in s.rules()] == [
        "valid_required_fields", "valid_entity_type", "valid_status", "valid_field_lengths"
    ]


def test_keep_last_setting_uses_arrival_order(spark):
    s = PipelineSettings.from_document({"deduplication": {"keep": "last"}})
    raw, lk = jobs.extract(spark, SMALL), jobs.lookups(spark, SMALL)
    p = batch.plan(raw, lk, s)
    survivors = p.flagged.drop("valid_required_fields", "valid_entity_type", "valid_status",
                               "valid_field_lengths", "is_valid")
    assert Counter(survivors.collect()) == Counter(dedup_keep_last(p.cleaned).collect())


def test_day_first_changes_ambiguous_dates_only(spark):
    raw, lk = jobs.extract(spark, SMALL), jobs.lookups(spark, SMALL)
    month = batch.cleaned(raw, lk).select("source_file", "source_line", "IncorporationDate").collect()
    day = batch.cleaned(raw, lk, PipelineSettings.from_document({"dates": {"priority": "day_first"}})).select(
        "source_file", "source_line", "IncorporationDate"
    ).collect()
    a = {(r.source_file, r.source_line): r.IncorporationDate for r in month}
    b = {(r.source_file, r.source_line): r.IncorporationDate for r in day}
    changed = [k for k in a if a[k] != b[k]]
    assert changed and all(a[k] is not None and b[k] is not None for k in changed)
    assert all(a[k].day <= 12 and a[k].month <= 12 for k in changed)
