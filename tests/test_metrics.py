"""Metrics on hand-made rows: identities, zero rates on empty input, and the report tables."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from rows import extract, value_map

from recordforge.operators import metrics as M
from recordforge.operators.clean import clean
from recordforge.operators.dedup import deduplicate, group_counts
from recordforge.operators.rules import validation_flags

GOOD = dict(EntityName="Acme", EntityType="Company", Status="Active", RegistrationNumber="R1")


def run(spark, rows):
    raw = extract(spark, rows)
    c = clean(raw, value_map(spark))
    d = deduplicate(c)
    return raw, c, validation_flags(d)


def test_mixed_quality_counts_tie(spark):
    rows = [GOOD, dict(GOOD, EntityID="2"), dict(GOOD, RegistrationNumber="R2", EntityType="LLC"),
            dict(GOOD, RegistrationNumber="R3", Status="Y")]
    raw, c, f = run(spark, rows)
    s = M.run_summary(raw.select(F.count("*")).scalar(), f).collect()[0]
    assert (s.total_records, s.duplicate_records, s.rejected_records, s.valid_records) == (4, 1, 1, 2)
    assert s.success_rate == 50.0
    d = M.dedup_summary_table(c, deduplicate(c)).collect()[0]
    assert (d.rows_in, d.rows_out, d.duplicates_removed, d.duplicate_pct) == (4, 3, 1, 25.0)
    tiers = {r.key_kind: (r.rows_in, r.rows_out, r.removed) for r in group_counts(c).collect()}
    assert tiers == {"registration": (4, 3, 1), "name": (0, 0, 0), "none": (0, 0, 0)}


def test_all_invalid(spark):
    rows = [dict(GOOD, RegistrationNumber=f"R{i}", EntityType=None) for i in range(3)]
    raw, _, f = run(spark, rows)
    s = M.run_summary(raw.select(F.count("*")).scalar(), f).collect()[0]
    assert (s.valid_records, s.rejected_records, s.success_rate) == (0, 3, 0.0)
    assert {r.reason: r.rejected_rows for r in M.rejection_breakdown(f).collect()} == {"Missing required fields": 3}


def test_empty_input_gives_zero_rates(spark):
    raw, c, f = run(spark, [])
    s = M.run_summary(raw.select(F.count("*")).scalar(), f).collect()[0]
    assert tuple(s) == (0, 0, 0, 0, 0.0)
    d = M.dedup_summary_table(c, deduplicate(c)).collect()[0]
    assert tuple(d) == (0, 0, 0, 0.0)
    cmp = M.before_after(M.profile_non_null(raw, "raw"), M.profile_non_null(f.where("is_valid"), "valid"))
    assert all(r.pct_change == 0.0 for r in cmp.collect())


def test_fix_counts_count_changes(spark):
    rows = [
        {"EntityName": " A ", "Country": "usa", "CountryCode": "US", "Status": "Y", "Industry": "NULL",
         "IncorporationDate": "1/2/03", "LastUpdate": "2020-01-02"},
        {"EntityName": "   ", "Country": "UK", "CountryCode": None, "State": "Victoria", "StateCode": "VIC",
         "Status": "Active", "IncorporationDate": "unknown"},
    ]
    got = {r.metric: r.value for r in M.fix_counts(extract(spark, rows), value_map(spark)).collect()}
    assert got == {
        "null_handling": 1,
        "date_format_fixes": 2,
        "countrycode_standardizations": 1,
        "statecode_standardizations": 0,
        "status_standardizations": 1,
        "industry_standardizations": 1,
    }


def test_profile_missing_counts_empty_text_not_spaces(spark):
    rows = [{"EntityName": ""}, {"EntityName": " "}, {"EntityName": None}, {"EntityName": "A"}]
    got = {r.column_name: (r.row_count, r.missing_count) for r in M.profile_missing(extract(spark, rows)).collect()}
    assert got["EntityName"] == (4, 2) and got["source_file"] == (4, 0)


def test_report_and_json_document_agree(spark):
    rows = [GOOD, dict(GOOD, EntityID="2"), dict(GOOD, RegistrationNumber="R2", EntityType="LLC")]
    raw, _, f = run(spark, rows)
    wide = M.raw_pass(raw, value_map(spark))
    report = M.quality_report(
        M.run_summary(wide.select("total_count").scalar(), f),
        M.fix_counts_from(wide),
        M.rejection_breakdown(f),
        M.before_after(M.raw_profile_from(wide), M.profile_non_null(f.where("is_valid"), "valid")),
    )
    flat = {(r.section, r.metric): r.value for r in report.collect()}
    doc = json.loads(M.quality_report_json(report).collect()[0].document)
    assert doc["summary"]["valid_records"] == flat[("summary", "valid_records")] == 1.0
    assert doc["rejection_reasons"] == {"Invalid entity type": 1.0}
    assert doc["before_after"]["total_count"]["before"] == flat[("before_after", "total_count.before")] == 3.0
