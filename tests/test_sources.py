"""Readers and sinks: CSV parsing, round trips, other formats, JDBC and failing writes."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from rows import extract

from recordforge import entity
from recordforge.plans.batch import read_optional
from recordforge.sources.readers import read_csv, read_format
from recordforge.sources.sinks import read_text_folder, write_audit, write_quarantine

HEADER = ",".join(entity.FIELDS)


def write_file(folder: str, name: str, lines: list[str], bom: bool = False) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(("﻿" if bom else "") + "\n".join(lines) + "\n")


def test_csv_permissive_parsing(spark, scratch_dir):
    write_file(scratch_dir, "a.csv", [
        HEADER,
        '1,"Acme, Inc",Company,R1,2001-01-01,US,US,,,Active,Retail,a@b.test,1/2/20',
        '2,"Say ""hi"" Ltd",Trust',                       # short row: padded with NULL
        "3,B,Company,R3,,,,,,,,,,extra,fields",          # long row: extras dropped
        "",                                              # empty line: skipped
        '4,"",  padded  ,R4,,,,,,,,,1/2/20\r',           # quoted empty is NULL; CR is not data
    ], bom=True)
    write_file(scratch_dir, "b.csv", [HEADER, "5,Solo,Company,,,,,,,,,,"])
    got = {r.EntityID: r for r in read_csv(spark, scratch_dir).collect()}
    assert set(got) == {"1", "2", "3", "4", "5"}
    assert got["1"].EntityName == "Acme, Inc" and got["1"].source_file == "a.csv"
    assert got["2"].EntityName == 'Say "hi" Ltd' and got["2"].RegistrationNumber is None
    assert got["3"].LastUpdate is None and got["3"].EntityType == "Company"
    assert got["4"].EntityName is None and got["4"].EntityType == "  padded  " and got["4"].LastUpdate == "1/2/20"
    assert got["5"].source_file == "b.csv"


def test_lines_of_blanks_give_rows(spark, scratch_dir):
    write_file(scratch_dir, "a.csv", [HEADER, "1,A", "", "   ", "\t", "2,B"])
    got = sorted((r.EntityID, r.EntityName, r.source_file) for r in read_csv(spark, scratch_dir).collect())
    assert got == [("\t", None, "a.csv"), ("   ", None, "a.csv"), ("1", "A", "a.csv"), ("2", "B", "a.csv")]


def test_quarantine_folder_round_trip(spark, scratch_dir):
    rows = spark.createDataFrame(
        [("1", "  spaced  ", "Missing required fields"), ("2", None, "Invalid entity type")],
        "EntityID string, EntityName string, rejection_reasons string",
    )
    path = write_quarantine(rows, scratch_dir, dt.datetime(2026, 1, 2, 3, 4, 5))
    assert path.endswith("quarantine_validation_failed_20260102_030405.csv")
    back = read_text_folder(spark, path, rows.columns)
    assert sorted(back.collect(), key=lambda r: r.EntityID) == sorted(rows.collect(), key=lambda r: r.EntityID)
    write_quarantine(rows.limit(1), scratch_dir, dt.datetime(2026, 1, 2, 3, 4, 5))
    assert read_text_folder(spark, path, rows.columns).count() == 1


def test_audit_snapshot_renders_dates_and_times(spark, scratch_dir):
    df = extract(spark, [{"EntityID": "1", "EntityName": " x "}]).selectExpr(
        "*", "DATE'2020-01-02' AS d"
    )
    path = write_audit(df, scratch_dir, dt.datetime(2026, 1, 1), name="processed_data")
    back = read_text_folder(spark, path, df.columns).collect()[0]
    assert back.d == "2020-01-02" and back.received_at == "2026-01-01 00:00:00.000000" and back.EntityName == " x "


@pytest.mark.parametrize("fmt", ["json", "parquet", "orc"])
def test_formats_round_trip(spark, scratch_dir, fmt):
    df = extract(spark, [{"EntityID": "1", "EntityName": "\tA é ", "Status": ""}, {"EntityID": None}])
    fields = df.select(*entity.FIELDS)
    writer = fields.write.mode("overwrite").format(fmt)
    if fmt == "json":
        writer = writer.option("ignoreNullFields", "false")
    writer.save(f"{scratch_dir}/{fmt}")
    back = read_format(spark, f"{scratch_dir}/{fmt}", fmt)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, fields.collect()), key=str)


def test_failing_sink_raises(spark, scratch_dir):
    blocker = os.path.join(scratch_dir, "file")
    with open(blocker, "w") as f:
        f.write("x")
    rows = spark.createDataFrame([("1",)], "EntityID string")
    with pytest.raises(Exception):
        write_quarantine(rows, blocker, dt.datetime(2026, 1, 1))


def test_read_optional(spark, scratch_dir):
    assert read_optional(spark, f"{scratch_dir}/missing") is None
