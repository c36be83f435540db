"""Parsing of delivered behaviour lines and the round trips of the table writers."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import types as T

from cartcast.sources import ingest, keyed_table

HEADER = "user_id,item_id,behavior_type,user_geohash,item_category,time"

# Invented delivered lines covering each rule; None means skipped, a string is the reason.
LINES = [
    ("﻿" + HEADER + "\r", None),
    ("1,2,3,abc,4,2014-11-18 05\r", "ok"),
    ("1,2,3,abc,4,2014-11-18 05", "ok"),
    (' 1 , 2 , 4 , "9x y" , 5 , 2014-12-01 23 ', "ok"),
    ('1,2,1,"",5,2014-12-01 00', "ok"),
    ("1,2,1,,5,2014-12-01 00", "ok"),
    ("   ", None),
    ("", None),
    (HEADER, None),
    ("1,2,3,abc,4", "field_count"),
    ("1,2,3,abc,4,2014-11-18 05,extra", "field_count"),
    ("1a,2,3,abc,4,2014-11-18 05", "user_id"),
    ("0,2,3,abc,4,2014-11-18 05", "user_id"),
    ("1,99999999999999999999,3,abc,4,2014-11-18 05", "item_id"),
    ("1,2,5,abc,4,2014-11-18 05", "behavior_type"),
    ("1,2,,abc,4,2014-11-18 05", "behavior_type"),
    ("1,2,3,abc,-4,2014-11-18 05", "item_category"),
    ("1,2,3,abc,4,2014/11/18 05", "time"),
    ("1,2,3,abc,4,2014-02-30 05", "time"),
    ("1,2,3,abc,4,2014-11-18 24", "time"),
    ("#EOF", "field_count"),
]


def test_each_line_is_parsed_skipped_or_quarantined(spark):
    rows = [(i, "behavior_20141118_001.csv", i + 1, line) for i, (line, _) in enumerate(LINES)]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")
    parsed = {r["line_id"]: r for r in ingest.parse_behavior_lines(lines).collect()}
    for i, (_, expected) in enumerate(LINES):
        if expected is None:
            assert i not in parsed, LINES[i]
        elif expected == "ok":
            assert parsed[i]["reason"] is None, (LINES[i], parsed[i])
        else:
            assert parsed[i]["reason"] == expected, (LINES[i], parsed[i])
    assert parsed[3]["user_geohash"] == "9x y" and parsed[3]["behavior_type"] == 4
    assert parsed[4]["user_geohash"] is None and parsed[5]["user_geohash"] is None
    assert str(parsed[1]["ts"]) == "2014-11-18 05:00:00"


def test_stored_lines_split_into_events_and_quarantine(spark, sf001, tmp_path):
    from cartcast.sources import read_raw_lines

    lines = read_raw_lines(spark, sf001)
    events = ingest.ingest_behavior_files(lines, str(tmp_path / "events"), str(tmp_path / "quarantine"))
    bad = spark.read.parquet(str(tmp_path / "quarantine"))
    raw = duckdb.connect().execute(f"SELECT line FROM read_parquet('{sf001}/raw_log_lines.parquet')").df()["line"]

    def is_content(line: str) -> bool:
        line = line[:-1] if line.endswith("\r") else line
        line = line[1:] if line.startswith("\ufeff") else line
        return line.strip(" ") != "" and line != HEADER

    content = int(raw.map(is_content).sum())
    n_events, n_bad = events.count(), bad.count()
    assert n_events + n_bad == content
    assert events.select("line_id").intersect(bad.select("line_id")).count() == 0
    assert n_bad > 0 and n_events > n_bad


def test_replace_and_keep_loads(spark, sf0001, tmp_path):
    from cartcast.sources import read_log

    log = read_log(spark, sf0001)
    path = str(tmp_path / "behavior")
    first = ingest.load_behavior_table(log, path, "keep").count()
    assert first == log.count()
    assert ingest.load_behavior_table(log, path, "keep").count() == 2 * first
    assert ingest.load_behavior_table(log, path, "replace").count() == first
    assert ingest.load_behavior_table(log, path, "replace").count() == first


def test_incremental_merge_is_idempotent(spark, sf0001, tmp_path):
    from cartcast.sources import read_log

    log = read_log(spark, sf0001)
    path = str(tmp_path / "t")
    merged = ingest.merge_landed_batches(log, path)
    assert merged.count() == log.count() == merged.select("seq").distinct().count()
    again = ingest.merge_landed_batches(log, path)
    assert again.count() == log.count()
    ingest.merged_log(spark, path).upsert(log.filter("seq % 3 = 0"))
    stored = ingest.merged_log(spark, path).read()
    assert stored.count() == log.count()
    assert stored.exceptAll(log).count() == 0


def test_a_stopped_update_leaves_the_table_as_it_was(spark, tmp_path, monkeypatch):
    """An update counts once its record is written, and can be applied again."""
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType()), T.StructField("gone", T.BooleanType())])
    monkeypatch.setattr(keyed_table, "COMPACT_AFTER", 3)
    table = keyed_table.KeyedTable(spark, str(tmp_path / "t"), schema, ["k"], deleted="gone")
    assert table.read().count() == 0

    def rows(*values):
        return spark.createDataFrame([(k, v, v == "gone") for k, v in values], schema)

    def stored():
        again = keyed_table.KeyedTable(spark, str(tmp_path / "t"), schema, ["k"], deleted="gone")
        return {r.k: r.v for r in again.read().collect()}

    table.upsert(rows((1, "a"), (2, "b")))
    with monkeypatch.context() as stop:
        stop.setattr(keyed_table.KeyedTable, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.upsert(rows((1, "lost"), (3, "lost")))
    assert stored() == {1: "a", 2: "b"}
    expected = {1: "a", 2: "b"}
    for k, v in [(2, "gone"), (3, "c"), (2, "back"), (1, "d"), (3, "gone"), (4, "e"), (1, "f"), (1, "f")]:
        table.upsert(rows((k, v)))
        expected = {**expected, k: v} if v != "gone" else {i: x for i, x in expected.items() if i != k}
        assert stored() == expected


def test_exports_read_back_unchanged(spark, tmp_path):
    """Made-up texts that look like the mark for null, or need quotes."""
    texts = [None, "", "\\N", "\\\\N", "N", "\\", " a ", 'q"\n,', "\\Nx"]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, text string")
    ingest.export_csv(table, str(tmp_path / "csv"))
    back = ingest.read_csv_export(spark, str(tmp_path / "csv"), table.schema)
    assert [r.text for r in back.orderBy("i").collect()] == texts
