"""The streaming jobs over a landed copy of the log equal their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartcast import reference_sql
from cartcast.sources import read_log
from cartcast.streaming import log_stream
from compare import assert_frames_match, duckdb_result, spark_result


@pytest.fixture(scope="module")
def landing(spark, sf0001, tmp_path_factory):
    root = tmp_path_factory.mktemp("landing")
    log = read_log(spark, sf0001)
    day = F.to_date("loaded_at")
    for row in log.select(day.alias("d")).distinct().orderBy("d").collect():
        log.filter(day == F.lit(row["d"])).write.parquet(str(root / f"day={row['d']}"))
    return str(root)


CASES = {
    "stream_hourly_behavior_counts": (log_stream.run_hourly_behavior_counts, ["ts", "behavior_type"]),
    "stream_user_last_action": (log_stream.run_user_last_action, ["user_id"]),
    "stream_open_carts": (log_stream.run_open_carts, ["user_id", "item_id"]),
    "stream_daily_user_activity": (log_stream.run_daily_user_activity, ["user_id", "event_date"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_reference_sql(spark, sf0001, landing, tmp_path, name):
    job, key = CASES[name]
    out = str(tmp_path / "out")
    result = job(log_stream.read_log_stream(spark, landing, max_files=8), out)
    expected = duckdb_result(sf0001, reference_sql.load(name))
    assert_frames_match(spark_result(result), expected, key)
    again = job(log_stream.read_log_stream(spark, landing, max_files=8), out)
    assert_frames_match(spark_result(again), expected, key)


def test_a_row_stamped_in_the_future_removes_no_other(spark, tmp_path):
    """Made-up rows that land in order, one of them weeks ahead of its landing."""
    days = [
        [(1, 5, "2014-12-01 00", "2014-12-01 01:00:00"), (2, 5, "2014-12-29 00", "2014-12-01 02:00:00")],
        [(3, 5, "2014-12-02 09", "2014-12-02 10:00:00"), (4, 6, "2014-12-01 00", "2014-12-02 11:00:00")],
        [(5, 5, "2014-12-03 09", "2014-12-03 10:00:00"), (6, 5, "2014-12-01 00", "2014-12-04 10:00:00")],
    ]
    for i, rows in enumerate(days):
        table = spark.createDataFrame(rows, "seq long, user_id long, time string, landed string")
        table = table.selectExpr("seq", "user_id", "1L item_id", "1 behavior_type", "'x' user_geohash", "1L item_category", "time", "cast(landed as timestamp_ntz) loaded_at")
        table.coalesce(1).write.parquet(str(tmp_path / "landing" / f"day={i}"))
    events = log_stream.read_log_stream(spark, str(tmp_path / "landing"))
    counts = log_stream.run_hourly_behavior_counts(events, str(tmp_path / "out"))
    got = {str(r.ts)[:13]: (r.n_events, r.n_users) for r in counts.collect()}
    assert got == {"2014-12-01 00": (2, 2), "2014-12-29 00": (1, 1), "2014-12-02 09": (1, 1), "2014-12-03 09": (1, 1)}
    assert [r.seq for r in spark.read.parquet(str(tmp_path / "out" / "late_rows")).collect()] == [6]
