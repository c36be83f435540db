"""Completing the log's locations, and the regional features made from it, on invented events."""

from __future__ import annotations

import re

from cartcast.operators import geo

# User 1 is located once, user 2 never is and shares item 7 with user 1, user 3 shares nothing.
LOG = [
    (1, 1, 7, 1, "9abcd", "2014-12-16 10"),
    (2, 1, 7, 4, None, "2014-12-17 12"),
    (3, 2, 7, 1, None, "2014-12-17 13"),
    (4, 2, 8, 4, None, "2014-12-17 14"),
    (5, 3, 9, 1, None, "2014-12-17 15"),
]


def _completed(spark):
    log = spark.createDataFrame([(*r, 5) for r in LOG], "seq long, user_id long, item_id long, behavior_type int, user_geohash string, time string, item_category long")
    catalog = spark.createDataFrame([(1, 7, None, 5), (2, 9, None, 5)], "seq long, item_id long, item_geohash string, item_category long")
    return geo.geo_complete_log(log, geo.nearest_geo_fill(log, keep=geo.COMPLETED_FROM), geo.neighbor_geo_vote(log, catalog))


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_each_row_is_completed_without_a_shuffle_by_seq(spark):
    completed = _completed(spark)
    found = {r["seq"]: (r["geo_1"], r["geo_4"], r["geo_source"], r["time_diff"]) for r in completed.collect()}
    assert found == {
        1: ("9", "9abc", "own", 38),
        2: ("9", "9abc", "nearest", 12),
        3: ("9", "9abc", "neighbour", 11),
        4: ("9", "9abc", "neighbour", 10),
        5: (None, None, None, 9),
    }
    assert not re.search(r"hashpartitioning\(seq#", _plan(completed))
    # The rows to fill, which alone carry the category, are shuffled once for both joins.
    assert len(re.findall(r"ReusedExchange \[[^\]]*item_category", _plan(completed))) >= 1


def test_regional_features_read_the_completed_log_once(spark):
    """They start from one row per user, region and day, not from the log's joins."""
    completed = _completed(spark)
    features = geo.region_features(completed, min_users=2)
    profile, relative = geo.region_activity_profile(*features), geo.region_relative_activity(*features)
    assert "user_geohash" not in _plan(profile) + _plan(relative)
    assert "day_bucket" not in _plan(profile) + _plan(relative)
    found = {r["region"]: (r["n_users"], r["active_days_1d"], r["buy_days_1d"], r["active_days_2d"]) for r in profile.collect()}
    assert found == {"9a": (2, 1.0, 1.0, 0.75), "all": (3, 1.0, 2 / 3, 2 / 3)}
    assert {(r["region"], r["user_id"]) for r in relative.collect()} == {("9a", 1), ("9a", 2), ("all", 3)}
