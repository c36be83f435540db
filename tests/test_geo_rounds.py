"""Home inference over rounds on a small invented graph, and resuming from stored rounds."""

from __future__ import annotations

from cartcast.operators import geo

# Invented users: L* are located, T* never are. Items 1, 2, 3 and 5 are in the catalog.
LOG = [
    (1, "L1", 1, 3, "ab123"),
    (2, "L2", 1, 3, "ab999"),
    (3, "L3", 9, 1, "cd777"),
    (4, "L3", 3, 3, None),
    (5, "T1", 1, 1, None),
    (6, "T2", 2, 1, None),
    (7, "T2", 5, 3, None),
    (8, "T2b", 2, 1, None),
    (9, "T2b", 5, 3, None),
    (10, "T3", 3, 1, None),
    (11, "T6", 5, 1, None),
    (12, "T6", 5, 1, None),
]
CATALOG = [(1, 1, None), (2, 2, "xy1"), (3, 2, "xy2"), (4, 2, "zz3"), (5, 3, None), (6, 5, None), (7, 2, "xy1")]
IDS = {"L1": 1, "L2": 2, "L3": 3, "T1": 11, "T2": 12, "T2b": 13, "T3": 14, "T6": 16}


def _tables(spark):
    log = spark.createDataFrame(
        [(s, IDS[u], i, b, g, 7) for s, u, i, b, g in LOG],
        "seq long, user_id long, item_id long, behavior_type int, user_geohash string, item_category long",
    )
    catalog = spark.createDataFrame([(s, i, g, 7) for s, i, g in CATALOG], "seq long, item_id long, item_geohash string, item_category long")
    return log, catalog


EXPECTED = {
    IDS["T1"]: ("ab", 10, 1, 2),
    IDS["T2"]: ("xy", 1, 2, 3),
    IDS["T2b"]: ("xy", 1, 2, 3),
    IDS["T3"]: ("cd", 1, 3, 1),
    IDS["T6"]: ("xy", 10, 1, 2),
}


def test_rounds_accumulate_answers_by_tier(spark, tmp_path):
    log, catalog = _tables(spark)
    state = str(tmp_path / "rounds")
    answers = geo.propagate_user_geo(geo.engagements(log), catalog, geo.user_home_geo(log), state_dir=state)
    got = {r["user_id"]: (r["geo_2"], r["round"], r["tier"], r["votes"]) for r in answers.collect()}
    assert got == EXPECTED
    again = geo.propagate_user_geo(geo.engagements(log), catalog, geo.user_home_geo(log), state_dir=state)
    assert {r["user_id"]: (r["geo_2"], r["round"], r["tier"], r["votes"]) for r in again.collect()} == EXPECTED


def test_union_keeps_observed_and_inferred_rows(spark, tmp_path):
    log, catalog = _tables(spark)
    observed = geo.user_home_geo(log)
    inferred = geo.propagate_user_geo(geo.engagements(log), catalog, observed, state_dir=str(tmp_path / "r"))
    union = geo.union_user_geo(observed, inferred)
    rows = union.collect()
    assert len(rows) == observed.count() + len(EXPECTED)
    assert {r["source"] for r in rows if r["user_id"] in EXPECTED} == {"inferred"}
    assert all(r["geo_1"] is None and r["geo_3"] is None for r in rows if r["source"] == "inferred")


def test_stability_counts_prefixes_per_hour_in_one_shuffle(spark):
    """A prefix counts once per hour, and codes of an hour are not shuffled again for each length."""
    rows = [(1, "2014-12-01 10", "9abc"), (1, "2014-12-01 10", "9abd"), (1, "2014-12-01 11", "9abc"), (1, "2014-12-01 11", "9abc"), (1, "2014-12-01 12", "8x"), (2, "2014-12-01 10", None)]
    log = spark.createDataFrame(rows, "user_id long, time string, user_geohash string")
    found = geo.user_geo_stability(log, levels=4)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 4
    assert [tuple(r) for r in found.collect()] == [(1, 2 / 3, 2 / 3, 2 / 3, 2 / 4)]
