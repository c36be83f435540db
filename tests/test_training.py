"""Sampling, scaling and screening on small hand-built tables and on the stored tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cartcast.operators import training
from cartcast.plans import datasets as D

PAIR = ["user_id", "item_id"]


def _labelled(spark):
    # Small invented pairs: repeated users, a group without positives and one without negatives.
    rows = []
    for u in range(1, 41):
        for i in range(1, 8):
            group = "a" if u <= 20 else ("b" if u <= 35 else "c")
            label = 1 if (group != "c" and (u * 7 + i) % 5 == 0) else 0
            if group == "c":
                label = 1
            rows.append((u, 100 + i, label, group))
    return spark.createDataFrame(rows, "user_id long, item_id long, label int, g string")


def test_first_by_hash_matches_sorting_all_rows(spark):
    rows = _labelled(spark).filter("label = 0")
    quota = spark.createDataFrame([("a", 17), ("b", 1000), ("c", 5)], "g string, quota long")
    got = training.first_by_hash(rows, quota, ["g"], seed=3, bits=3).select(*PAIR, "g")
    key = training.sample_key(3)
    unsigned = [F.shiftrightunsigned(key, 1), key]
    expected = set()
    for g, q in (("a", 17), ("b", 1000)):
        part = rows.filter(F.col("g") == g).orderBy(*unsigned, *PAIR).limit(q)
        expected |= {tuple(r) for r in part.select(*PAIR, "g").collect()}
    assert {tuple(r) for r in got.collect()} == expected
    assert got.count() == len(expected)


def test_negative_sample_is_exact_nested_and_seeded(spark):
    labelled = _labelled(spark).drop("g")
    p = labelled.filter("label = 1").count()
    n = labelled.filter("label = 0").count()
    small = training.negative_sample(labelled, 1, seed=5)
    large = training.negative_sample(labelled, 3, seed=5)
    again = training.negative_sample(labelled, 1, seed=5)
    assert small.filter("label = 1").count() == p
    assert small.filter("label = 0").count() == min(p, n)
    assert large.filter("label = 0").count() == min(3 * p, n)
    s = {tuple(r) for r in small.collect()}
    assert s <= {tuple(r) for r in large.collect()}
    assert s == {tuple(r) for r in again.collect()}
    assert training.negative_sample(labelled, 1000, seed=5).filter("label = 0").count() == n


def test_grouped_sample_caps_each_group(spark):
    labelled = _labelled(spark)
    got = training.negative_sample(labelled, 1, seed=9, groups=["g"])
    sizes = {r["g"]: (r["positives"], r["negatives"]) for r in training.set_sizes(got, "g").collect()}
    for g in ("a", "b"):
        p = labelled.filter((F.col("g") == g) & (F.col("label") == 1)).count()
        n = labelled.filter((F.col("g") == g) & (F.col("label") == 0)).count()
        assert sizes[g] == (p, min(p, n))
    assert sizes["c"][1] == 0


def test_scalers_on_edge_columns(spark):
    table = spark.createDataFrame(
        [(1, 1, 2.0, 5.0, None), (1, 2, 4.0, 5.0, 1.0), (2, 1, 6.0, 5.0, 3.0)],
        "user_id long, item_id long, x double, flat double, gap double",
    )
    ranged = {(r["user_id"], r["item_id"]): r for r in training.range_scale(table, PAIR).collect()}
    assert ranged[(1, 2)]["x"] == 1.0 and ranged[(2, 1)]["x"] == 1.5
    assert ranged[(1, 1)]["flat"] is None
    decisions = {r["feature"]: r["kept"] for r in training.drop_null_columns(training.range_scale(table, PAIR), PAIR).collect()}
    assert decisions == {"x": True, "flat": False, "gap": False}
    z = {(r["user_id"], r["item_id"]): r for r in training.zscore_scale(table, PAIR).collect()}
    assert z[(1, 1)]["flat"] == 0.0
    assert math.isclose(z[(2, 1)]["x"], (6 - 4) / math.sqrt(8 / 3))


def test_dominant_value_threshold(spark):
    rows = [(i, 1, 7.0 if i < 19 else 1.0, 7.0 if i < 18 else float(i), None) for i in range(20)]
    table = spark.createDataFrame(rows, "user_id long, item_id long, a double, b double, c double")
    out = {r["feature"]: r for r in training.dominant_value_filter(table, PAIR).collect()}
    assert out["a"]["top_share"] == 0.95 and not out["a"]["kept"]
    assert out["b"]["top_share"] == 0.9 and out["b"]["kept"]
    assert out["c"]["top_share"] is None and not out["c"]["kept"]


def test_select_k_best_constant_feature_has_no_score(spark):
    rows = [(i, 1, float(i % 2), float(i), 3.0, float(i % 2)) for i in range(10)]
    table = spark.createDataFrame(rows, "user_id long, item_id long, label double, rising double, flat double, same double")
    out = {r["feature"]: r for r in training.select_k_best(table, PAIR, k=1).collect()}
    assert out["flat"]["f_score"] is None and not out["flat"]["selected"]
    assert out["same"]["selected"] and not out["rising"]["selected"]


def test_assembled_matrix_keeps_every_labelled_pair(spark, sf001):
    matrix = D.assemble_features(spark, sf001)
    labelled = D.label_pairs(spark, sf001)
    assert matrix.count() == labelled.count()
    assert matrix.select(*PAIR).distinct().count() == matrix.count()
    features = [c for c in matrix.columns if "__" in c]
    nulls = matrix.agg(*[F.count(F.when(F.col(c).isNull() | F.isnan(c), 1)).alias(c) for c in features]).first()
    assert all(nulls[c] == 0 for c in features)


def test_feature_matrix_vector_unpacks_to_the_columns(spark, sf0001):
    from pyspark.ml.functions import vector_to_array

    matrix = D.assemble_features(spark, sf0001)
    cols = [c for c in matrix.columns if "__" in c]
    packed = D.feature_matrix(spark, sf0001)
    assert packed.columns == ["user_id", "item_id", "features", "label"]
    unpacked = packed.select(*PAIR, "label", *[vector_to_array("features")[i].alias(c) for i, c in enumerate(cols)])
    expected = matrix.select(*PAIR, F.col("label").cast("double").alias("label"), *cols)
    assert unpacked.count() == expected.count()
    assert unpacked.exceptAll(expected).count() == 0


def _join_widths(plan) -> list[int]:
    children = plan.children()
    below = [w for i in range(children.size()) for w in _join_widths(children.apply(i))]
    return below + ([plan.output().size()] if plan.nodeName() == "Join" else [])


def test_matrix_joins_carry_each_table_as_one_column(spark):
    pairs = spark.createDataFrame([(1, 10, 1), (1, 20, 0), (2, 10, 0), (3, 30, 0)], "user_id long, item_id long, label int")
    users = spark.range(1, 4).select(F.col("id").alias("user_id"), *[(F.col("id") * i).alias(f"u{i}") for i in range(1, 31)])
    items = spark.createDataFrame([(10, 1, None), (20, 3, 5)], "item_id long, a long, gap long")
    frames = {"users": users, "items": items}
    assembler = training.FeatureAssembler([("users", ["user_id"]), ("items", ["item_id"])]).fit(frames)
    matrix = assembler.transform(pairs, frames)
    assert matrix.columns == ["item_id", "user_id", "label", *[f"users__u{i}" for i in range(1, 31)], "items__a"]
    got = sorted((r.user_id, r.item_id, r.label, r.users__u7, r.items__a) for r in matrix.collect())
    assert got == [(1, 10, 1, 0.5, 0.5), (1, 20, 0, 0.5, 1.5), (2, 10, 0, 1.0, 0.5)]
    assert max(_join_widths(matrix._jdf.queryExecution().optimizedPlan())) <= 6


def test_training_sets_come_from_the_matrix_without_another_join(spark, sf0001, tmp_path):
    ratios = (2, 4, 8)
    sizes = D.ratio_training_sets(spark, sf0001, ratios=ratios, out_dir=str(tmp_path))
    assert {r.ratio for r in sizes.collect()} == {0, *ratios}
    labelled = D.label_pairs(spark, sf0001)
    matrix = spark.read.parquet(str(tmp_path / "train_matrix"))
    assert matrix.select(*PAIR, "label").exceptAll(labelled).isEmpty() and matrix.count() == labelled.count()
    sets = spark.read.parquet(str(tmp_path / "sets"))
    for ratio in ratios:
        drawn = {tuple(r) for r in training.negative_sample(labelled, ratio, 7).select(*PAIR).collect()}
        marked = matrix.filter(F.col("drawn_at").between(1, ratio)).select(*PAIR)
        written = sets.filter(F.col("ratio") == ratio).select(*PAIR)
        assert sorted(map(tuple, marked.collect())) == sorted(map(tuple, written.collect())) == sorted(drawn)


def test_hourly_counts_of_pairs_without_recent_events(spark):
    from cartcast.operators.pair_features import pair_hourly_cumulative

    aged = spark.createDataFrame([(1, 10, 1, 3), (1, 10, 1, 5), (1, 10, 4, 23), (1, 20, 1, 24), (2, 10, 4, 300)], "user_id long, item_id long, behavior_type int, age_h long")
    got = {(r.user_id, r.item_id): r for r in pair_hourly_cumulative(aged).collect()}
    assert (got[1, 10].n_click_lt3h, got[1, 10].n_click_lt4h, got[1, 10].n_click_lt24h, got[1, 10].n_buy_lt24h) == (0, 1, 2, 1)
    assert all(sum(got[pair][2:]) == 0 for pair in ((1, 20), (2, 10)))
