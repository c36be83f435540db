"""Numerical checks of the decay fit and small hand-built cases of the analyses."""

from __future__ import annotations

import math


from cartcast.operators import analysis


def test_decay_fit_recovers_planted_law(spark):
    rows = [(float(x), 0.3 * 0.5 ** (math.log(x) + 1)) for x in range(1, 101)]
    fit = analysis.decay_fit(spark.createDataFrame(rows, "x double, y double")).first()
    assert abs(fit["alpha"] - 0.5) < 1e-6
    assert abs(fit["beta"] - 0.3) < 1e-6
    assert fit["sse"] < 1e-12
    assert fit["n_points"] == 100


def test_decay_fit_with_noise_matches_brute_force(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    xs = np.arange(1, 200, dtype=float)
    ys = 0.05 * 0.7 ** (np.log(xs) + 1) + rng.normal(0, 0.001, xs.size)
    ys[::17] = 0.0
    fit = analysis.decay_fit(spark.createDataFrame([(float(a), float(b)) for a, b in zip(xs, ys)], "x double, y double")).first()

    def sse(alpha: float, beta: float) -> float:
        return float(np.sum((ys - beta * alpha ** (np.log(xs) + 1)) ** 2))

    best = min(
        ((a, sse(a, float(np.sum(ys * a ** (np.log(xs) + 1)) / np.sum(a ** (2 * (np.log(xs) + 1)))))) for a in np.linspace(0.3, 1.2, 9001)),
        key=lambda t: t[1],
    )
    assert abs(fit["alpha"] - best[0]) < 2e-4
    assert fit["sse"] <= best[1] + 1e-12


def test_user_daily_activity_is_dense(spark):
    aged = spark.createDataFrame(
        [(1, 1, 1), (1, 4, 30), (1, 1, 719), (1, 1, 720), (2, 3, 5)],
        "user_id long, behavior_type int, age_h long",
    )
    out = analysis.user_daily_activity(aged)
    assert out.count() == 60
    rows = {(r.user_id, r.day_bucket): r for r in out.collect()}
    assert rows[(1, 0)].n_click == 1 and rows[(1, 1)].n_buy == 1 and rows[(1, 29)].n_click == 1
    assert sum(r.n_click for r in rows.values() if r.user_id == 1) == 2
    assert rows[(2, 0)].n_cart == 1


def test_buyer_lookback_running_count(spark):
    log = spark.createDataFrame(
        [
            (1, 10, 4, "2014-12-18 05"),
            (1, 10, 1, "2014-12-15 05"),
            (2, 10, 4, "2014-12-18 06"),
            (2, 10, 1, "2014-12-17 01"),
            (2, 10, 1, "2014-12-15 01"),
            (3, 10, 1, "2014-12-17 01"),
            (4, 99, 4, "2014-12-18 01"),
        ],
        "user_id long, item_id long, behavior_type int, time string",
    )
    catalog = spark.createDataFrame([(10,), (10,)], "item_id long")
    out = {r.lag: r for r in analysis.buyer_lookback(log, catalog, "2014-12-18", 5).collect()}
    assert [out[k].active_users for k in range(1, 6)] == [2, 0, 2, 0, 0]
    assert [out[k].active_buyers for k in range(1, 6)] == [1, 0, 2, 0, 0]
    assert [out[k].seen_buyers for k in range(1, 6)] == [1, 1, 2, 2, 2]
    assert out[3].day.isoformat() == "2014-12-15"
