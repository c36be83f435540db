"""Feature drift against the distance computed from whole sorted columns."""

from __future__ import annotations

import random

import numpy as np
import pytest
from cartcast.plans import datasets, features


def distance(a: np.ndarray, b: np.ndarray) -> float:
    a, b = np.sort(a.round(9)), np.sort(b.round(9))
    at = np.union1d(a, b)
    return float(np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max())


def test_report_covers_every_feature(spark, sf001):
    found = {(r.source, r.feature): r for r in datasets.feature_drift_report(spark, sf001).collect()}
    assert len({source for source, _ in found}) == 16
    for name in ("pair_affinity", "user_conversion", "item_vs_category"):
        train, score = (getattr(features, name)(spark, sf001, cutoff).toPandas() for cutoff in ("2014-12-17 00", "2014-12-18 00"))
        for column in set(train.columns) - {"user_id", "item_id", "item_category"}:
            r = found[name, column]
            a, b = train[column].to_numpy(float), score[column].to_numpy(float)
            assert (r.rows_train, r.rows_score) == (len(a), len(b))
            assert (r.mean_train, r.mean_score, r.drift) == pytest.approx((a.mean(), b.mean(), distance(a, b)))
