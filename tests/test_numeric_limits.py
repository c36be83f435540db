"""Cases at the edges: steep decay laws, exact lasso weights, lines full of quotes and
strings that a CSV file could change."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.linalg import Vectors

from cartcast.operators.analysis import decay_fit
from cartcast.operators.models import lasso_model
from cartcast.sources import ingest


@pytest.mark.parametrize("log_alpha", [-11.0, -0.7, 9.5])
def test_decay_fit_finds_steep_laws(spark, log_alpha):
    points = [(float(x), 2.0 * math.exp(log_alpha * (math.log(x) + 1))) for x in range(1, 30)]
    row = decay_fit(spark.createDataFrame(points, "x double, y double")).first()
    assert row["alpha"] == pytest.approx(math.exp(log_alpha), rel=1e-4)
    assert row["beta"] == pytest.approx(2.0, rel=1e-3)


@pytest.mark.parametrize("alpha", [0.5, 8.0])
def test_lasso_weight_equals_the_closed_form(spark, alpha):
    x = [(i * 7 % 11) / 11 for i in range(400)]
    y = [1.0 if (i * 5 % 7) / 7 < v else 0.0 for i, v in enumerate(x)]
    mx, my = sum(x) / len(x), sum(y) / len(y)
    sxy = sum((a - mx) * (b - my) for a, b in zip(x, y))
    sxx = sum((a - mx) ** 2 for a in x)
    expected = max(0.0, sxy - alpha / 2) / sxx
    rows = spark.createDataFrame([(Vectors.dense(a), b) for a, b in zip(x, y)], ["features", "label"])
    assert lasso_model(rows, alpha).coefficients[0] == pytest.approx(expected, abs=1e-3)


def test_a_line_of_many_quoted_pieces_is_quarantined(spark):
    line = "1,2,3," + '"a"' * 200_000 + ",4,2014-11-18 05,x"  # made up for the test
    lines = spark.createDataFrame([(1, "f.csv", 1, line)], "line_id long, file_name string, line_no long, line string")
    assert [r["reason"] for r in ingest.parse_behavior_lines(lines).select("reason").collect()] == ["field_count"]


def test_exported_strings_read_back_unchanged(spark, tmp_path):
    texts = [" outer ", "two\nlines", 'a "quoted" word', "", None, "a,b"]
    table = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    ingest.export_csv(table, str(tmp_path / "t"))
    back = ingest.read_csv_export(spark, str(tmp_path / "t"), table.schema)
    assert dict(back.collect()) == dict(enumerate(texts))
