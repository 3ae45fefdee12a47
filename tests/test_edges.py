"""Inputs at the edge of what the operators allow."""

from __future__ import annotations

import math

import pytest

from augur.operators.drift import drift_report
from augur.operators.selection import f_regression
from augur.operators.split import largest_remainder
from pyspark.sql import functions as F


@pytest.mark.parametrize("present", ["reference", "current"])
def test_drift_with_an_empty_period(spark, present):
    df = spark.createDataFrame([(present, float(i), str(i % 3)) for i in range(30)], "period string, x double, c string")
    got = {r.column: (r.statistic, r.drifted) for r in drift_report(df, "period", ["x"], ["c"]).collect()}
    assert got["x"] == got["c"] == (None, False)


def test_wasserstein_is_scaled_by_the_reference_deviation(spark):
    # Tiny values: the distance must not be divided by anything but their own deviation.
    rows = [("reference", i % 10 * 1e-6) for i in range(2000)] + [("current", i % 10 * 1e-6 + 1e-6) for i in range(2000)]
    got = drift_report(spark.createDataFrame(rows, "period string, x double"), "period", ["x"], []).first()
    assert got.test == "wasserstein" and got.statistic == pytest.approx(1 / math.sqrt(8.25))


def test_quota_of_ten_billion_rows(spark):
    sizes = spark.createDataFrame([("a", 9_700_000_001, 0), ("b", 300_000_000, 1)], "_cls string, _n long, _order int")
    got = {r._cls: r._quota for r in largest_remainder(sizes, F.ceil(F.col("_all") * F.lit(0.2))).collect()}
    assert sum(got.values()) == 2_000_000_001 and got["b"] == 60_000_000


def test_perfect_feature_ranks_first(spark):
    df = spark.createDataFrame([(float(i % 2), float(i % 5), i % 2) for i in range(40)], "x double, y double, label int")
    got = {r.feature: r.score for r in f_regression(df, ["x", "y"], "label").collect()}
    assert got["x"] > 1e12 and 0 <= got["y"] < 10
