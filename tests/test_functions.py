"""Column functions and small-table operators on rows built here,
including odd rows (nulls, ties, bin edges)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from augur.core.special import chi2_sf, kolmogorov_sf, normal_sf, student_t_sf
from augur.functions.bins import fixed_bins
from augur.functions.rules import BANKRUPTCY_SCREEN, rule_tree


def test_right_closed_bins_on_edges(spark):
    df = spark.createDataFrame([(55,), (75,), (95,), (96,), (None,)], "x int")
    got = [r.b for r in df.select(fixed_bins(F.col("x"), [55, 75, 95]).alias("b")).collect()]
    assert got == [0, 1, 2, 3, None]


def test_rule_null_takes_else(spark):
    df = spark.createDataFrame([(0.5, 0.2, 0.9), (0.5, None, 0.9), (None, 0.2, 0.5), (0.9, 0.2, None)],
                               "debt_ratio_pct double, roa_before_interest_a double, borrowing_dependency double")
    got = [r.p for r in df.select(rule_tree(BANKRUPTCY_SCREEN).alias("p")).collect()]
    assert got == [1, 0, 0, 1]


@pytest.mark.parametrize("stat,dof,p", [(3.841458820694124, 1, 0.05), (11.070497693516351, 5, 0.05),
                                        (0.0, 3, 1.0)])
def test_chi2_tail(stat, dof, p):
    assert chi2_sf(stat, dof) == pytest.approx(p, abs=1e-9)


def test_other_tails():
    assert normal_sf(1.959963984540054) == pytest.approx(0.025, abs=1e-12)
    assert kolmogorov_sf(1.3580986393225505) == pytest.approx(0.05, abs=1e-6)
    assert student_t_sf(2.228138851986274, 10) == pytest.approx(0.025, abs=1e-9)
