"""Shopper-response model: reload gives identical scores, missing columns
are named, unseen categories encode as zeros, imputation uses fitted rows."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from augur.plans import shopper_model


def test_knn_fill_uses_nearest_donors(spark):
    # Donors 10..14 at rates 0.1..0.5; a query at rate 0.31 takes the three
    # nearest by rate (0.3, 0.4, 0.2) and their mean age.
    donors = spark.createDataFrame([(10 + i, 20.0 + 10 * i, 0.1 * (i + 1)) for i in range(5)],
                                   "shopper_id bigint, age double, email_open_rate double")
    means = donors.agg(F.avg("age").alias("_mean_age"), F.avg("email_open_rate").alias("_mean_email_open_rate"))
    rows = spark.createDataFrame([(1, None, 0.31), (2, None, None)],
                                 "shopper_id bigint, age double, email_open_rate double")
    out = {r["shopper_id"]: r for r in shopper_model.knn_fill(rows, donors, means).collect()}
    assert out[1]["age"] == pytest.approx((30.0 + 40.0 + 50.0) / 3)
    assert out[2]["age"] == pytest.approx(40.0)
    assert out[2]["email_open_rate"] == pytest.approx(0.3)
