"""Laws of the splitting and intake jobs: exact quotas, coverage,
layout independence and one row per key."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from augur.operators import split
from augur.plans import firms, rides


def test_holdout_sizes_and_coverage(spark, folder):
    got = firms.firm_stratified_holdout(spark, folder).toPandas()
    src = pd.read_parquet(f"{folder}/firm_reports.parquet").drop_duplicates()
    assert sorted(got.report_id) == sorted(src.report_id)
    n = len(src)
    assert (got.split == "test").sum() == math.ceil(0.2 * n)
    merged = got.merge(src[["report_id", "bankrupt"]], on="report_id")
    for _, part in merged.groupby("bankrupt"):
        share = (part.split == "test").sum()
        exact = len(part) * math.ceil(0.2 * n) / n
        assert math.floor(exact) <= share <= math.floor(exact) + 1


def test_holdout_ignores_layout(spark, folder):
    df = firms.reports(spark, folder).select("report_id", "bankrupt")
    a = split.stratified_holdout(df, "report_id", "bankrupt", 0.2, 7).toPandas()
    b = split.stratified_holdout(df.repartition(7), "report_id", "bankrupt", 0.2, 7).toPandas()
    pd.testing.assert_frame_equal(a.sort_values("report_id").reset_index(drop=True),
                                  b.sort_values("report_id").reset_index(drop=True))


def test_folds_balanced_within_class(spark, folder):
    got = firms.firm_stratified_folds(spark, folder).toPandas()
    src = pd.read_parquet(f"{folder}/firm_reports.parquet").drop_duplicates()[["report_id", "bankrupt"]]
    merged = got.merge(src, on="report_id")
    assert len(merged) == len(src)
    for _, part in merged.groupby("bankrupt"):
        sizes = part.fold.value_counts().reindex(range(5), fill_value=0).to_list()
        assert max(sizes) - min(sizes) <= 1
        assert sizes == sorted(sizes, reverse=True)


def test_fold_sizes_do_not_depend_on_seed(spark, folder):
    df = firms.reports(spark, folder).select("report_id", "bankrupt")
    a = split.stratified_folds(df, "report_id", "bankrupt", 5, 1).toPandas()
    b = split.stratified_folds(df, "report_id", "bankrupt", 5, 2).toPandas()
    assert a.groupby("fold").size().to_list() == b.groupby("fold").size().to_list()
    assert (a.sort_values("report_id").fold.values != b.sort_values("report_id").fold.values).any()


def test_time_split_orders_each_station(spark, folder):
    got = rides.ride_time_split(spark, folder).toPandas()
    for _, s in got.groupby("station_id"):
        train, test = s[s.split == "train"], s[s.split == "test"]
        assert len(train) == math.floor(len(s) * 0.8)
        if len(train) and len(test):
            assert train.ts.max() < test.ts.min()


def test_shuffle_splits_exact_test_size(spark, folder):
    got = rides.ride_shuffle_splits(spark, folder).filter(F.col("split_no") <= 3).toPandas()
    n = rides.ride_hours_intake(spark, folder).count()
    for _, s in got.groupby("split_no"):
        assert len(s) == n
        assert (s.part == "test").sum() == math.ceil(0.2 * n)


def test_ride_intake_keeps_latest(spark, folder):
    got = rides.ride_hours_intake(spark, folder).toPandas()
    raw = pd.read_parquet(f"{folder}/ride_hours.parquet").drop_duplicates()
    good = raw[raw.hr.between(0, 23) & raw.cnt.notna() & (raw.cnt >= 0)].copy()
    good["ts"] = pd.to_datetime(good.dteday) + pd.to_timedelta(good.hr, unit="h")
    best = good.sort_values(["loaded_at", "reading_id"]).groupby(["station_id", "ts"]).tail(1)
    assert len(got) == len(best)
    joined = got.merge(best[["station_id", "ts", "reading_id"]], on=["station_id", "ts"], suffixes=("", "_e"))
    assert (joined.reading_id == joined.reading_id_e).all()


def test_firm_intake_partitions_every_report(spark, folder):
    raw = spark.read.parquet(f"{folder}/firm_reports.parquet")
    clean, quarantine = firms.validate_reports(raw)
    c, q = clean.toPandas(), quarantine.toPandas()
    assert c.report_id.is_unique
    assert not set(c.report_id) & set(q.report_id)
    assert set(c.report_id) | set(q.report_id) == set(raw.toPandas().report_id)
    assert set(q.reason) <= {"bad_label", "missing_key", "missing_ratio", "duplicate_key"}
