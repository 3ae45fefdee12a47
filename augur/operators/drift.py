"""Distribution drift between a reference and a current period.

Per column the test depends on the reference size and the column kind:

* categorical (or numeric with at most 5 distinct reference values):
  up to 1,000 reference values a chi-square goodness-of-fit of current counts
  against reference shares (a two-proportion z-test when there are two
  values), drift at p < 0.05; above that the Jensen-Shannon distance (natural
  log) of value shares, drift at >= 0.1;
* numeric: up to 1,000 reference values the two-sample Kolmogorov-Smirnov
  test, drift at p < 0.05; above that the Wasserstein-1 distance divided by
  the reference population std, drift at >= 0.1.

Everything is computed from per-(column, value) counts of both periods:
one aggregate, running sums over value order for the CDFs (range-bucketed,
see ``augur.core.ordered``), and a final per-column aggregate. Tail
probabilities are evaluated on that one-row-per-column summary.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from augur.core.frames import unpivot
from augur.core.ordered import running_totals
from augur.core.special import chi2_sf, ks_two_sample_p, normal_sf

SMALL = 1000
CATEGORY_LIMIT = 5
P_THRESHOLD = 0.05
DISTANCE_THRESHOLD = 0.1
DATASET_SHARE = 0.5


def _counts(long: DataFrame) -> DataFrame:
    return long.groupBy("column", "value").agg(
        F.sum((F.col("period") == "reference").cast("long")).alias("n_ref"),
        F.sum((F.col("period") == "current").cast("long")).alias("n_cur"))


def _categorical(counts: DataFrame) -> DataFrame:
    """Per column: value count, totals, chi-square, z and Jensen-Shannon parts."""
    tot = counts.groupBy("column").agg(F.sum("n_ref").alias("tot_ref"), F.sum("n_cur").alias("tot_cur"),
                                       F.count(F.lit(1)).alias("k"),
                                       F.max(F.struct("n_ref", "value")).alias("_top"))
    j = counts.join(tot, "column")
    exp = F.try_divide(F.col("n_ref").cast("double") * F.col("tot_cur"), F.col("tot_ref"))
    p = F.try_divide(F.col("n_ref"), F.col("tot_ref"))
    q = F.try_divide(F.col("n_cur"), F.col("tot_cur"))
    m = (p + q) / 2
    kl = (F.when(p > 0, p * F.log(p / m)).otherwise(0.0) + F.when(q > 0, q * F.log(q / m)).otherwise(0.0))
    is_top = F.col("value") == F.col("_top.value")
    per = j.groupBy("column").agg(
        F.first("tot_ref").alias("tot_ref"), F.first("tot_cur").alias("tot_cur"), F.first("k").alias("k"),
        F.sum(F.when(exp > 0, (F.col("n_cur") - exp) * (F.col("n_cur") - exp) / exp)
              .when(F.col("n_cur") > 0, F.lit(float("inf"))).otherwise(0.0)).alias("chi2"),
        F.sum(0.5 * kl).alias("js2"),
        F.max(F.when(is_top, F.col("n_ref"))).alias("a_ref"),
        F.max(F.when(is_top, F.col("n_cur"))).alias("a_cur"))
    return per


def _numeric(counts: DataFrame) -> DataFrame:
    """Per column: totals, KS statistic, Wasserstein-1 distance, reference std."""
    mean = F.try_divide(F.sum(F.col("n_ref") * F.col("value").cast("double")), F.sum("n_ref"))
    tot = counts.groupBy("column").agg(F.sum("n_ref").alias("tot_ref"), F.sum("n_cur").alias("tot_cur"),
                                       mean.alias("ref_mean"))
    cum = running_totals(counts.withColumn("v", F.col("value").cast("double")), ["column"], ["v"],
                         ["n_ref", "n_cur"], with_next=True)
    j = cum.join(tot, "column")
    gap = F.abs(F.try_divide(F.col("cum_n_ref"), F.col("tot_ref"))
                - F.try_divide(F.col("cum_n_cur"), F.col("tot_cur")))
    return j.groupBy("column").agg(
        F.first("tot_ref").alias("tot_ref"), F.first("tot_cur").alias("tot_cur"),
        F.max(gap).alias("ks"),
        F.sum(F.when(F.col("next_value").isNotNull(), gap * (F.col("next_value") - F.col("v")))).alias("w1"),
        F.try_divide(F.sum(F.col("n_ref") * F.pow(F.col("v") - F.col("ref_mean"), 2)), F.sum("n_ref")).alias("ref_var"))


def _num(x) -> float:
    if x is None:
        return 0.0
    x = float(x)
    return 0.0 if math.isnan(x) else x


_RESULT = T.StructType([T.StructField("test", T.StringType()), T.StructField("statistic", T.DoubleType()),
                        T.StructField("drifted", T.BooleanType())])


@F.pandas_udf(_RESULT)
def _decide(kind: pd.Series, n_ref: pd.Series, n_cur: pd.Series, k: pd.Series, chi2: pd.Series,
            js2: pd.Series, a_ref: pd.Series, a_cur: pd.Series, ks: pd.Series, w1: pd.Series,
            ref_var: pd.Series) -> pd.DataFrame:
    tests, stats, flags = [], [], []
    for i in range(len(kind)):
        nr, nc = _num(n_ref.iloc[i]), _num(n_cur.iloc[i])
        small = nr <= SMALL
        if kind.iloc[i] == "categorical":
            if small:
                if k.iloc[i] == 2:
                    test = "z"
                    stat = None
                    if nr > 0 and nc > 0:
                        p1, p2 = _num(a_ref.iloc[i]) / nr, _num(a_cur.iloc[i]) / nc
                        pool = (p1 * nr + p2 * nc) / (nr + nc)
                        se = math.sqrt(pool * (1 - pool) * (1 / nr + 1 / nc))
                        stat = 1.0 if se == 0 else 2 * normal_sf(abs(p1 - p2) / se)
                else:
                    test = "chi2"
                    stat = chi2_sf(float(chi2.iloc[i]), _num(k.iloc[i]) - 1) if nr > 0 and nc > 0 else None
                flag = stat is not None and stat < P_THRESHOLD
            else:
                test = "jensenshannon"
                stat = math.sqrt(max(_num(js2.iloc[i]), 0.0)) if nr > 0 and nc > 0 else None
                flag = stat is not None and stat >= DISTANCE_THRESHOLD
        else:
            if small:
                test = "ks"
                stat = ks_two_sample_p(_num(ks.iloc[i]), nr, nc) if nr > 0 and nc > 0 else None
                flag = stat is not None and stat < P_THRESHOLD
            else:
                test = "wasserstein"
                stat = None
                if nr > 0 and nc > 0:
                    std = math.sqrt(max(_num(ref_var.iloc[i]), 0.0))
                    moved = _num(w1.iloc[i])
                    stat = moved / std if std else math.inf if moved else 0.0
                flag = stat is not None and stat >= DISTANCE_THRESHOLD
        if stat is not None and isinstance(stat, float) and math.isnan(stat):
            stat = None
        tests.append(test)
        stats.append(stat)
        flags.append(bool(flag))
    return pd.DataFrame({"test": tests, "statistic": stats, "drifted": flags})


def drift_report(df: DataFrame, period: str, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """Per-column drift test and a ``__dataset__`` row with the share of
    drifted columns (drifted when >= 0.5).

    ``df[period]`` must be 'reference' or 'current'; nulls are dropped per
    column. Output columns: column, kind, test, statistic, drifted.
    """
    numeric, categorical = list(numeric), list(categorical)
    base = df.withColumn("period", F.col(period))
    num_long = unpivot(base, ["period"], numeric, name_col="column").filter(F.col("value").isNotNull()) \
        if numeric else None
    cat_long = unpivot(base, ["period"], categorical, name_col="column", cast="string").filter(
        F.col("value").isNotNull()) if categorical else None

    parts = []
    if num_long is not None:
        num_counts = _counts(num_long)
        distinct_ref = num_counts.groupBy("column").agg(F.sum((F.col("n_ref") > 0).cast("int")).alias("_dref"))
        num_counts = num_counts.join(distinct_ref, "column")
        as_cat = num_counts.filter(F.col("_dref") <= CATEGORY_LIMIT).drop("_dref")
        as_num = num_counts.filter(F.col("_dref") > CATEGORY_LIMIT).drop("_dref")
        parts.append(_categorical(as_cat.withColumn("value", F.col("value").cast("string")))
                     .withColumn("kind", F.lit("categorical")))
        parts.append(_numeric(as_num).withColumn("kind", F.lit("numeric")))
    if cat_long is not None:
        parts.append(_categorical(_counts(cat_long)).withColumn("kind", F.lit("categorical")))

    cols = ["column", "kind", "tot_ref", "tot_cur", "k", "chi2", "js2", "a_ref", "a_cur", "ks", "w1", "ref_var"]
    summary = None
    for p in parts:
        for c in cols:
            if c not in p.columns:
                p = p.withColumn(c, F.lit(None).cast("double"))
        p = p.select(*[F.col(c).cast("double") if c not in ("column", "kind") else F.col(c) for c in cols])
        summary = p if summary is None else summary.unionByName(p)

    every = df.sparkSession.createDataFrame([(c,) for c in numeric + categorical], "column string")
    summary = every.join(summary, "column", "left").withColumn(
        "kind", F.coalesce("kind", F.when(F.col("column").isin(*numeric), "numeric").otherwise("categorical")))
    decided = summary.withColumn("_r", _decide(*[F.col(c) for c in cols[1:]])).select(
        "column", "kind", "_r.test", "_r.statistic", "_r.drifted")
    dataset = decided.agg(F.avg(F.col("drifted").cast("double")).alias("statistic")).select(
        F.lit("__dataset__").alias("column"), F.lit("dataset").alias("kind"), F.lit("share").alias("test"),
        "statistic", (F.col("statistic") >= DATASET_SHARE).alias("drifted"))
    return decided.unionByName(dataset)

