"""Linear models of hourly ride counts: inference summary, ridge shrinkage,
cross-validated elastic net, coefficient stability and attributions.

All fits come from moments computed in one distributed pass (per fold or per
split where needed); the driver only solves systems of nine unknowns.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from augur.core.moments import moments
from augur.operators import linear, split
from augur.plans.rides import FEATURES, TARGET, model_rows, ride_shuffle_splits

COLS = FEATURES + [TARGET]
XS = list(range(len(FEATURES)))
Y = len(FEATURES)


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return model_rows(spark, folder).withColumn(TARGET, F.col(TARGET).cast("double"))


def ride_ols_summary(spark: SparkSession, folder: str) -> DataFrame:
    """OLS of counts on weather and calendar features with inference statistics."""
    m = moments(_rows(spark, folder), COLS)[()]
    rows = linear.ols_summary(m, XS, Y, FEATURES)
    schema = ("term string, coef double, std_err double, t double, p double, ci_low double, "
              "ci_high double, r2 double, adj_r2 double, f double, aic double, bic double")
    return spark.createDataFrame([tuple(r.values()) for r in rows], schema)


RIDGE_ALPHA = 240.0


def ride_ridge_shrinkage(spark: SparkSession, folder: str) -> DataFrame:
    """OLS against ridge (alpha 240) coefficients on standardized features,
    with the shrink ratio per feature and a row of sums."""
    m = moments(_rows(spark, folder), COLS)[()]
    _, ols = linear.ridge_standardized(m, XS, Y, 0.0)
    _, ridge = linear.ridge_standardized(m, XS, Y, RIDGE_ALPHA)
    rows = [(f, float(o), float(r), abs(float(r) / float(o)) if o != 0 else None)
            for f, o, r in zip(FEATURES, ols, ridge)]
    rows.append(("sum", float(ols.sum()), float(ridge.sum()), None))
    return spark.createDataFrame(rows, "feature string, ols_coef double, ridge_coef double, shrink double")


L1_RATIOS = [0.1, 0.11, 0.2, 0.3, 0.5, 0.9, 1.0]
ALPHAS = [0.001, 0.002, 0.003, 0.004, 0.01, 0.1, 1.0]


def ride_elastic_net_cv(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Five-fold cross-validated MSE of every (l1_ratio, alpha) pair.

    One pass computes moments per fold; each candidate's training moments are
    the other folds combined, and its held-out MSE follows from the held-out
    fold's moments, so no candidate rescans the data.
    """
    rows = _rows(spark, folder)
    folded = split.stratified_folds(rows.select("station_id", "ts", *COLS).withColumn(
        "_key", F.concat_ws("|", F.col("station_id").cast("string"), F.col("ts").cast("string"))),
        "_key", None, 5, seed)
    per_fold = moments(folded, COLS, by=["fold"])
    folds = sorted(per_fold)
    out = []
    for l1 in L1_RATIOS:
        for alpha in ALPHAS:
            errs = []
            for f in folds:
                train = linear.combine([per_fold[k] for k in folds if k != f])
                test = per_fold[f]
                g, c, sd = linear.standardized(train, XS, Y)
                w_std = linear.elastic_net_cd(g, c, alpha, l1)
                w = w_std / sd
                b0 = train.mean[Y] - w @ train.mean[XS]
                errs.append(_mse(test, w, b0))
            out.append((l1, alpha, float(np.mean(errs))))
    table = spark.createDataFrame(out, "l1_ratio double, alpha double, mean_mse double")
    w = Window.partitionBy(F.lit(0)).orderBy("mean_mse", F.col("alpha").desc(), F.col("l1_ratio").desc())
    return table.withColumn("chosen", F.row_number().over(w) == 1)


def _mse(m, w: np.ndarray, b0: float) -> float:
    """Mean squared residual of ``y - b0 - w·x`` from a fold's moments."""
    cxx = m.cov[np.ix_(XS, XS)]
    var_r = m.cov[Y, Y] - 2 * w @ m.cov[XS, Y] + w @ cxx @ w
    mean_r = m.mean[Y] - b0 - w @ m.mean[XS]
    return float(var_r + mean_r * mean_r)


def ride_coefficient_stability(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Spread of OLS and ridge (alpha 240) standardized coefficients over the
    fifty shuffle splits.

    Train moments of each split are the full moments minus that split's test
    moments, so the pass over the data touches each test row once per split
    (a fifth of the expanded rows) instead of every training row.
    """
    rows = _rows(spark, folder)
    total = moments(rows, COLS)[()]
    splits = ride_shuffle_splits(spark, folder, seed).filter(F.col("part") == "test")
    tests = moments(splits.join(rows, ["station_id", "ts"]), COLS, by=["split_no"], centers=total.mean)
    coefs = {"ols": [], "ridge": []}
    for key in sorted(tests):
        train = linear.remove(total, tests[key])
        coefs["ols"].append(linear.ridge_standardized(train, XS, Y, 0.0)[1])
        coefs["ridge"].append(linear.ridge_standardized(train, XS, Y, RIDGE_ALPHA)[1])
    out = []
    for model, ws in coefs.items():
        arr = np.array(ws)
        means, stds = arr.mean(axis=0), arr.std(axis=0)
        out += [(model, f, float(a), float(s)) for f, a, s in zip(FEATURES, means, stds)]
        out.append((model, "__mean__", None, float(stds.mean())))
    return spark.createDataFrame(out, "model string, feature string, coef_mean double, coef_std double")


def linear_attributions(spark: SparkSession, folder: str) -> tuple[DataFrame, float]:
    """Per-row, per-feature ``phi = w (x - mean)`` of the OLS fit on all rows,
    and the base value (mean prediction)."""
    rows = _rows(spark, folder)
    m = moments(rows, COLS)[()]
    b0, w, _ = m.ols(Y, XS)
    base = float(b0 + w @ m.mean[XS])
    long = rows.select("station_id", "ts", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"),
                 (F.lit(float(wj)) * (F.col(f) - F.lit(float(mj)))).alias("phi"))
        for f, wj, mj in zip(FEATURES, w, m.mean[XS])])).alias("a"))
    return long.select("station_id", "ts", "a.feature", "a.value", "a.phi"), base


def ride_linear_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Linear-model attribution of each prediction to each feature."""
    return linear_attributions(spark, folder)[0]


def ride_attribution_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean |phi| per feature, its rank, and the correlation of value and phi."""
    long, _ = linear_attributions(spark, folder)
    agg = long.groupBy("feature").agg(
        F.avg(F.abs("phi")).alias("mean_abs_phi"), F.covar_pop("value", "phi").alias("_c"),
        F.var_pop("value").alias("_vv"), F.var_pop("phi").alias("_vp"))
    corr = F.when((F.col("_vv") > 0) & (F.col("_vp") > 0), F.col("_c") / F.sqrt(F.col("_vv") * F.col("_vp")))
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("mean_abs_phi").desc(), "feature")
    return agg.select("feature", "mean_abs_phi", F.row_number().over(w).cast("int").alias("rank"),
                      F.least(F.greatest(corr, F.lit(-1.0)), F.lit(1.0)).alias("value_phi_corr"))


def ride_explain_row(spark: SparkSession, folder: str) -> DataFrame:
    """Contributions to the busiest hour's prediction, largest first, with the
    running total from the base value."""
    long, base = linear_attributions(spark, folder)
    rows = _rows(spark, folder)
    pick = rows.agg(F.max(F.struct(F.col(TARGET), F.unix_micros(F.col("ts").cast("timestamp")) * -1,
                                   F.col("station_id") * -1, F.col("station_id").alias("sid"),
                                   F.col("ts").alias("t"))).alias("p")).select("p.sid", "p.t")
    one = long.join(pick, (long.station_id == pick.sid) & (long.ts == pick.t)).select("feature", "phi")
    w = Window.partitionBy(F.lit(0)).orderBy(F.abs("phi").desc(), "feature")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    return one.select(F.row_number().over(w).cast("int").alias("step"), "feature", "phi",
                      (F.lit(base) + F.sum("phi").over(run)).alias("running"))


MONITOR_FOREST = dict(numTrees=50, maxDepth=16, featureSubsetStrategy="all", subsamplingRate=1.0, seed=42)


def ride_regression_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """A 50-tree forest of counts fitted on the reference weeks only, scored
    on both periods: rows, mean error, MAE, RMSE, MAPE (rows with cnt > 0),
    R² and the largest absolute error per period."""
    from pyspark.ml.regression import RandomForestRegressor

    from augur.operators import metrics, models
    from augur.plans.rides import with_period

    rows = with_period(_rows(spark, folder))
    data = models.assemble(rows, FEATURES, label=TARGET, keep=["period"])
    train = models.training_rows(data.filter(F.col("period") == "reference"))
    forest = RandomForestRegressor(**MONITOR_FOREST).fit(train)
    scored = forest.transform(data)
    out = metrics.regression_metrics(scored, "label", "prediction", by=["period"])
    train.unpersist()
    return out.select("period", "rows", "mean_error", "mae", "rmse", "mape", "r2", "max_error")
