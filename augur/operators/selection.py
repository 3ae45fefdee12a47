"""Univariate feature scores, each one aggregate over the long form.

Every selector returns ``(feature, score, rank, selected)``: rank 1 is the
best score, ties go to the smaller feature name, null scores rank last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from augur.core.frames import col, unpivot
from augur.operators.metrics import rank_by


def _select(scores: DataFrame, k: int | None, keep=None) -> DataFrame:
    ranked = rank_by(scores, "score")
    sel = keep if keep is not None else (F.col("rank") <= F.lit(k))
    return ranked.select("feature", F.col("score").cast("double").alias("score"), "rank",
                         F.coalesce(sel, F.lit(False)).alias("selected"))


def _long(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    long = unpivot(df, [label], features).withColumnRenamed(label, "label")
    return long.filter(F.col("value").isNotNull() & F.col("label").isNotNull())


def _all_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.sparkSession.createDataFrame([(f,) for f in features], "feature string")


def variance_filter(df: DataFrame, features: Sequence[str], threshold: float = 0.0) -> DataFrame:
    """Population variance per feature; kept when ``max > min`` (threshold 0)
    or variance above the threshold. All-null features are not kept."""
    long = unpivot(df, [], features).filter(F.col("value").isNotNull())
    stats = long.groupBy("feature").agg(F.var_pop("value").alias("score"),
                                        F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    stats = _all_features(df, features).join(stats, "feature", "left")
    keep = (F.col("_hi") > F.col("_lo")) if threshold == 0 else (F.col("score") > F.lit(threshold))
    ranked = rank_by(stats, "score")
    return ranked.select("feature", "score", "rank", F.coalesce(keep, F.lit(False)).alias("selected"))


def f_regression(df: DataFrame, features: Sequence[str], label: str, k: int = 20) -> DataFrame:
    """``F = r² / (1 - r²) × (n - 2)`` of each feature against the label over
    rows where both are present; constant features get null."""
    long = _long(df, features, label)
    stats = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("value", F.col("label").cast("double")).alias("c"),
        F.var_pop("value").alias("vx"), F.var_pop(F.col("label").cast("double")).alias("vy"))
    r2 = F.col("c") * F.col("c") / (F.col("vx") * F.col("vy"))
    score = F.when((F.col("vx") > 0) & (F.col("vy") > 0), F.when(r2 >= 1, F.lit(float("inf")))
                   .otherwise(r2 / (1 - r2) * (F.col("n") - 2)))
    scores = _all_features(df, features).join(stats.select("feature", score.alias("score")), "feature", "left")
    return _select(scores, k)


def anova_f(df: DataFrame, features: Sequence[str], label: str, k: int = 20) -> DataFrame:
    """One-way ANOVA F between label classes: ``(SSB/(g-1)) / (SSW/(n-g))``,
    null when fewer than two classes or no within-class spread.

    Per-class moments come from one aggregate; SSW is the sum of class
    population variances times class sizes (stable, not a difference of sums).
    """
    long = _long(df, features, label)
    per = long.groupBy("feature", "label").agg(
        F.count(F.lit(1)).alias("nc"), F.avg("value").alias("mc"), F.var_pop("value").alias("vc"))
    tot = long.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("m"))
    j = per.join(tot, "feature").groupBy("feature", "n").agg(
        F.count(F.lit(1)).alias("g"),
        F.sum(F.col("nc") * (F.col("mc") - F.col("m")) * (F.col("mc") - F.col("m"))).alias("ssb"),
        F.sum(F.col("nc") * F.col("vc")).alias("ssw"))
    score = F.when((F.col("g") >= 2) & (F.col("ssw") > 0) & (F.col("n") > F.col("g")),
                   (F.col("ssb") / (F.col("g") - 1)) / (F.col("ssw") / (F.col("n") - F.col("g"))))
    scores = _all_features(df, features).join(j.select("feature", score.alias("score")), "feature", "left")
    return _select(scores, k)


def chi2_sums(df: DataFrame, features: Sequence[str], label: str, k: int = 20) -> DataFrame:
    """Chi-square of per-class feature sums against their expectation.

    Rows with any null feature or label are dropped; each feature is shifted
    to ``x - min + 1e-6``; ``O_c`` is the class sum and
    ``E_c = share_c × total``. Sums of shifted values are derived from raw
    sums and counts, so the whole score is two aggregates.
    """
    complete = df.select(col(label).alias("label"), *[col(f) for f in features]).dropna()
    long = unpivot(complete, ["label"], features)
    mins = long.groupBy("feature").agg(F.min("value").alias("_min"), F.count(F.lit(1)).alias("_n"))
    per = long.groupBy("feature", "label").agg(F.count(F.lit(1)).alias("nc"), F.sum("value").alias("sc"))
    j = per.join(mins, "feature").withColumn(
        "obs", F.col("sc") - F.col("nc") * F.col("_min") + F.col("nc") * F.lit(1e-6))
    tot = j.groupBy("feature").agg(F.sum("obs").alias("_total"))
    j = j.join(tot, "feature").withColumn("exp", F.col("nc") / F.col("_n") * F.col("_total"))
    scores = j.groupBy("feature").agg(
        F.sum((F.col("obs") - F.col("exp")) * (F.col("obs") - F.col("exp")) / F.col("exp")).alias("score"))
    scores = _all_features(df, features).join(scores, "feature", "left")
    return _select(scores, k)


def mutual_info_binned(df: DataFrame, features: Sequence[str], label: str, k: int = 20,
                       bins: int = 10) -> DataFrame:
    """Mutual information (nats) between equal-width bins of each feature and
    the label: ``Σ p(b, y) ln(p(b, y) / (p(b) p(y)))``."""
    long = _long(df, features, label)
    rng = long.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"),
                                      F.count(F.lit(1)).alias("n"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    binned = long.join(rng, "feature").withColumn(
        "bin", F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
            F.least(F.floor((F.col("value") - F.col("lo")) / width), F.lit(bins - 1))))
    joint = binned.groupBy("feature", "bin", "label").agg(F.count(F.lit(1)).alias("nby"), F.first("n").alias("n"))
    pb = joint.groupBy("feature", "bin").agg(F.sum("nby").alias("nb"))
    py = joint.groupBy("feature", "label").agg(F.sum("nby").alias("ny"))
    terms = joint.join(pb, ["feature", "bin"]).join(py, ["feature", "label"])
    mi = terms.groupBy("feature").agg(F.sum(
        F.col("nby") / F.col("n") * F.log(F.col("nby") / F.col("nb") * (F.col("n") / F.col("ny")))
    ).alias("score"))
    scores = _all_features(df, features).join(mi, "feature", "left")
    return _select(scores, k)


def non_constant(df: DataFrame, features: Sequence[str]) -> list[str]:
    """Features whose non-null values are not all equal (one aggregate)."""
    row = df.agg(*[(F.max(col(f)) > F.min(col(f))).alias(f"k{i}") for i, f in enumerate(features)]).first()
    return [f for i, f in enumerate(features) if row[f"k{i}"]]

