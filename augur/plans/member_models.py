"""Member-segment support vector machines: one-versus-rest linear machines
with their coefficients, a radial-kernel machine through random Fourier
features, and the decision boundary of a linear segment-A machine on a grid
of two features.

The hinge-loss objective ``½ Σ w² + C Σ max(0, 1 − y (w·x + b))`` equals
MLlib's ``(1/n) Σ hinge + (regParam / 2) Σ w²`` scaled by ``C n``, so each
fit is a ``LinearSVC`` with ``regParam = 1 / (C n)`` over the cached rows;
only coefficients reach the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, OneVsRest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from augur.core.frames import col
from augur.operators import models
from augur.operators.encode import scaling_stats, standardize
from augur.plans.members import KEY, LABEL, SEGMENTS, member_three_way_split, members, model_frame, \
    standardized_frame

SEED = 42
RANDOM_FEATURES = 500
MAX_ITER = 300


def linear_svc(n: int, c: float = 1.0) -> LinearSVC:
    """Hinge-loss linear machine with penalty ``C``, intercept unpenalised."""
    return LinearSVC(regParam=1.0 / (c * max(n, 1)), standardization=False, fitIntercept=True,
                     maxIter=MAX_ITER, tol=1e-8)


def member_linear_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of one linear machine per segment (segment versus the
    rest), fitted on all complete members with standardized features."""
    z, zcols = standardized_frame(spark, folder)
    names = [c[2:] for c in zcols]
    rows = models.training_rows(models.assemble(z, zcols, keep=[LABEL]))
    n = rows.count()
    out = []
    for s in SEGMENTS:
        fit = linear_svc(n).fit(rows.withColumn("label", (F.col(LABEL) == s).cast("double")))
        out.append((s, "intercept", float(fit.intercept)))
        out += [(s, name, float(w)) for name, w in zip(names, fit.coefficients.toArray())]
    rows.unpersist()
    return spark.createDataFrame(out, "segment string, term string, coef double")


def _split_frames(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, list[str]]:
    """``(fit rows, test rows, feature columns)``: members of the three-way
    split, standardized with the statistics of the train and validation rows."""
    wide, names = model_frame(spark, folder)
    marked = wide.join(member_three_way_split(spark, folder), KEY)
    fit_rows = marked.filter(F.col("split") != "test")
    stats = scaling_stats(fit_rows, names)
    z = standardize(marked, names, stats)
    zcols = [f"z_{n}" for n in names]
    return z.filter(F.col("split") != "test"), z.filter(F.col("split") == "test"), zcols


def fourier_features(features: DataFrame, source: str, gamma: float, d: int, count: int = RANDOM_FEATURES,
                     seed: int = SEED) -> DataFrame:
    """Replace array column ``source`` by ``features``: ``sqrt(2/D) cos(W x + b)``
    with ``W ~ N(0, 2 gamma)`` and ``b ~ U(0, 2π)``, whose inner products
    approximate the kernel ``exp(−gamma ||x − x'||²)``.

    ``W`` is ``D × d`` (fixed by the feature count, not the rows) and travels
    with the function; each Arrow batch is one matrix product.
    """
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(count, d))
    b = rng.uniform(0.0, 2.0 * np.pi, size=count)
    scale = np.sqrt(2.0 / count)

    @pandas_udf("array<double>")
    def project(x: pd.Series) -> pd.Series:
        m = np.stack(x.to_numpy()) if len(x) else np.zeros((0, d))
        return pd.Series(list(scale * np.cos(m @ w.T + b)))

    return features.withColumn(models.FEATURES, array_to_vector(project(F.col(source)))).drop(source)


def member_rbf_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Radial-kernel machine (``gamma = 1 / (d × variance of all feature
    values)``, C = 1, one versus rest) approximated by random Fourier
    features, fitted on train and validation members, predicting test
    members."""
    fit_rows, test_rows, zcols = _split_frames(spark, folder)
    d = len(zcols)
    moments = fit_rows.agg(F.count(F.lit(1)).alias("n"),
                           sum(F.sum(col(c)) for c in zcols).alias("s1"),
                           sum(F.sum(col(c) * col(c)) for c in zcols).alias("s2")).first()
    cells = moments["n"] * d
    variance = moments["s2"] / cells - (moments["s1"] / cells) ** 2
    gamma = 1.0 / (d * variance) if variance > 0 else 1.0
    code = F.array_position(F.array(*[F.lit(s) for s in SEGMENTS]), F.col(LABEL)) - 1

    def lift(df: DataFrame) -> DataFrame:
        arr = df.select(KEY, col(LABEL), code.cast("double").alias("label"),
                        F.array(*[col(c).cast("double") for c in zcols]).alias("_x"))
        return fourier_features(arr, "_x", gamma, d)

    train = models.training_rows(lift(fit_rows))
    model = OneVsRest(classifier=linear_svc(train.count())).fit(train)
    scored = model.transform(lift(test_rows))
    train.unpersist()
    seg = F.array(*[F.lit(s) for s in SEGMENTS])
    return scored.select(KEY, col(LABEL).alias("actual"),
                         F.element_at(seg, F.col("prediction").cast("int") + 1).alias("predicted"))


GRID = 100
BAND = 0.05


def member_decision_surface(spark: SparkSession, folder: str) -> DataFrame:
    """Grid points near the boundary of a linear segment-A machine on
    standardized age and work experience: a ``GRID × GRID`` lattice over each
    feature's range padded by 1 (original units), kept where the margin
    is inside ``(−BAND, BAND)``."""
    feats = ["Age", "Work_Experience"]
    df = members(spark, folder).dropna(subset=feats)
    stats = scaling_stats(df, feats)
    z = standardize(df, feats, stats).withColumn("label", (F.col(LABEL) == "A").cast("double"))
    rows = models.training_rows(models.assemble(z, [f"z_{c}" for c in feats], label="label"))
    fit = linear_svc(rows.count()).fit(rows)
    rows.unpersist()
    bounds = df.agg(*[F.min(c).alias(f"lo_{c}") for c in feats], *[F.max(c).alias(f"hi_{c}") for c in feats])
    s = {**stats.first().asDict(), **bounds.first().asDict()}
    w = fit.coefficients.toArray()
    axes = []
    for c in feats:
        lo, hi = float(s[f"lo_{c}"]) - 1.0, float(s[f"hi_{c}"]) + 1.0
        axes.append((lo, (hi - lo) / (GRID - 1)))
    grid = spark.range(GRID * GRID).select(
        (F.lit(axes[0][0]) + F.floor(F.col("id") / GRID) * F.lit(axes[0][1])).alias("age"),
        (F.lit(axes[1][0]) + (F.col("id") % GRID) * F.lit(axes[1][1])).alias("work_experience"))
    margin = F.lit(float(fit.intercept))
    for c, out, wj in zip(feats, ["age", "work_experience"], w):
        margin = margin + F.lit(float(wj)) * (F.col(out) - F.lit(float(s[f"{c}__mean"]))) / F.lit(
            float(s[f"{c}__std"]))
    return grid.withColumn("margin", margin).filter(F.abs(F.col("margin")) < BAND)
