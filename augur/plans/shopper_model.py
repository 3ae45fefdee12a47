"""The shopper-response model: nearest-neighbour imputation, scaling,
one-hot encoding, spend bands and L2 logistic regression, cross-validated
per fold, refitted on all rows, saved, reloaded and used for scoring.

The saved bundle is a folder with three parts, all readable by plain Spark:

- ``donors``: the fitted rows with both age and email open rate, from which
  missing values are filled (nearest-neighbour imputation keeps its
  training rows, so this table is its fitted state);
- ``fill_means``: the column means used when a row has neither value;
- ``pipeline``: an MLlib ``PipelineModel`` of built-in stages only (a
  ``SQLTransformer`` holding the fitted scaling constants and band edges,
  ``StringIndexer`` and ``OneHotEncoder`` for the categories,
  ``VectorAssembler`` and ``LogisticRegressionModel``), so it loads with
  ``PipelineModel.load`` and no user code.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from augur.core.frames import col
from augur.core.session import work_dir
from augur.operators import models, split
from augur.operators.neighbors import knn_grid
from augur.plans.shoppers import INCOME_EDGES, RECENCY_EDGES, shoppers

KEY = "shopper_id"
LABEL = "target"
FILLED = ["age", "email_open_rate"]
CATEGORIES = ["gender", "city"]
REQUIRED = [KEY, "age", "gender", "income_k", "city", "days_since_last_purchase", "email_open_rate"]
SEED = 42
K_NEIGHBOURS = 3


def require_columns(df: DataFrame, needed=REQUIRED) -> None:
    """Fail, naming them, when columns the model reads are absent."""
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns the shopper model needs: {', '.join(missing)}")


def knn_fill(rows: DataFrame, donors: DataFrame, means: DataFrame, k: int = K_NEIGHBOURS) -> DataFrame:
    """Fill null age / email open rate of ``rows`` from the ``k`` nearest
    ``donors`` (rows with both values).

    With two imputed columns a row missing one shares only the other with
    its donors, so distance is one-dimensional and the grid join finds the
    neighbours exactly; rows missing both take the donors' column means.
    """
    fills = []
    for target, other in (("age", "email_open_rate"), ("email_open_rate", "age")):
        refs = donors.select(F.col(KEY).alias("id"), F.array(col(other).cast("double")).alias("v"),
                             F.col(target).alias("_val"))
        queries = rows.filter(F.col(target).isNull() & F.col(other).isNotNull()).select(
            F.col(KEY).alias("id"), F.array(col(other).cast("double")).alias("v")).distinct()
        near = knn_grid(refs.select("id", "v"), k, queries=queries, exclude_self=False)
        vals = near.join(refs.select(F.col("id").alias("neighbour_id"), "_val"), "neighbour_id")
        fills.append(vals.groupBy(F.col("query_id").alias(KEY)).agg(F.avg("_val").alias(f"_fill_{target}")))
    out = rows.join(fills[0], KEY, "left").join(fills[1], KEY, "left").crossJoin(F.broadcast(means))
    return out.withColumn("age", F.coalesce("age", "_fill_age", "_mean_age")).withColumn(
        "email_open_rate", F.coalesce("email_open_rate", "_fill_email_open_rate", "_mean_email_open_rate")
    ).drop("_fill_age", "_fill_email_open_rate", "_mean_age", "_mean_email_open_rate")


def _band_sql(column: str, edges) -> str:
    cases = " ".join(f"WHEN {column} <= {e!r} THEN {i}" for i, e in enumerate(edges))
    return f"CAST(CASE WHEN {column} IS NULL THEN NULL {cases} ELSE {len(edges)} END AS DOUBLE)"


def fit(train: DataFrame) -> tuple[DataFrame, DataFrame, PipelineModel]:
    """Fit every step on ``train`` only: ``(donors, fill_means, pipeline)``."""
    donors = train.select(KEY, *FILLED).dropna()
    means = train.agg(F.avg("age").alias("_mean_age"), F.avg("email_open_rate").alias("_mean_email_open_rate"))
    filled = knn_fill(train, donors, means).cache()
    stats = filled.agg(*[F.avg(c).alias(f"m_{c}") for c in FILLED],
                       *[F.stddev_pop(c).alias(f"s_{c}") for c in FILLED]).first()
    n = filled.count()
    scaled = []
    for c in FILLED:
        sd = stats[f"s_{c}"] or 1.0
        scaled.append(f"(CAST({c} AS DOUBLE) - {float(stats[f'm_{c}'])!r}) / {float(sd)!r} AS z_{c}")
    prepare = SQLTransformer(statement=(
        f"SELECT *, {', '.join(scaled)}, {_band_sql('income_k', INCOME_EDGES)} AS income_band, "
        f"{_band_sql('days_since_last_purchase', RECENCY_EDGES)} AS recency_band FROM __THIS__"))
    stages = [
        prepare,
        StringIndexer(inputCols=CATEGORIES, outputCols=[f"{c}_idx" for c in CATEGORIES],
                      stringOrderType="alphabetAsc", handleInvalid="keep"),
        # The last slot of each category vector is the unseen/null bucket;
        # dropping it leaves unseen values as all zeros.
        OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORIES], outputCols=[f"{c}_vec" for c in CATEGORIES],
                      dropLast=True),
        OneHotEncoder(inputCols=["income_band", "recency_band"], outputCols=["income_vec", "recency_vec"],
                      dropLast=False),
        VectorAssembler(inputCols=[f"z_{c}" for c in FILLED] + [f"{c}_vec" for c in CATEGORIES]
                        + ["income_vec", "recency_vec"], outputCol="features"),
        LogisticRegression(labelCol=LABEL, regParam=1.0 / max(n, 1), standardization=False,
                           maxIter=1000, tol=1e-7),
    ]
    pipeline = Pipeline(stages=stages).fit(filled.withColumn(LABEL, F.col(LABEL).cast("double")))
    filled.unpersist()
    return donors, means, pipeline


def score(rows: DataFrame, donors: DataFrame, means: DataFrame, pipeline: PipelineModel) -> DataFrame:
    """``shopper_id, prediction, probability`` of each row."""
    require_columns(rows)
    scored = pipeline.transform(knn_fill(rows.select(*REQUIRED), donors, means))
    p = models.class_probability()
    return scored.select(KEY, (p > 0.5).cast("int").alias("prediction"), p.alias("probability"))


def save(path: str, donors: DataFrame, means: DataFrame, pipeline: PipelineModel) -> None:
    donors.write.mode("overwrite").parquet(os.path.join(path, "donors"))
    means.write.mode("overwrite").parquet(os.path.join(path, "fill_means"))
    pipeline.write().overwrite().save(os.path.join(path, "pipeline"))


def load(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, PipelineModel]:
    return (spark.read.parquet(os.path.join(path, "donors")), spark.read.parquet(os.path.join(path, "fill_means")),
            PipelineModel.load(os.path.join(path, "pipeline")))


def _fold_metrics(scored: DataFrame, fold: str) -> DataFrame:
    y, yhat = F.col(LABEL), F.col("prediction")
    agg = scored.agg(F.avg((y == yhat).cast("double")).alias("accuracy"),
                     F.sum(((y == 1) & (yhat == 1)).cast("long")).alias("tp"),
                     F.sum(((y == 0) & (yhat == 1)).cast("long")).alias("fp"),
                     F.sum(((y == 1) & (yhat == 0)).cast("long")).alias("fn"))
    p = F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))
    return agg.select(F.lit(fold).alias("fold"), "accuracy", p.alias("precision"), r.alias("recall"),
                      f1.alias("f1"))


def model_path(spark: SparkSession) -> str:
    return work_dir(spark, "shopper_response_model")


def shopper_response_cv(spark: SparkSession, folder: str, folds: int = 3) -> DataFrame:
    """Per-fold accuracy, precision, recall and F1 of class 1 over three
    stratified folds (every step fitted on the training folds only), their
    mean and population std; then the model is fitted on all rows and saved
    under the checkpoint folder."""
    df = shoppers(spark, folder)
    assigned = split.stratified_folds(df.select(KEY, LABEL), KEY, LABEL, folds, SEED).select(KEY, "fold")
    data = df.join(assigned, KEY).cache()
    rows = []
    for f in range(folds):
        train = data.filter(F.col("fold") != f).drop("fold")
        test = data.filter(F.col("fold") == f).drop("fold")
        scored = score(test, *fit(train)).join(test.select(KEY, LABEL), KEY)
        # One row of four numbers per fold, collected so that each fold's
        # plan runs exactly once.
        rows.append(_fold_metrics(scored, str(f + 1)).first())
    metrics = ["accuracy", "precision", "recall", "f1"]
    per_fold = spark.createDataFrame(rows, "fold string, accuracy double, precision double, recall double, "
                                           "f1 double")
    mean = per_fold.agg(*[F.avg(m).alias(m) for m in metrics]).select(F.lit("mean").alias("fold"), *metrics)
    std = per_fold.agg(*[F.stddev_pop(m).alias(m) for m in metrics]).select(F.lit("std").alias("fold"), *metrics)
    result = per_fold.unionByName(mean).unionByName(std)
    save(model_path(spark), *fit(df))
    data.unpersist()
    return result


def shopper_response_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score every distinct shopper with the saved model (fitted and saved
    first when the checkpoint folder holds none)."""
    path = model_path(spark)
    try:
        bundle = load(spark, path)
    except Exception:
        save(path, *fit(shoppers(spark, folder)))
        bundle = load(spark, path)
    rows = shoppers(spark, folder).dropDuplicates([KEY])
    return score(rows, *bundle)


def shopper_model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Scores before saving and after reloading the saved model; the two
    probability columns are equal row for row."""
    df = shoppers(spark, folder)
    fitted = fit(df)
    before = score(df, *fitted).select(KEY, "probability")
    path = work_dir(spark, "shopper_response_roundtrip")
    save(path, *fitted)
    after = score(df, *load(spark, path)).select(KEY, F.col("probability").alias("reloaded_probability"))
    return before.join(after, KEY)
