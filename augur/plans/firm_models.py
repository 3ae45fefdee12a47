"""Bankruptcy models on firm reports: a shallow tree and its leaf rules, the
tuned random forest and its importances, boosted trees with per-round
validation loss, decision-threshold tuning, and model-based ratio
selection (recursive elimination and boosted-tree importance).

All fits are MLlib estimators over the complete distinct reports, split by
the reproducible class-stratified holdout of ``firms.firm_stratified_holdout``.
"""

from __future__ import annotations

import numpy as np

from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from augur.core.frames import ratio_columns
from augur.core.session import new_version, stored
from augur.operators import attribution, boosting, encode, isolation, logistic, metrics, models, selection, split
from augur.plans.firms import KEY, LABEL, complete_reports, firm_stratified_holdout
from augur.sources.tables import read_table

SEED = 42
BOOST_THRESHOLD = 0.6876

# Tuned forest: 1,075 trees, entropy, depth 20, 92.26% of features per split,
# 83.85% of rows per tree drawn with replacement, 16 rows per leaf at least.
FOREST = dict(numTrees=1075, impurity="entropy", maxDepth=20, featureSubsetStrategy="0.9226",
              subsamplingRate=0.8385, bootstrap=True, minInstancesPerNode=16)

# Tuned boosting: 439 rounds, depth 7, learning rate 0.0481, 95.2% of rows and 51.3% of
# features per tree, L1 1.89e-5 and L2 2.449 on leaves, splits that gain 0.219 at least,
# and a Hessian sum of 1 in each child.
PENALISED_BOOSTING = boosting.Settings(trees=439, depth=7, rate=0.0481, rows=0.952, columns=0.513, l1=1.89e-5,
                                       l2=2.449, child_weight=1.0, gain=0.219, seed=SEED)

# A lighter booster for threshold search and importance ranking, where no
# tuned setting is given: 100 rounds of depth 4 at learning rate 0.1.
LIGHT_BOOSTING = dict(maxIter=100, maxDepth=4, stepSize=0.1)


def model_rows(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    """Complete distinct reports and their non-constant ratios."""
    df = complete_reports(spark, folder)
    return df, selection.non_constant(df, ratio_columns(df))


def feature_list(spark: SparkSession, folder: str, name: str) -> list[str]:
    """Ordered feature names of one named list in ``feature_lists``."""
    rows = (read_table(spark, folder, "feature_lists").filter(F.col("list_name") == name)
            .select("position", "feature").distinct().orderBy("position").collect())
    return [r["feature"] for r in rows]


def holdout_sets(spark: SparkSession, folder: str, names: list[str],
                 rows: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Assembled ``(train, test)`` rows of the stratified 80/20 holdout."""
    df = rows if rows is not None else complete_reports(spark, folder)
    member = firm_stratified_holdout(spark, folder, SEED)
    data = models.assemble(df.join(member, KEY), names, LABEL, keep=[KEY, "split"])
    return data.filter(F.col("split") == "train"), data.filter(F.col("split") == "test")


def _fit_tree(spark: SparkSession, folder: str):
    df, names = model_rows(spark, folder)
    train, test = holdout_sets(spark, folder, names, df)
    model = DecisionTreeClassifier(maxDepth=3, impurity="gini", seed=SEED).fit(train)
    return model, train, test, names


def firm_decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Gini tree of depth 3 fitted on the holdout's train rows; class-1
    probability and prediction (> 0.5) for each test report."""
    model, _, test, _ = _fit_tree(spark, folder)
    return models.binary_predictions(model.transform(test), KEY, LABEL)


def firm_tree_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Each leaf of the depth-3 tree: its path rule, train rows reaching it,
    their class counts and the majority class (0 on ties)."""
    model, train, _, names = _fit_tree(spark, folder)
    return models.leaf_segments(spark, model, train.withColumn(LABEL, F.col("label").cast("int")), LABEL, names)


def _forest() -> RandomForestClassifier:
    return RandomForestClassifier(seed=SEED, **FOREST)


def firm_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """The tuned forest fitted on the holdout's train rows; class-1
    probability and prediction (> 0.5) for each test report."""
    df, names = model_rows(spark, folder)
    train, test = holdout_sets(spark, folder, names, df)
    rows = models.training_rows(train)
    model = _forest().fit(rows)
    rows.unpersist()
    return models.binary_predictions(model.transform(test), KEY, LABEL)


def firm_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Impurity-decrease share of each non-constant ratio in the tuned forest
    fitted on all complete reports, ranked (ties by name)."""
    df, names = model_rows(spark, folder)
    rows = models.training_rows(models.assemble(df, names, LABEL))
    model = _forest().fit(rows)
    rows.unpersist()
    return models.importance_table(spark, model.featureImportances, names)


# ---------------------------------------------------------------- boosting

def _booster(params: dict) -> GBTClassifier:
    return GBTClassifier(lossType="logistic", seed=SEED, **params)


def fit_boosting(spark: SparkSession, folder: str) -> tuple[boosting.Model, DataFrame]:
    """Tuned second-order boosted trees on the holdout's train rows and the xgb feature list:
    ``(model, test rows)``. The test log loss after each round is in the model's history."""
    names = feature_list(spark, folder, "xgb_features")
    df = complete_reports(spark, folder).join(firm_stratified_holdout(spark, folder, SEED), KEY)
    test = df.where("split = 'test'")
    return boosting.fit(df.where("split = 'train'"), names, LABEL, KEY, PENALISED_BOOSTING, test), test


def firm_regularized_boosting(spark: SparkSession, folder: str) -> DataFrame:
    """Test-report predictions of the tuned boosted trees (class 1 when the
    probability exceeds 0.6876). The per-round validation log loss is written
    beside the checkpoint folder as ``firm_boosting_history``."""
    model, test = fit_boosting(spark, folder)
    spark.createDataFrame(list(enumerate(model.history, start=1)), "round int, valid_log_loss double") \
        .write.parquet(new_version(spark, "firm_boosting_history"))
    return model.score(test, [KEY, LABEL]).withColumn(
        "predicted", (F.col("probability") > BOOST_THRESHOLD).cast("int"))


def firm_boosting_history(spark: SparkSession, folder: str) -> DataFrame:
    """Validation (test-row) log loss of the tuned boosted trees after each round."""
    model, _ = fit_boosting(spark, folder)
    return spark.createDataFrame(list(enumerate(model.history, start=1)), "round int, valid_log_loss double")


def firm_tree_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """What each ratio adds to the bankruptcy prediction of every test report.

    Interventional Shapley values against 100 train reports, for boosted trees (in log-odds) and a
    forest (in probability). A report's contributions and the base add up to its prediction.
    """
    df, names = model_rows(spark, folder)
    df = df.join(firm_stratified_holdout(spark, folder, SEED), KEY)
    train, test = df.where("split = 'train'"), df.where("split = 'test'")
    background = attribution.background_rows(train, KEY, names)
    boosted = boosting.fit(train, names, LABEL, KEY, boosting.Settings(trees=100, depth=4, rate=0.1, seed=SEED))
    rows = models.training_rows(models.assemble(train, names, LABEL))
    forest = _forest().fit(rows)
    rows.unpersist()
    parts = [attribution.attribute(test, KEY, names, boxes, background).withColumn("model", F.lit(name)) for name, boxes in (
        ("boosting", attribution.boosted_boxes(boosted)), ("forest", attribution.forest_boxes(spark, forest)))]
    return parts[0].union(parts[1]).select(KEY, "model", "feature", "value", "contribution", "base", "prediction")


def _validation_scores(spark: SparkSession, folder: str, names: list[str] | None) -> DataFrame:
    """Class-1 probabilities of boosted trees fitted on the 80% fit rows,
    for the 20% validation rows only: ``label, probability``."""
    df = complete_reports(spark, folder)
    if names is None:
        names = selection.non_constant(df, ratio_columns(df))
    member = split.stratified_holdout(df.select(KEY, LABEL), KEY, LABEL, 0.2, SEED).select(KEY, "split")
    data = models.assemble(df.join(member, KEY), names, LABEL, keep=["split"])
    rows = models.training_rows(data.filter(F.col("split") == "train"))
    model = _booster(LIGHT_BOOSTING).fit(rows)
    rows.unpersist()
    valid = data.filter(F.col("split") == "test")
    return model.transform(valid).select(F.col("label").cast("int").alias("label"),
                                         models.class_probability().alias("probability"))


def _at_threshold(scores: DataFrame, t: float, name: str, beta: float) -> DataFrame:
    """Precision, recall and F-beta of ``probability >= t``, one aggregate."""
    pos = F.col("probability") >= F.lit(t)
    agg = scores.agg(F.sum((pos & (F.col("label") == 1)).cast("long")).alias("tp"),
                     F.sum((pos & (F.col("label") == 0)).cast("long")).alias("fp"),
                     F.sum((F.col("label") == 1).cast("long")).alias("support_1"))
    p = F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp"), F.col("support_1")), F.lit(0.0))
    b2 = beta * beta
    return agg.select(F.lit(name).alias("candidate"), F.lit(float(t)).alias("threshold"),
                      p.alias("precision"), r.alias("recall"),
                      ((1 + b2) * p * r / (b2 * p + r + F.lit(1e-9))).alias("fbeta"),
                      F.col("support_1").cast("bigint").alias("support_1"))


def _best(scores: DataFrame, beta: float, name: str = "best") -> DataFrame:
    curve = metrics.pr_curve(scores, "label", "probability")
    best = metrics.best_thresholds(curve, betas=(beta,))
    support = scores.agg(F.sum((F.col("label") == 1).cast("long")).alias("support_1"))
    return best.crossJoin(support).select(
        F.lit(name).alias("candidate"), F.col("threshold").cast("double"), "precision", "recall",
        F.col("fbeta"), F.col("support_1").cast("bigint"))


def bankruptcy_threshold_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """F1-best validation threshold of boosted trees on the xgb features,
    beside the fixed thresholds 0.5 and 0.6876."""
    scores = _validation_scores(spark, folder, feature_list(spark, folder, "xgb_features")).cache()
    out = _best(scores, 1.0)
    for t in (0.5, BOOST_THRESHOLD):
        out = out.unionByName(_at_threshold(scores, t, str(t), 1.0))
    return out.withColumnRenamed("fbeta", "f1")


def bankruptcy_high_recall_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """F2-best validation threshold of boosted trees on all non-constant
    ratios, and the F2-best of the grid 0.10, 0.11, ..., 0.40."""
    scores = _validation_scores(spark, folder, None).cache()
    best = _best(scores, 2.0).drop("support_1")
    grid = None
    for i in range(10, 41):
        row = _at_threshold(scores, i / 100, "searched", 2.0)
        grid = row if grid is None else grid.unionByName(row)
    searched = grid.groupBy("candidate").agg(F.max(F.struct(
        "fbeta", (-F.col("threshold")).alias("neg_t"), "threshold", "precision", "recall")).alias("b")) \
        .select("candidate", "b.threshold", "b.precision", "b.recall", "b.fbeta")
    return best.unionByName(searched).withColumnRenamed("fbeta", "f2")


# ---------------------------------------------------------------- model-based selection

def ratio_rfe_rank(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Recursive elimination: refit L2 logistic regression (C = 1) on the
    standardized remaining ratios and drop the smallest absolute coefficient
    until ``k`` remain.

    Each refit is a handful of Newton passes over the cached rows, warm
    started from the previous fit; the driver only sees the gradient and
    Hessian sums of the remaining ratios.
    """
    df, names = model_rows(spark, folder)
    return recursive_elimination(encode.standardize(df, names), names, k)


def recursive_elimination(z: DataFrame, names: list[str], k: int) -> DataFrame:
    """Recursive elimination over the standardized ``z_<name>`` columns of
    ``z``: ``(feature, score, rank, selected)``, the ``k`` kept at rank 1."""
    spark = z.sparkSession
    rows = models.training_rows(logistic.design(z, [f"z_{c}" for c in names], LABEL))
    remaining = list(range(len(names)))
    removed: list[int] = []
    scores: dict[int, float] = {}
    beta = None
    while True:
        intercept, coefs = logistic.fit(rows, remaining, c=1.0, start=beta)
        for idx, c in zip(remaining, coefs):
            scores[idx] = abs(float(c))
        if len(remaining) <= k:
            break
        drop = min(range(len(remaining)), key=lambda i: (abs(coefs[i]), i))
        removed.append(remaining[drop])
        remaining = remaining[:drop] + remaining[drop + 1:]
        beta = np.concatenate([[intercept], np.delete(coefs, drop)])
    rows.unpersist()
    rank = {i: 1 for i in remaining}
    for pos, idx in enumerate(reversed(removed)):
        rank[idx] = pos + 2
    out = [(names[i], scores[i], rank[i], rank[i] == 1) for i in range(len(names))]
    return spark.createDataFrame(out, "feature string, score double, rank int, selected boolean")


def ratio_model_importance_select(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    """Boosted-tree importance of every non-constant ratio (normalised gain of
    a 100-round, depth-4 booster),
    the top ``k`` selected; a booster refitted on the selected ratios is saved
    under the checkpoint folder as ``ratio_importance_model``."""
    df, names = model_rows(spark, folder)
    data = models.training_rows(models.assemble(df, names, LABEL))
    model = _booster(LIGHT_BOOSTING).fit(data)
    table = models.importance_table(spark, model.featureImportances, names, value="score")
    chosen = [r["feature"] for r in table.filter(F.col("rank") <= k).orderBy("rank").collect()]
    data.unpersist()
    rows = models.training_rows(models.assemble(df, chosen, LABEL))
    _booster(LIGHT_BOOSTING).fit(rows).save(new_version(spark, "ratio_importance_model"))
    rows.unpersist()
    return table.withColumn("selected", F.col("rank") <= k)


def bankruptcy_feature_consensus(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Votes of three selectors, each keeping ``k`` standardized ratios:
    recursive elimination with logistic regression, the univariate F test
    and chi-square of shifted per-class sums. One row per ratio kept by at
    least one selector."""
    df, names = model_rows(spark, folder)
    z = encode.standardize(df, names)
    scaled = z.select(LABEL, *[F.col(f"z_{c}").alias(c) for c in names])
    votes = None
    for name, ranked in (("in_rfe", recursive_elimination(z, names, k)),
                         ("in_f", selection.f_regression(scaled, names, LABEL, k)),
                         ("in_chi2", selection.chi2_sums(scaled, names, LABEL, k))):
        part = ranked.select("feature", F.col("selected").alias(name))
        votes = part if votes is None else votes.join(part, "feature")
    count = sum(F.col(c).cast("int") for c in ("in_rfe", "in_f", "in_chi2"))
    return votes.withColumn("votes", count.cast("int")).filter(F.col("votes") > 0).select(
        "feature", "in_rfe", "in_f", "in_chi2", "votes", (F.col("votes") >= 2).alias("in_majority"),
        (F.col("votes") == 3).alias("in_all"))


# ---------------------------------------------------------------- anomalies

def bankruptcy_isolation_screen(spark: SparkSession, folder: str, flagged_share: float = 0.032) -> DataFrame:
    """Anomaly scores of the test reports by an isolation forest of healthy training reports.

    Reports above the score that ``flagged_share`` of the healthy training reports exceed are
    flagged. That score comes from a quantile sketch, off by at most a millionth of the rows.
    """
    df, names = model_rows(spark, folder)
    rows = df.join(firm_stratified_holdout(spark, folder, SEED), KEY)
    healthy = (F.col("split") == "train") & (F.col(LABEL) == 0)
    forest = isolation.fit(rows.where(healthy), KEY, names, trees=200, sample=256, seed=SEED)
    scored = stored(rows.select(KEY, forest.score().alias("score"), LABEL, "split"), "isolation_scores")
    limit = scored.where(healthy).agg(F.percentile_approx("score", 1 - flagged_share, 1_000_000).alias("limit"))
    return scored.where("split = 'test'").crossJoin(F.broadcast(limit)).select(
        KEY, "score", (F.col("score") > F.col("limit")).cast("int").alias("flagged"), F.col(LABEL).cast("int"))
