"""Firm-report jobs: intake validation and the profiling, screening and
feature-ranking tables behind the bankruptcy models.

Each public function takes ``(spark, folder)`` where ``folder`` holds the
Parquet tables, and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from augur.core.frames import col, distinct_rows, finite, ratio_columns, unpivot
from augur.core.moments import moments
from augur.core.session import new_version, stored
from augur.functions.rules import BANKRUPTCY_SCREEN, rule_tree
from augur.operators import metrics, profile, selection, split
from augur.sources.tables import read_table, write_table

LABEL = "bankrupt"
KEY = "report_id"


def reports(spark: SparkSession, folder: str) -> DataFrame:
    """firm_reports with exact repeated rows counted once."""
    return distinct_rows(read_table(spark, folder, "firm_reports"))


def complete_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct reports with a label and every ratio present."""
    df = reports(spark, folder)
    return df.dropna(subset=[LABEL] + ratio_columns(df))


# ---------------------------------------------------------------- intake

def validate_reports(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw reports into (clean, quarantine).

    Reasons, first match wins: bad_label, missing_key, missing_ratio,
    duplicate_key (a report_id with two or more different rows; all of them
    fail). The duplicate test counts distinct rows per key with a window
    partitioned by report_id, whose groups hold a handful of rows.
    """
    df = distinct_rows(raw)
    ratios = ratio_columns(df)
    ratio_ok = F.lit(True)
    for r in ratios:
        ratio_ok = ratio_ok & finite(col(r))
    versions = F.count(F.lit(1)).over(Window.partitionBy(KEY))
    reason = (F.when(col(LABEL).isNull() | ~col(LABEL).isin(0, 1), F.lit("bad_label"))
              .when(col("firm_id").isNull() | col("fiscal_year").isNull(), F.lit("missing_key"))
              .when(~ratio_ok, F.lit("missing_ratio"))
              .when(versions > 1, F.lit("duplicate_key")))
    tagged = df.withColumn("_reason", reason)
    clean = tagged.filter(F.col("_reason").isNull()).drop("_reason")
    quarantine = tagged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return clean, quarantine


def clean_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The reports that pass validation: one per report_id, every column as stored."""
    return validate_reports(read_table(spark, folder, "firm_reports"))[0]


def write_firm_report_intake(spark: SparkSession, folder: str, out_dir: str) -> None:
    """Write ``clean`` and ``quarantine`` tables under ``out_dir``."""
    clean, quarantine = validate_reports(read_table(spark, folder, "firm_reports"))
    write_table(clean, f"{out_dir}/clean")
    write_table(quarantine, f"{out_dir}/quarantine")


def firm_report_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean and the quarantined reports to a new folder; return the clean ones."""
    out = new_version(spark, "firm_reports")
    write_firm_report_intake(spark, folder, out)
    return spark.read.parquet(f"{out}/clean")


# ---------------------------------------------------------------- profiling

def firm_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Reports per bankruptcy class, share, and the 0-to-1 class weight."""
    return profile.class_balance(reports(spark, folder), LABEL)


def firm_ratio_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Exact per-class quartiles, whiskers and outlier counts of every ratio."""
    df = reports(spark, folder)
    return profile.box_stats(df, ratio_columns(df), LABEL)


def firm_ratio_box_stats_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics from a quantile sketch, for tables too large to rank."""
    df = reports(spark, folder)
    return profile.box_stats_approx(df, ratio_columns(df), LABEL)


def firm_ratio_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """20-bin equal-width histograms of every ratio per class."""
    df = reports(spark, folder)
    return profile.histogram(df, ratio_columns(df), LABEL, bins=20)


def firm_ratio_normal_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Normal curves fitted to each ratio among bankrupt firms."""
    df = reports(spark, folder)
    return profile.normal_fit(df.filter(col(LABEL) == 1), ratio_columns(df), points=100)


def firm_ratio_top_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most correlated ratio pairs by |Pearson r|."""
    df = reports(spark, folder)
    return profile.top_correlations(df, ratio_columns(df), top=10)


def firm_ratio_vif(spark: SparkSession, folder: str) -> DataFrame:
    """Variance inflation factor of each non-constant ratio over complete rows."""
    df = reports(spark, folder)
    vifs = profile.variance_inflation(df, ratio_columns(df))
    table = spark.createDataFrame(vifs, "feature string, vif double")
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("vif").desc_nulls_first(), "feature")
    return table.withColumn("rank", F.row_number().over(w).cast("int"))


# ---------------------------------------------------------------- rule screen

def screened(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct reports with the fixed nested-rule prediction."""
    return reports(spark, folder).withColumn("predicted", rule_tree(BANKRUPTCY_SCREEN).cast("int"))


def firm_ratio_rule_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Reports per predicted class of the rule screen, zero counts included."""
    counts = screened(spark, folder).groupBy("predicted").agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.range(1).select(F.explode(F.array(F.lit(0), F.lit(1))).alias("predicted"))
    return grid.join(counts, "predicted", "left").select(
        F.col("predicted").cast("int"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def ratio_rule_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Actual class against rule prediction, every cell included."""
    df = screened(spark, folder).filter(col(LABEL).isNotNull())
    out = metrics.confusion_matrix(df, LABEL, "predicted", [0, 1])
    return out.select(F.col("actual").cast("int"), F.col("predicted").cast("int"), "rows")


def ratio_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall, F1, F2 and balanced accuracy of the rule screen."""
    df = screened(spark, folder).filter(col(LABEL).isNotNull())
    return metrics.classification_report(df, LABEL, "predicted", [0, 1], extra_fbeta=2.0, balanced=True)


# ---------------------------------------------------------------- ratio as a score

def ratio_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """ROC AUC of each ratio alone as a bankruptcy score (ties count half)."""
    df = reports(spark, folder)
    long = unpivot(df, [LABEL], ratio_columns(df)).withColumnRenamed(LABEL, "label").filter(
        F.col("label").isNotNull() & F.col("value").isNotNull())
    return metrics.roc_auc_by_feature(long)


SCORE_RATIO = "debt_ratio_pct"


def ratio_pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall, F1, F2 at every distinct debt ratio, as a score."""
    df = reports(spark, folder)
    return metrics.pr_curve(df, LABEL, SCORE_RATIO)


def ratio_best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Debt-ratio thresholds maximising F1 and F2 (lowest on ties)."""
    return metrics.best_thresholds(ratio_pr_curve(spark, folder), betas=(1.0, 2.0))


# ---------------------------------------------------------------- feature ranking

def ratio_variance_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Ratio variances; constant ratios are marked for dropping."""
    df = reports(spark, folder)
    return selection.variance_filter(df, ratio_columns(df))


def ratio_f_regression_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 ratios by univariate F against the label."""
    df = reports(spark, folder)
    return selection.f_regression(df, ratio_columns(df), LABEL, k=20)


def ratio_anova_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 ratios by one-way ANOVA F between classes."""
    df = reports(spark, folder)
    return selection.anova_f(df, ratio_columns(df), LABEL, k=20)


def ratio_chi2_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 ratios by chi-square of per-class shifted sums."""
    df = reports(spark, folder)
    return selection.chi2_sums(df, ratio_columns(df), LABEL, k=20)


def ratio_mutual_info_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 ratios by 10-bin mutual information with the label."""
    df = reports(spark, folder)
    return selection.mutual_info_binned(df, ratio_columns(df), LABEL, k=20, bins=10)


# ---------------------------------------------------------------- splits

def firm_stratified_holdout(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Class-stratified 80/20 membership of each report, reproducible by seed."""
    df = reports(spark, folder).select(KEY, LABEL)
    return split.stratified_holdout(df, KEY, LABEL, 0.2, seed).select(KEY, "split")


def firm_stratified_folds(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Five class-stratified folds of the reports. The rows of each class inside and outside each
    fold are written beside the checkpoint folder as ``firm_fold_counts``."""
    df = reports(spark, folder).select(KEY, LABEL)
    folds = stored(split.stratified_folds(df, KEY, LABEL, 5, seed).select(KEY, LABEL, "fold"), "firm_folds")
    write_table(split.fold_counts(folds, LABEL, 5), new_version(spark, "firm_fold_counts"))
    return folds.select(KEY, "fold")


# ---------------------------------------------------------------- components

def principal_components(cov: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
    """The fewest leading components of standardized features that hold ``share`` of the variance:
    their loadings, one row each with the largest positive, and their shares."""
    sd = np.sqrt(np.diag(cov))
    values, vectors = np.linalg.eigh(cov / np.outer(sd, sd))
    shares, loadings = values[::-1] / values.sum(), vectors.T[::-1]
    kept = int(np.searchsorted(np.cumsum(shares), share - 1e-12)) + 1
    largest = np.abs(loadings).round(12).argmax(axis=1)
    signs = np.sign(loadings[np.arange(len(loadings)), largest])
    return (loadings * signs[:, None])[:kept], shares[:kept]


def firm_ratio_components(spark: SparkSession, folder: str, share: float = 0.95) -> DataFrame:
    """Principal components that hold 95% of the variance of the standardized ratios, with each
    ratio's loading. Every report's component scores are written as ``firm_component_scores``."""
    df = clean_reports(spark, folder)
    names = sorted(selection.non_constant(df, ratio_columns(df)))
    m = moments(df, names)[()]
    loadings, shares = principal_components(m.cov, share)
    z = F.array(*[(col(c) - float(mean)) / float(sd) for c, mean, sd in zip(names, m.mean, np.sqrt(np.diag(m.cov)))])
    weights = F.array(*[F.array(*[F.lit(float(w)) for w in row]) for row in loadings])
    scores = F.transform(weights, lambda w: F.aggregate(
        F.zip_with("_z", w, lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x))
    write_table(df.select(KEY, z.alias("_z")).select(KEY, scores.alias("scores")),
                new_version(spark, "firm_component_scores"))
    rows = [(i + 1, name, float(w), float(shares[i]), float(shares[:i + 1].sum()))
            for i, row in enumerate(loadings) for name, w in zip(names, row)]
    return spark.createDataFrame(
        rows, "component int, feature string, loading double, variance_share double, cumulative_share double")


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over views named after the tables; used by the tests as an
# independent statement of what the queries above return.

_RATIOS = "COLUMNS(* EXCLUDE (report_id, firm_id, fiscal_year, bankrupt))"
_LONG = (f"(UNPIVOT (SELECT DISTINCT * FROM firm_reports) ON {_RATIOS} "
         f"INTO NAME feature VALUE value)")

CLASS_BALANCE_SQL = """
WITH d AS (SELECT DISTINCT * FROM firm_reports),
c AS (SELECT bankrupt AS label, count(*) AS rows FROM d GROUP BY bankrupt)
SELECT label::INT AS label, rows::BIGINT AS rows, rows / (SELECT sum(rows) FROM c) AS share,
       (SELECT coalesce(sum(rows) FILTER (WHERE label = 0), 0) FROM c)::DOUBLE
         / nullif((SELECT sum(rows) FILTER (WHERE label = 1) FROM c), 0) AS pos_weight
FROM c
"""

BOX_STATS_SQL = f"""
WITH l AS (SELECT feature, bankrupt AS label, value::DOUBLE AS value FROM {_LONG}
           WHERE bankrupt IS NOT NULL AND value IS NOT NULL),
q AS (SELECT feature, label, count(*) AS n,
             quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3
      FROM l GROUP BY feature, label)
SELECT q.feature, q.label::INT AS label, n::BIGINT AS n, q1, median, q3, q3 - q1 AS iqr,
       min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1))::BIGINT
         AS outliers
FROM q JOIN l USING (feature, label)
GROUP BY q.feature, q.label, n, q1, median, q3
"""

RULE_CLASSES_SQL = """
WITH d AS (SELECT DISTINCT * FROM firm_reports),
p AS (SELECT CASE WHEN debt_ratio_pct <= 0.6
                  THEN CASE WHEN roa_before_interest_a <= 0.3 THEN 1 ELSE 0 END
                  ELSE CASE WHEN borrowing_dependency <= 0.7 THEN 0 ELSE 1 END END AS predicted
      FROM d)
SELECT g.predicted::INT AS predicted, count(p.predicted)::BIGINT AS rows
FROM (VALUES (0), (1)) g(predicted) LEFT JOIN p USING (predicted)
GROUP BY g.predicted
"""

RULE_CONFUSION_SQL = """
WITH d AS (SELECT DISTINCT * FROM firm_reports WHERE bankrupt IS NOT NULL),
p AS (SELECT bankrupt AS actual,
             CASE WHEN debt_ratio_pct <= 0.6
                  THEN CASE WHEN roa_before_interest_a <= 0.3 THEN 1 ELSE 0 END
                  ELSE CASE WHEN borrowing_dependency <= 0.7 THEN 0 ELSE 1 END END AS predicted
      FROM d)
SELECT a.actual::INT AS actual, b.predicted::INT AS predicted, count(p.actual)::BIGINT AS rows
FROM (VALUES (0), (1)) a(actual) CROSS JOIN (VALUES (0), (1)) b(predicted)
LEFT JOIN p ON p.actual = a.actual AND p.predicted = b.predicted
GROUP BY a.actual, b.predicted
"""

ROC_AUC_SQL = f"""
WITH l AS (SELECT feature, bankrupt AS label, value::DOUBLE AS value FROM {_LONG}
           WHERE bankrupt IS NOT NULL AND value IS NOT NULL),
r AS (SELECT feature, label, rank() OVER (PARTITION BY feature ORDER BY value) AS rk,
             count(*) OVER (PARTITION BY feature, value) AS ties FROM l),
s AS (SELECT feature,
             sum(CASE WHEN label = 1 THEN rk + (ties - 1) / 2.0 END) AS rank_sum,
             count(*) FILTER (WHERE label = 1) AS n_pos,
             count(*) FILTER (WHERE label <> 1) AS n_neg
      FROM r GROUP BY feature)
SELECT feature,
       CASE WHEN n_pos > 0 AND n_neg > 0
            THEN (rank_sum - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg::DOUBLE) END AS auc,
       n_pos::BIGINT AS n_pos, n_neg::BIGINT AS n_neg
FROM s
"""

PR_CURVE_SQL = """
WITH d AS (SELECT DISTINCT * FROM firm_reports WHERE bankrupt IS NOT NULL AND debt_ratio_pct IS NOT NULL),
t AS (SELECT DISTINCT debt_ratio_pct AS threshold FROM d),
c AS (SELECT threshold,
             (SELECT count(*) FROM d WHERE bankrupt = 1 AND debt_ratio_pct >= threshold) AS tp,
             (SELECT count(*) FROM d WHERE bankrupt <> 1 AND debt_ratio_pct >= threshold) AS fp,
             (SELECT count(*) FROM d WHERE bankrupt = 1) AS pos
      FROM t),
m AS (SELECT threshold, tp, fp, tp / (tp + fp) AS precision,
             CASE WHEN pos > 0 THEN tp / pos END AS recall FROM c)
SELECT threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, precision, recall,
       2 * precision * recall / (precision + recall + 1e-9) AS f1,
       5 * precision * recall / (4 * precision + recall + 1e-9) AS f2
FROM m
"""

VARIANCE_FILTER_SQL = f"""
WITH f AS (SELECT feature, var_pop(value::DOUBLE) AS score, max(value) > min(value) AS kept
           FROM (UNPIVOT (SELECT DISTINCT * FROM firm_reports) ON {_RATIOS}
                 INTO NAME feature VALUE value) GROUP BY feature)
SELECT feature, score,
       row_number() OVER (ORDER BY score DESC NULLS LAST, feature)::INT AS rank,
       coalesce(kept, false) AS selected
FROM f
"""

ANOVA_SQL = f"""
WITH l AS (SELECT feature, bankrupt AS label, value::DOUBLE AS value FROM {_LONG}
           WHERE bankrupt IS NOT NULL AND value IS NOT NULL),
t AS (SELECT feature, count(*) AS n, avg(value) AS m FROM l GROUP BY feature),
c AS (SELECT feature, label, count(*) AS nc, avg(value) AS mc, var_pop(value) AS vc
      FROM l GROUP BY feature, label),
s AS (SELECT feature, any_value(n) AS n, count(*) AS g,
             sum(nc * (mc - m) * (mc - m)) AS ssb, sum(nc * vc) AS ssw
      FROM c JOIN t USING (feature) GROUP BY feature),
f AS (SELECT feature, CASE WHEN g >= 2 AND ssw > 0 AND n > g
                           THEN (ssb / (g - 1)) / (ssw / (n - g)) END AS score FROM s)
SELECT feature, score, row_number() OVER (ORDER BY score DESC NULLS LAST, feature)::INT AS rank,
       row_number() OVER (ORDER BY score DESC NULLS LAST, feature) <= 20 AS selected
FROM f
"""
