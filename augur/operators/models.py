"""Spark ML estimators as the library uses them: feature vectors, class-1
probabilities, tree leaf rules and importances.

Every fit here is an MLlib estimator, so the rows stay on the executors:
trees and forests aggregate split histograms per node group, boosting adds
one tree per round the same way, and linear models run distributed L-BFGS.
Only fitted parameters (coefficients, tree nodes, importances) reach the
driver, and their size depends on the model, not on the row count.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from augur.core.frames import col

FEATURES = "features"


def assemble(df: DataFrame, names: Sequence[str], label: str | None = None,
             keep: Sequence[str] = (), out: str = FEATURES) -> DataFrame:
    """``keep`` columns, a double ``label`` (when given) and one dense vector
    of ``names``, in that order; a narrow projection."""
    cols = [col(c) for c in keep]
    if label is not None:
        cols.append(col(label).cast("double").alias("label"))
    renamed = [f"_f{i}" for i in range(len(names))]
    cols += [col(n).cast("double").alias(r) for n, r in zip(names, renamed)]
    vec = VectorAssembler(inputCols=renamed, outputCol=out, handleInvalid="error")
    return vec.transform(df.select(*cols)).drop(*renamed)


def partitions_for(rows: int) -> int:
    """Partitions for rows that a fit passes over many times.

    One for 5,000 rows, up to 48 of them; beyond that they grow to 500,000 rows each. Follows from
    the row count alone, so that a fit doesn't depend on the cluster.
    """
    return max(1, min(-(-rows // 5_000), 48), -(-rows // 500_000))


def training_rows(df: DataFrame) -> DataFrame:
    """Cache rows for an iterative fit, dealt out evenly.

    Tree and boosting fits run several jobs per level or round; each job
    costs one task per partition, so tiny partitions waste scheduling while
    huge ones lose parallelism. Rows are shuffled into their partitions: merging those of
    the steps before would put the memory of all these steps into a few tasks. They are sorted
    by a hash of their values, as samples of rows depend on their order.
    """
    parts = partitions_for(df.count())
    if parts == 1:
        return df.coalesce(1).persist(StorageLevel.MEMORY_AND_DISK)
    return df.repartition(parts).sortWithinPartitions(F.xxhash64(*map(col, df.columns))).persist(StorageLevel.MEMORY_AND_DISK)


def class_probability(column: str = "probability", cls: int = 1) -> Column:
    """One class's probability out of an MLlib probability vector."""
    return vector_to_array(F.col(column))[cls]


def binary_predictions(scored: DataFrame, key: str, label: str, threshold: float = 0.5,
                       probability: str = "probability") -> DataFrame:
    """``key, label, probability (class 1), predicted (probability > threshold)``."""
    p = class_probability(probability)
    return scored.select(
        col(key), F.col("label").cast("int").alias(label), p.alias("probability"),
        (p > F.lit(threshold)).cast("int").alias("predicted"))


# ---------------------------------------------------------------- trees

_SPLIT = re.compile(r"^(\s*)(If|Else) \(feature (\d+) (<=|>) (\S+)\)\s*$")
_LEAF = re.compile(r"^(\s*)Predict: (\S+)\s*$")


def tree_leaf_rules(debug_string: str, names: Sequence[str]) -> list[tuple[int, str, float]]:
    """``(leaf_index, rule, prediction)`` of every leaf of one fitted tree.

    Leaves are numbered left to right, which is the order MLlib uses for
    its ``leafCol`` output, so the index joins to scored rows. A rule is
    the conjunction of the tests on the path, root first, such as
    ``'debt_ratio_pct' <= 0.61 AND 'roa' > 0.2``.
    """
    path: list[tuple[int, str]] = []
    leaves = []
    for line in debug_string.splitlines():
        m = _SPLIT.match(line)
        if m:
            depth = len(m.group(1))
            path = [p for p in path if p[0] < depth]
            path.append((depth, f"'{names[int(m.group(3))]}' {m.group(4)} {m.group(5)}"))
            continue
        m = _LEAF.match(line)
        if m:
            depth = len(m.group(1))
            tests = [t for d, t in path if d < depth]
            leaves.append((len(leaves), " AND ".join(tests) if tests else "TRUE", float(m.group(2))))
    return leaves


def leaf_segments(spark: SparkSession, model, rows: DataFrame, label: str,
                  names: Sequence[str]) -> DataFrame:
    """One row per leaf: rule, rows reaching it and their class counts.

    ``rows`` must carry the assembled feature vector; the tree's ``leafCol``
    gives each row's leaf, and one grouped count per leaf follows.
    """
    rules = spark.createDataFrame(
        [(i, r) for i, r, _ in tree_leaf_rules(model.toDebugString, names)], "leaf_id int, rule string")
    leaf = model.copy().setLeafCol("_leaf").transform(rows)
    counts = leaf.groupBy(F.col("_leaf").cast("int").alias("leaf_id")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col(label) == 0).cast("long")).alias("rows_0"),
        F.sum((F.col(label) == 1).cast("long")).alias("rows_1"))
    out = F.broadcast(rules).join(counts, "leaf_id", "left").na.fill(0, ["rows", "rows_0", "rows_1"])
    return out.select(
        "leaf_id", "rule", F.col("rows").cast("bigint"), F.col("rows_0").cast("bigint"),
        F.col("rows_1").cast("bigint"),
        F.when(F.col("rows_1") > F.col("rows_0"), 1).otherwise(0).cast("int").alias("predicted"))


# ---------------------------------------------------------------- importances

def importance_table(spark: SparkSession, weights, names: Sequence[str],
                     value: str = "importance") -> DataFrame:
    """``feature, <value>, rank``: weights normalised to sum 1 (all zero stays
    zero), rank 1 = largest, ties by feature name."""
    vals = [float(v) for v in weights.toArray()] if hasattr(weights, "toArray") else [float(v) for v in weights]
    total = sum(vals)
    rows = [(n, (v / total) if total > 0 else 0.0) for n, v in zip(names, vals)]
    rows.sort(key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(n, v, i + 1) for i, (n, v) in enumerate(rows)],
                                 f"feature string, {value} double, rank int")
