"""Model jobs: leaf-rule laws, the Newton logistic solver against MLlib,
importance and threshold invariants."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from augur.operators import logistic, models
from augur.plans import firm_models, firms
from tests.conftest import SMALL


def test_leaf_rules_partition_the_train_rows(spark):
    seg = firm_models.firm_tree_segments(spark, SMALL).toPandas()
    assert (seg["rows"] == seg["rows_0"] + seg["rows_1"]).all()
    df, _ = firm_models.model_rows(spark, SMALL)
    member = firms.firm_stratified_holdout(spark, SMALL, firm_models.SEED)
    train = df.join(member, firms.KEY).filter(F.col("split") == "train")
    assert seg["rows"].sum() == train.count()
    matches = None
    for rule in seg["rule"]:
        expr = F.expr(re.sub(r"'([^']+)'", r"`\1`", rule)).cast("int")
        matches = expr if matches is None else matches + expr
    assert train.filter(matches != 1).count() == 0
    assert set(seg["predicted"]) <= {0, 1}
    assert ((seg["rows_1"] > seg["rows_0"]).astype(int) == seg["predicted"]).all()


def test_leaf_rule_parser_orders_leaves_left_to_right():
    # A hand-written debug string in MLlib's layout, made up for the test.
    text = """Tree
  If (feature 1 <= 0.5)
   If (feature 0 <= 2.0)
    Predict: 0.0
   Else (feature 0 > 2.0)
    Predict: 1.0
  Else (feature 1 > 0.5)
   Predict: 1.0
"""
    rules = models.tree_leaf_rules(text, ["a", "b"])
    assert [r[1] for r in rules] == ["'b' <= 0.5 AND 'a' <= 2.0", "'b' <= 0.5 AND 'a' > 2.0", "'b' > 0.5"]
    assert [r[0] for r in rules] == [0, 1, 2]


def test_newton_logistic_matches_mllib(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 3))
    y = (x @ np.array([1.5, -2.0, 0.3]) + rng.normal(size=400) > 0).astype(float)
    # Odd rows: a repeated row and a constant column alongside the signal.
    x = np.vstack([x, x[:1]])
    y = np.append(y, y[0])
    rows = [(float(a), float(b), float(c), 1.0, float(t)) for (a, b, c), t in zip(x, y)]
    df = spark.createDataFrame(rows, "a double, b double, c double, k double, y double")
    design = logistic.design(df, ["a", "b", "c", "k"], "y").cache()
    b0, w = logistic.fit(design, [0, 1, 2, 3], c=1.0)
    assembled = models.assemble(df, ["a", "b", "c", "k"], "y")
    ref = LogisticRegression(regParam=1.0 / df.count(), standardization=False, maxIter=2000,
                             tol=1e-12).fit(assembled)
    assert np.allclose(w, ref.coefficients.toArray(), atol=1e-4)
    assert abs(b0 - ref.intercept) < 1e-4


def test_importance_table_normalises_and_ranks(spark):
    table = models.importance_table(spark, [0.0, 3.0, 1.0, 1.0], ["d", "c", "b", "a"]).toPandas()
    assert np.isclose(table["importance"].sum(), 1.0)
    assert list(table.sort_values("rank")["feature"]) == ["c", "a", "b", "d"]


@pytest.mark.parametrize("query,score", [(firm_models.bankruptcy_threshold_tuning, "f1")])
def test_best_threshold_beats_fixed_ones(spark, query, score):
    out = query(spark, SMALL).toPandas().set_index("candidate")
    assert out.loc["best", score] >= out[score].max() - 1e-12
    assert set(out.index) == {"best", "0.5", "0.6876"}


def test_training_rows_are_dealt_out_evenly(spark):
    wide = spark.range(0, 12_000, 1, 6).selectExpr("id % 2 as y", "cast(id as double) as a", "cast(id % 7 as double) as b")
    rows = models.training_rows(models.assemble(wide, ["a", "b"], "y"))
    sizes = [len(p) for p in rows.rdd.glom().collect()]
    assert len(sizes) == 3 and sum(sizes) == 12_000 and max(sizes) < 1.1 * min(sizes)
    again = models.training_rows(models.assemble(wide.repartition(5), ["a", "b"], "y"))
    assert again.count() == rows.count() and again.exceptAll(rows).count() == 0
    assert [models.partitions_for(n) for n in (0, 5_000, 5_001, 400_000, 10 ** 9)] == [1, 1, 2, 48, 2_000]
    rows.unpersist()
    again.unpersist()
