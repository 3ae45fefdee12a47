"""Boosted stumps, the isolation forest and the jobs built on them, on small made-up rows and the test tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from augur.operators import adaboost, isolation
from augur.plans import ensembles, firm_models, firms
from tests.conftest import SMALL


def boosted_by_hand(x: np.ndarray, y: np.ndarray, classes: int, rounds: int) -> np.ndarray:
    """Boosting that tries every value of every feature as a threshold."""
    weights, totals = np.ones(len(y)), np.zeros((len(y), classes))
    for _ in range(rounds):
        best = None
        for f in range(x.shape[1]):
            for t in np.unique(x[:, f])[:-1]:
                left = x[:, f] <= t
                sides = [np.bincount(y[s], weights[s], classes) for s in (left, ~left)]
                purity = sum((s ** 2).sum() / s.sum() for s in sides)
                if best is None or purity > best[0] + 1e-9:
                    best = (purity, np.where(left, sides[0].argmax(), sides[1].argmax()))
        wrong = best[1] != y
        error = weights[wrong].sum() / weights.sum()
        say = np.log((1 - error) / error) + np.log(classes - 1)
        weights = weights * np.exp(say * wrong)
        totals[np.arange(len(y)), best[1]] += say
    return totals.argmax(axis=1)


def test_boosting_agrees_with_trying_every_threshold(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 12, size=(200, 3)).astype(float)
    y = ((x[:, 0] > 5).astype(int) + (x[:, 1] + rng.normal(size=200) > 7)).astype(int)
    rows = spark.createDataFrame([(i, float(c), Vectors.dense(v)) for i, (v, c) in enumerate(zip(x, y))],
                                 ["id", "label", "features"])
    stumps = adaboost.fit(rows, 3, rounds=8, bins=1000)
    got = adaboost.predict(rows, stumps, 3, "said").orderBy("id").toPandas()["said"].to_numpy()
    assert (got == boosted_by_hand(x, y, 3, 8)).mean() > 0.98


def test_boosting_ends_with_a_perfect_stump_and_refuses_chance(spark):
    rows = spark.createDataFrame([(float(i > 4), Vectors.dense([float(i)])) for i in range(10)], ["label", "features"])
    (stump,) = adaboost.fit(rows, 2)
    assert (stump.threshold, stump.low, stump.high) == (4.0, 0, 1)
    same = spark.createDataFrame([(float(i % 2), Vectors.dense([1.0])) for i in range(10)], ["label", "features"])
    with pytest.raises(ValueError, match="chance"):
        adaboost.fit(same, 2)


def test_isolation_forest_scores_far_points_highest(spark):
    rng = np.random.default_rng(5)
    points = np.vstack([rng.normal(size=(600, 2)), [[9.0, 9.0], [-8.0, 10.0]]])
    rows = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(points)], "id int, a double, b double")
    forest = isolation.fit(rows, "id", ["a", "b"], trees=50, sample=128)
    scores = rows.select("id", forest.score().alias("s")).orderBy(F.desc("s")).toPandas()
    assert set(scores["id"][:2]) == {600, 601}
    assert scores["s"].between(0, 1, inclusive="right").all()
    alone = isolation.fit(rows.where("id = 1"), "id", ["a", "b"], trees=3)
    assert rows.select(alone.score().alias("s")).distinct().first()["s"] == 1.0
    with pytest.raises(ValueError, match="no rows"):
        isolation.fit(rows.where("id < 0"), "id", ["a", "b"], trees=3)


def test_each_tree_gets_its_number_of_rows(spark):
    rows = spark.range(5000)
    drawn = isolation.samples(rows, "id", 4, 64, 1).groupBy("tree").agg(F.count_distinct("id").alias("n")).collect()
    assert sorted((r["tree"], r["n"]) for r in drawn) == [(t, 64) for t in range(4)]


def test_isolation_screen_covers_the_test_reports(spark):
    out = firm_models.bankruptcy_isolation_screen(spark, SMALL).toPandas()
    complete = firms.complete_reports(spark, SMALL).join(firms.firm_stratified_holdout(spark, SMALL), firms.KEY)
    assert len(out) == complete.where("split = 'test'").count()
    assert out.loc[out["flagged"] == 1, "score"].min() > out.loc[out["flagged"] == 0, "score"].max() or \
        out["flagged"].nunique() == 1


def test_blend_names_segments_for_every_test_member(spark):
    out = ensembles.member_blend(spark, SMALL).toPandas()
    rows = ensembles.segment_rows(spark, SMALL, ["train"]).where("split = 'test'")
    assert sorted(out["member_id"]) == sorted(r["member_id"] for r in rows.collect())
    assert set(out["predicted"]) <= set("ABCD") and out["bases"].map(len).eq(5).all()


def test_components_match_a_correlation_matrix(spark):
    out = firms.firm_ratio_components(spark, SMALL).toPandas()
    wide = out.pivot(index="component", columns="feature", values="loading")
    assert np.allclose(wide.to_numpy() @ wide.to_numpy().T, np.eye(len(wide)), atol=1e-9)
    clean = firms.clean_reports(spark, SMALL).toPandas()[list(wide.columns)]
    shares = np.sort(np.linalg.eigvalsh(np.corrcoef(clean.to_numpy().T)))[::-1] / len(wide.columns)
    got = out.drop_duplicates("component").sort_values("component")
    assert np.allclose(got["variance_share"], shares[:len(got)], atol=1e-9)
    assert got["cumulative_share"].iloc[-1] >= 0.95 > got["cumulative_share"].iloc[-2]
