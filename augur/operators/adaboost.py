"""Multiclass AdaBoost over decision stumps (SAMME).

A round is one job: the rows' weights, added up by feature, value range and class, tell the best
stump and its error. The sums are of a fixed size, whatever the number of rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from augur.functions.scoring import argmax_first


@dataclass(frozen=True)
class Stump:
    """Class ``low`` where the feature is at most the threshold, else ``high``; its say is ``weight``."""

    feature: int
    threshold: float
    low: int
    high: int
    weight: float


def _literal(stumps: list[Stump]) -> Column:
    fields = ("feature", "threshold", "low", "high", "weight")
    return F.array(*[F.struct(*[F.lit(getattr(s, f)).alias(f) for f in fields]) for s in stumps])


def _weight_where(stumps: list[Stump], holds) -> Column:
    """Summed weight of the stumps whose class for a row's ``_values`` passes ``holds``."""
    if not stumps:
        return F.lit(0.0)

    def add(total: Column, s: Column) -> Column:
        said = F.when(F.get("_values", s["feature"]) <= s["threshold"], s["low"]).otherwise(s["high"])
        return total + F.when(holds(said), s["weight"]).otherwise(0.0)

    return F.aggregate(_literal(stumps), F.lit(0.0), add)


def _thresholds(rows: DataFrame, bins: int) -> list[list[float]]:
    """Up to ``bins`` approximate quantiles of each feature, the smallest value first."""
    width = len(rows.first()["_values"])
    shares = [i / bins for i in range(bins)]
    found = rows.agg(*[F.percentile_approx(F.get("_values", F.lit(i)), shares, 10_000) for i in range(width)]).first()
    return [sorted(set(cuts)) for cuts in found]


def best_stump(sums: np.ndarray) -> tuple[int, int, int, int, float]:
    """``(feature, range, low, high, error)`` of the purest cut after a range, by Gini impurity.

    ``sums`` has the weight of each feature, range and class.
    """
    left = sums.cumsum(axis=1)
    right = left[:, -1:] - left
    purity = sum((side ** 2).sum(axis=2) / np.maximum(side.sum(axis=2), 1e-300) for side in (left, right))
    feature, cut = np.unravel_index(purity[:, :-1].argmax(), purity[:, :-1].shape)
    below, above = left[feature, cut], right[feature, cut]
    error = 1 - (below.max() + above.max()) / (below.sum() + above.sum())
    return int(feature), int(cut), int(below.argmax()), int(above.argmax()), float(error)


def fit(rows: DataFrame, classes: int, rounds: int = 50, learning_rate: float = 1.0, bins: int = 32) -> list[Stump]:
    """Stumps fitted to ``features`` and ``label`` (0 to ``classes - 1``), one per round.

    Each round multiplies the weights of the rows it got wrong. Boosting ends early once a stump
    is right everywhere or no better than chance; an error is raised if the first one is not.
    """
    rows = rows.select(F.col("label").cast("int").alias("label"), vector_to_array("features").alias("_values"))
    cuts = _thresholds(rows, bins)
    ranges = F.array(*[F.size(F.filter(F.array(*[F.lit(c) for c in of]), lambda c: c < F.get("_values", F.lit(i))))
                       for i, of in enumerate(cuts)])
    rows = rows.withColumn("_ranges", ranges).persist(StorageLevel.MEMORY_AND_DISK)
    stumps: list[Stump] = []
    for _ in range(rounds):
        raised = F.exp(_weight_where(stumps, lambda said: said != F.col("label")))
        sums = np.zeros((len(cuts), bins + 1, classes))
        for feature, cut, label, weight in (
                rows.select("label", raised.alias("_w"), F.posexplode("_ranges").alias("_f", "_r"))
                .groupBy("_f", "_r", "label").agg(F.sum("_w")).collect()):
            sums[feature, cut, label] = weight
        feature, cut, low, high, error = best_stump(sums)
        if error >= 1 - 1 / classes:
            break
        threshold = cuts[feature][min(cut, len(cuts[feature]) - 1)]
        if error < 1e-12:
            stumps = [Stump(feature, threshold, low, high, 1.0)]
            break
        say = learning_rate * (math.log((1 - error) / error) + math.log(classes - 1))
        stumps.append(Stump(feature, threshold, low, high, say))
    rows.unpersist()
    if not stumps:
        raise ValueError("no stump is better than chance")
    return stumps


def predict(rows: DataFrame, stumps: list[Stump], classes: int, output: str) -> DataFrame:
    """Add the class with the largest sum of weights, the smallest class on ties, for ``features``."""
    totals = F.array(*[_weight_where(stumps, lambda said: said == c) for c in range(classes)])
    return (rows.withColumn("_values", vector_to_array("features"))
            .withColumn(output, argmax_first(totals)).drop("_values"))
