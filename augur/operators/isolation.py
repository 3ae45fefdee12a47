"""Isolation forest: rows that random cuts separate early are unusual.

Each tree is grown on a small random sample, so a tree is one task whatever the size of the
table, and the whole forest has at most ``2 * trees * sample`` nodes. Those are sent to the
executors, which score all rows where they lie.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from augur.core.frames import col
from augur.core.hashing import uniform

NODE_SCHEMA = "tree int, node int, feature int, threshold double, left int, right int, depth double"


def expected_depth(m: int) -> float:
    """Average path of an unsuccessful search in a binary search tree of ``m`` items."""
    if m < 2:
        return 0.0
    return 2.0 * sum(1.0 / i for i in range(1, m)) - 2.0 * (m - 1) / m


def grow_tree(points: np.ndarray, rng: np.random.Generator) -> list[tuple]:
    """Cut ``points`` at random until they are alone, equal or ``log2`` of their number deep.

    Returns ``(node, feature, threshold, left, right, depth)``; leaves have feature -1, lead to
    themselves and hold the path length of the rows that end there.
    """
    limit = math.ceil(math.log2(max(len(points), 2)))
    nodes: list[tuple] = [()]
    open_nodes = [(0, points, 0)]
    while open_nodes:
        node, rows, depth = open_nodes.pop()
        low, high = rows.min(axis=0), rows.max(axis=0)
        varying = np.flatnonzero(high > low)
        if depth == limit or not len(varying):
            nodes[node] = (node, -1, 0.0, node, node, depth + expected_depth(len(rows)))
            continue
        feature = int(rng.choice(varying))
        # Rows equal to the threshold go right, so the largest value always does.
        threshold = float(high[feature] - rng.random() * (high[feature] - low[feature]))
        threshold = threshold if threshold > low[feature] else float(high[feature])
        goes_left = rows[:, feature] < threshold
        left = len(nodes)
        nodes += [(), ()]
        nodes[node] = (node, feature, threshold, left, left + 1, 0.0)
        open_nodes += [(left, rows[goes_left], depth + 1), (left + 1, rows[~goes_left], depth + 1)]
    return nodes


def samples(rows: DataFrame, key: str, trees: int, size: int, seed: int) -> DataFrame:
    """Each tree's random rows, ``size`` or all there are, with the column ``tree``.

    Chance thins out the rows twice, to about two for each that the forest needs and then to
    about two for each that a tree needs, so that only few are ranked.
    """
    count = rows.count()
    pool = min(count, 2 * trees * size + 1000)
    thin = rows.where(uniform(seed, key) * count < pool)
    dealt = thin.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))).withColumn(
        "_u", uniform(seed, F.col("tree"), key))
    order = Window.partitionBy("tree").orderBy("_u", key)
    return (dealt.where(F.col("_u") * pool < 2 * size + 100)
            .withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= size).drop("_place", "_u"))


class IsolationForest:
    """A fitted forest; ``score`` gives the anomaly score of a row, near 1 for unusual ones."""

    def __init__(self, features: Sequence[str], nodes: pd.DataFrame, sample: int):
        self.features, self.sample = list(features), sample
        sizes = nodes.groupby("tree")["node"].max().sort_index() + 1
        first = np.concatenate([[0], np.cumsum(sizes.to_numpy())])[:-1]
        nodes = nodes.sort_values(["tree", "node"])
        offset = np.repeat(first, sizes.to_numpy())
        self.roots = first
        self.feature = nodes["feature"].to_numpy()
        self.threshold = nodes["threshold"].to_numpy()
        self.left = nodes["left"].to_numpy() + offset
        self.right = nodes["right"].to_numpy() + offset
        self.depth = nodes["depth"].to_numpy()

    def mean_depth(self, points: np.ndarray) -> np.ndarray:
        """Mean path length of each row over all trees."""
        total = np.zeros(len(points))
        every = np.arange(len(points))
        for root in self.roots:
            at = np.full(len(points), root)
            while (self.feature[at] >= 0).any():
                below = points[every, self.feature[at]] < self.threshold[at]
                at = np.where(below, self.left[at], self.right[at])
            total += self.depth[at]
        return total / len(self.roots)

    def score(self) -> Column:
        scale = max(expected_depth(self.sample), 1.0)

        @F.pandas_udf("double")
        def anomaly(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                points = np.stack(batch.to_numpy()) if len(batch) else np.empty((0, len(self.features)))
                yield pd.Series(2.0 ** (-self.mean_depth(points) / scale))

        return anomaly(F.array(*[col(f).cast("double") for f in self.features]))


def fit(rows: DataFrame, key: str, features: Sequence[str], trees: int = 200, sample: int = 256,
        seed: int = 42) -> IsolationForest:
    """Fit a forest to rows without nulls in ``features``. Raises an error if there are no rows."""
    names = list(features)

    def grow(group: pd.DataFrame) -> pd.DataFrame:
        tree = int(group["tree"].iloc[0])
        points = np.stack(group.sort_values("key")["point"].to_numpy())
        grown = pd.DataFrame(grow_tree(points, np.random.default_rng([seed, tree])),
                             columns=["node", "feature", "threshold", "left", "right", "depth"])
        grown.insert(0, "tree", tree)
        return grown

    points = rows.select(col(key).alias("key"), F.array(*[col(f).cast("double") for f in names]).alias("point"))
    drawn = samples(points, "key", trees, sample, seed)
    nodes = drawn.groupBy("tree").applyInPandas(grow, NODE_SCHEMA).toPandas()
    if nodes.empty:
        raise ValueError("no rows to fit an isolation forest to")
    return IsolationForest(names, nodes, points.limit(sample).count())
