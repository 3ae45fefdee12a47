"""Network training: gradients, a stopped run that goes on, and what it learns."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from augur.operators import network
from augur.operators.network import Settings


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    sizes, x, y = [3, 5, 4, 3], rng.normal(size=(20, 3)), rng.integers(0, 3, 20)
    w, weights = network.start_weights(sizes, 2), np.array([1.0, 2.5, 0.5])

    def loss(v):
        return network._losses(network.probabilities(v, sizes, x), y, weights).mean()

    found, total = network.gradient(w, sizes, x, y, weights)
    steps = np.eye(len(w)) * 1e-6
    assert np.allclose(found, [(loss(w + d) - loss(w - d)) / 2e-6 for d in steps], atol=1e-7)
    assert np.isclose(total / 20, loss(w))


@pytest.fixture(scope="module")
def rings(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(600, 2)) * [3, 50]
    rows = pd.DataFrame({"k": range(600), "a": x[:, 0], "b": x[:, 1], "y": ((x / [3, 50]) ** 2).sum(axis=1) > 1.4})
    rows = spark.createDataFrame(rows.astype({"y": int}))
    return rows.where("k % 4 > 0"), rows.where("k % 4 = 0")


def test_a_stopped_run_goes_on(spark, rings, monkeypatch, tmp_path):
    settings = Settings(classes=2, hidden=(16,), dropout=0.1, decay=0.001, rate=0.02, cosine=True, epochs=12, patience=12)

    def run(name):
        return network.fit(*rings, ["a", "b"], "y", "k", settings, str(tmp_path / name), threshold=0.5)

    whole = run("whole")
    write = network.write_file

    def stop(spark, path, data):
        write(spark, path, data)
        if path.endswith("05"):
            raise KeyboardInterrupt

    monkeypatch.setattr(network, "write_file", stop)
    with pytest.raises(KeyboardInterrupt):
        run("stopped")
    monkeypatch.setattr(network, "write_file", write)
    resumed = run("stopped")
    assert resumed.history == whole.history and len(whole.history) == 12
    assert np.array_equal(resumed.w, whole.w)
    table = whole.score(rings[1], ["y"]).toPandas()
    right = (np.stack(table["probabilities"])[:, 1] > 0.5) == table["y"]
    assert right.mean() > 0.85
    best = whole.history[whole.best_epoch - 1]
    assert np.isclose(right.mean(), (best[3] + best[6]) / 150)


def test_stops_without_progress(rings, tmp_path):
    s = Settings(classes=2, rate=0.0, epochs=50, patience=3)
    model = network.fit(*rings, ["a", "b"], "y", "k", s, str(tmp_path))
    assert len(model.history) == 4 and model.best_epoch == 1
