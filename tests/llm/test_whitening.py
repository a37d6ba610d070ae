"""Whitening against numpy over small vectors that the test makes up."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerloom.llm import whitening
from ledgerloom.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n int, x string"


@pytest.mark.parametrize("rows_per_block", [7, 4096])
def test_whitening_equals_numpy(spark, monkeypatch, rows_per_block):
    monkeypatch.setattr(whitening, "ROWS_PER_BLOCK", rows_per_block)
    rng = np.random.default_rng(1)
    data = (rng.normal(size=(90, 6)) * [1, 0.7, 0.5, 0.3, 0.2, 0.1] + 2).astype(np.float32)
    vectors = dict(enumerate([*data, *data[:30]]))
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0] * 5]
    rows = [(i, v.tolist(), 1, "a") for i, v in vectors.items()] + [(1000 + i, v, 1, "a") for i, v in enumerate(odd)]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).toPandas()

    grid = {i: np.floor(v.astype(float) * 256).astype(int) for i, v in vectors.items()}
    fit = np.unique(np.stack(list(grid.values())), axis=0)
    n, sums = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert sorted(found["vec_id"].unique()) == list(grid) and len(found) == 4 * len(grid)
    assert set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    for component, group in found.groupby("component"):
        group = group.set_index("vec_id").loc[list(grid)]
        want = np.array([(x - sums / n) @ axes[:, -component] for x in grid.values()]) / np.sqrt(values[-component])
        got = group["whitened"].to_numpy()
        assert min(abs(got - want).max(), abs(got + want).max()) < 1e-9
        assert np.allclose(group["explained"], values[-component] / values.sum())
        assert [int(d) for d in group["deviation"]] == [int(((n * x - sums) ** 2).sum()) for x in grid.values()]


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]] * 3, [None, []]])
def test_no_variance_gives_no_rows(spark, vectors):
    assert whiten(spark.createDataFrame([(i, v, 1, "a") for i, v in enumerate(vectors)], SCHEMA)).collect() == []


def test_fewer_components_than_asked_for(spark):
    rows = [(i, [float(i), 2.0 * i, 0.0], 1, "a") for i in range(5)]
    assert {r.component for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect()} == {1}
