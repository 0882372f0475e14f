"""Detectors, quantiles and ranking checked against brute-force NumPy on small built inputs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourscope.operators import detectors, reviewer
from hourscope.operators.ranking import positions_within


def _cloud(rng, n, dim, upload=1, dupes=0):
    x = np.vstack([rng.normal(0, 1, (n // 2, dim)), rng.normal(5, 1, (n - n // 2, dim))])
    x[:3] += 40.0  # far outliers
    if dupes:
        x[-dupes:] = x[-1]  # a run of identical points
    return [(upload, i, [float(v) for v in row]) for i, row in enumerate(x)], x


@pytest.fixture(scope="module")
def cloud(spark):
    rng = np.random.default_rng(7)
    rows_a, xa = _cloud(rng, 300, 4, 1, dupes=25)
    rows_b, xb = _cloud(rng, 120, 4, 2)
    df = spark.createDataFrame(rows_a + rows_b, "upload_id long, row_index long, x array<double>")
    return df, {1: xa, 2: xb}


def _brute_knn(x, k):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(2))
    np.fill_diagonal(d, np.inf)
    idx = np.arange(len(x))
    order = np.array([np.lexsort((idx, np.round(d[i], 9)))[:k] for i in range(len(x))])
    return d, order


def test_lof_matches_brute_force(spark, cloud):
    df, xs = cloud
    cols = ["a", "b", "c", "d"]
    feats = df.select("upload_id", "row_index", *[F.get("x", i).alias(c) for i, c in enumerate(cols)])
    got = detectors.local_outlier_factor(feats, cols).toPandas()
    for upload, x in xs.items():
        k = max(2, min(20, len(x) - 1))
        d, order = _brute_knn(x, k)
        kd = np.array([d[i, order[i, -1]] for i in range(len(x))])
        reach = np.array([np.maximum(kd[order[i]], d[i, order[i]]) for i in range(len(x))])
        lrd = 1.0 / (reach.mean(1) + 1e-10)
        lof = np.array([lrd[order[i]].mean() / lrd[i] for i in range(len(x))])
        g = got[got.upload_id == upload].sort_values("row_index")
        # Many identical points give huge values, so compare on a log scale.
        assert np.allclose(np.log(g.lof_raw.to_numpy()), np.log(lof), atol=1e-6)
        p95 = np.percentile(lof, 95)
        differ = g.lof_flag.to_numpy() != (lof > p95)
        assert np.allclose(lof[differ], p95, rtol=1e-9)


def test_dbscan_noise_matches_definition(spark, cloud):
    df, xs = cloud
    cols = ["a", "b", "c", "d"]
    feats = df.select("upload_id", "row_index", *[F.get("x", i).alias(c) for i, c in enumerate(cols)])
    got = detectors.dbscan_noise(feats, cols).toPandas()
    for upload, x in xs.items():
        z = (x - x.mean(0)) / np.where(x.std(0) == 0, 1, x.std(0))
        d = np.sqrt(((z[:, None, :] - z[None, :, :]) ** 2).sum(2))
        d5 = np.sort(d, 1)[:, 4]
        eps = max(0.3, np.percentile(d5, 90))
        core = (d <= eps).sum(1) >= 5
        noise = ~core & ~((d <= eps) & core[None, :]).any(1)
        g = got[got.upload_id == upload].sort_values("row_index")
        assert np.isclose(g.eps.iloc[0], eps)
        assert np.array_equal(g.dbscan_noise.to_numpy() == 1, noise)


def test_positions_follow_total_order(spark):
    rows = [(u, i, float((i * 7919) % 13)) for u in (1, 2) for i in range(200)]
    df = spark.createDataFrame(rows, "u long, i long, s double").repartition(7)
    got = positions_within(df, ["u"], [F.desc("s"), F.asc("i")]).toPandas()
    for u, g in got.groupby("u"):
        want = g.sort_values(["s", "i"], ascending=[False, True]).i.to_numpy()
        assert np.array_equal(g.sort_values("position").i.to_numpy(), want)
        assert list(g.sort_values("position").position) == list(range(1, 201))


def test_seeded_sample_ignores_row_order(spark):
    rows = [(1, i) for i in range(500)] + [(2, i) for i in range(30)]
    a = spark.createDataFrame(rows, "upload_id long, row_index long")
    b = spark.createDataFrame(list(reversed(rows)), "upload_id long, row_index long").repartition(5)

    def pick(df, seed):
        return sorted(tuple(r) for r in detectors.seeded_sample(df, 100, seed).collect())

    assert pick(a, 42) == pick(b, 42)
    assert len([r for r in pick(a, 42) if r[0] == 2]) == 30
    assert pick(a, 42) != pick(a, 43)


def test_logistic_reaches_the_penalised_optimum(spark):
    rng = np.random.default_rng(11)
    n, dim = 400, 3
    x = rng.normal(size=(n, dim))
    y = (x @ np.array([1.5, -2.0, 0.5]) + rng.normal(size=n) > 0.8).astype(float)
    rows = [(1, i, [*map(float, x[i]), 1.0], int(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "upload_id long, row_index long, z array<double>, label int")
    beta = np.array(reviewer.fit_logistic(df).first()["beta"])
    z = np.hstack([x, np.ones((n, 1))])
    w = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))
    s = 1 / (1 + np.exp(-z @ beta))
    grad = z.T @ (w * (s - y)) + np.r_[beta[:-1], 0.0]
    assert np.abs(grad).max() < 1e-6


def test_target_encoding_hand_case(spark):
    # Labels a: 1, 1 and b: 0, 1 give a 9.5/12, b 8.5/12 and an unseen value the prior 0.75.
    rows = [(1, 0, "a", 1), (1, 1, "a", 1), (1, 2, "b", 0), (1, 3, "b", 1), (1, 4, "c", None)]
    df = spark.createDataFrame(rows, "upload_id long, row_index long, task string, label int")
    got = {r.row_index: r.task_enc for r in reviewer.target_encode(df, ["task"]).collect()}
    assert np.isclose(got[0], 9.5 / 12) and np.isclose(got[2], 8.5 / 12) and np.isclose(got[4], 0.75)
