import numpy as np
from pyspark.sql import functions as F

from hourscope.llm.nearest import nearest_neighbours


def plain(rows, k):
    """Every pair of sound vectors compared in double precision."""
    sound = {i: np.array(v, np.float64) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and np.any(v)}
    out = {}
    for q in (i for i in sound if i % 5 == 0):
        scores = sorted((-float((sound[q] * v).sum()), i) for i, v in sound.items() if i != q and len(v) == len(sound[q]))[:k]
        out[q] = [(i, -s) for s, i in scores]
    return out


def test_results_are_near_those_of_all_comparisons(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((20, 48))
    rows = [(i, [float(x) for x in np.float32(centres[i % 20] + rng.standard_normal(48) * rng.choice([0.05, 0.5]))]) for i in range(3000)]
    rows += [(3000 + i, rows[5][1]) for i in range(60)]  # ties
    rows += [(4000, None), (4005, []), (4010, [0.0] * 48), (4015, [float("nan")] * 48), (4020, [None] * 48), (4025, [float("inf")] * 48),
             (None, rows[0][1]), (4030, [1.0, 2.0]), (4035, [2.0, 1.0]), rows[7]]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 5 == 0, k=10)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(got[r.query_id])
    want = plain(rows, 10)
    assert set(got) == set(want)
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.97 * sum(map(len, want.values()))
    scores = {i: np.array(v) for i, v in rows[:3060]}
    for q, near in got.items():
        assert near == sorted(near, key=lambda x: (-x[1], x[0])) and len(near) == len(want[q])
        if q < 4000:
            assert all(abs(float((scores[q] * scores[i]).sum()) - s) < 1e-9 for i, s in near)


def test_the_last_neighbour_may_be_far_behind_the_others(spark):
    rng = np.random.default_rng(5)
    near = np.eye(64)[0] + 0.001 * rng.standard_normal((10, 64))
    far = rng.standard_normal((400, 64)) * (np.arange(64) > 0) / 8 + 0.01 * np.eye(64)[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(np.concatenate([near, far]))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    found = nearest_neighbours(table, F.col("vec_id") == 0, k=10).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [i for i, _ in plain(rows, 10)[0]]


def test_empty_table(spark):
    assert nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.col("vec_id") % 5 == 0).count() == 0
