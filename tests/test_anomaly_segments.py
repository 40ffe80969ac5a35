"""Isolation forest and k-means laws on planted data."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from caseflow.operators import anomaly, segments


def _planted(spark):
    # Made-up points for the test: 970 near the origin and 30 far away.
    rng = np.random.default_rng(7)
    near = rng.normal(0, 1, size=(970, 5))
    far = rng.normal(0, 1, size=(30, 5)) + rng.choice([-1, 1], size=(30, 5)) * 12
    rows = [(f"N{i:04d}", *map(float, p)) for i, p in enumerate(near)]
    rows += [(f"F{i:04d}", *map(float, p)) for i, p in enumerate(far)]
    return spark.createDataFrame(rows, "number string, a double, b double, c double, d double, e double")


def test_isolation_forest_flags_planted_outliers(spark):
    z = _planted(spark)
    scores = anomaly.isolation_scores(z, ["a", "b", "c", "d", "e"])
    flags = anomaly.flag_outliers(scores).collect()
    assert len(flags) == 1000
    flagged = {r["number"] for r in flags if r["is_pathological"] == 1}
    assert len({n for n in flagged if n.startswith("F")}) >= 27
    assert all(0 < r["anomaly_score"] <= 1 for r in flags)


def test_standardize_constant_column(spark):
    df = spark.createDataFrame([("A", 1.0, None), ("B", 1.0, 3.0), ("C", 1.0, 5.0)], "number string, x double, y double")
    rows = {r["number"]: r for r in anomaly.standardize(df, ["x", "y"]).collect()}
    assert all(r["z_x"] == 0.0 for r in rows.values())
    ys = [0.0, 3.0, 5.0]
    mean, dev = np.mean(ys), np.std(ys)
    assert abs(rows["A"]["z_y"] - (0.0 - mean) / dev) < 1e-12


def test_kmeans_recovers_blobs_and_is_stable(spark):
    # Made-up workload rows for the test: three well-separated blobs.
    rng = np.random.default_rng(3)
    rows = []
    for b, center in enumerate([(0, 0, 0), (50, 20, 0), (0, 40, 400)]):
        for i in range(100):
            p = np.array(center) + rng.normal(0, 1, 3)
            rows.append((f"B{b}-{i:03d}", float(p[0]), int(abs(p[1])), float(abs(p[2]))))
    store = spark.createDataFrame(rows, "number string, resolution_time_hrs double, total_handoffs long, "
                                        "total_wait_hours double")
    out = {r["number"]: r["workload_cluster"] for r in segments.workload_clusters(store).collect()}
    assert set(out.values()) == {0, 1, 2}
    for b in range(3):
        assert len({c for n, c in out.items() if n.startswith(f"B{b}-")}) == 1
    z = anomaly.standardize(store, segments.CLUSTER_FEATURES).collect()
    zs = {r["number"]: np.array([r[f"z_{c}"] for c in segments.CLUSTER_FEATURES]) for r in z}
    cents = {k: np.mean([zs[n] for n, c in out.items() if c == k], axis=0) for k in range(3)}
    for n, c in out.items():
        d = {k: float(np.sum((zs[n] - v) ** 2)) for k, v in cents.items()}
        assert d[c] <= min(d.values()) * (1 + 1e-9) + 1e-12
