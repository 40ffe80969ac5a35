"""Workload segments: k-means on standardized resolution hours, handoffs and waiting hours.

All seeded starts share each pass over the cached z-scores: a task adds up its
tickets for the centers of every start, and only these sums reach the driver.
After a few passes the cheapest start goes on alone until it is stable: every
ticket then sits in the cluster whose member mean is nearest.  The first centers
come from a bounded sample of tickets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.config import DEFAULT_CONFIG, CaseflowConfig
from caseflow.functions import round_half_even
from caseflow.operators.anomaly import standardize

CLUSTER_FEATURES = ("resolution_time_hrs", "total_handoffs", "total_wait_hours")


def _nearest(zcols: list[str], centers: list[list[float]]) -> Column:
    """Index of the nearest center (squared Euclidean), ties to the lowest index."""
    dists = [sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(zcols, ctr)) for ctr in centers]
    best = F.lit(0)
    best_d = dists[0]
    for i, d in enumerate(dists[1:], start=1):
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return best


def _first_centers(sample: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k points of the sample that lie far apart (k-means++), moved to the middle of their surroundings."""
    centers = sample[rng.integers(len(sample), size=1)]
    while len(centers) < k:
        far = ((sample[:, None] - centers) ** 2).sum(axis=2).min(axis=1)
        weights = far / far.sum() if far.any() else None
        centers = np.vstack([centers, sample[rng.choice(len(sample), p=weights)]])
    for _ in range(20):
        near = ((sample[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
        centers = np.array([sample[near == c].mean(axis=0) if (near == c).any() else centers[c] for c in range(k)])
    return centers


def _moved_centers(points: DataFrame, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One pass over the points for all starts: the mean of the points nearest to each center, and each start's cost.

    ``centers`` has the shape (starts, k, dimensions).  A center without points
    moves to the point that lies farthest from its own.
    """
    starts, k, dims = centers.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, farthest = np.zeros((starts, k, dims + 2)), np.zeros((starts, dims + 1))
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            for s in range(starts if len(x) else 0):
                squares = sum((x[:, None, j] - centers[s, :, j]) ** 2 for j in range(dims))
                near, cost = squares.argmin(axis=1), squares.min(axis=1)
                for j, values in enumerate([*x.T, np.ones(len(x)), cost]):
                    sums[s, :, j] += np.bincount(near, values, k)
                i = cost.argmax()
                if cost[i] > farthest[s, 0]:
                    farthest[s] = cost[i], *x[i]
        yield pa.record_batch([pa.array([sums.tobytes()]), pa.array([farthest.tobytes()])], ["sums", "farthest"])

    parts = points.mapInArrow(add_up, "sums binary, farthest binary").collect()
    sums = sum(np.frombuffer(p.sums).reshape(starts, k, dims + 2) for p in parts)
    farthest = np.array([np.frombuffer(p.farthest).reshape(starts, dims + 1) for p in parts])
    moved = centers.copy()
    for s in range(starts):
        cost, *point = farthest[farthest[:, s, 0].argmax(), s]
        empty = sums[s, :, dims] == 0
        moved[s, ~empty] = sums[s, ~empty, :dims] / sums[s, ~empty, dims:dims + 1]
        if empty.any() and cost > 0:
            moved[s, empty.argmax()] = point
    return moved, sums[:, :, dims + 1].sum(axis=1)


def workload_clusters(store: DataFrame, cfg: CaseflowConfig = DEFAULT_CONFIG, key: str = "number",
                      shared_passes: int = 5, max_passes: int = 1000) -> DataFrame:
    """Cluster id in ``0..k-1`` per ticket."""
    z = standardize(store, CLUSTER_FEATURES, key).persist()
    zcols = [f"z_{c}" for c in CLUSTER_FEATURES]
    try:
        points = z.select(*zcols)
        share = min(1.0, cfg.cluster_sample / max(1, z.count()))
        draw = F.pmod(F.xxhash64(F.col(key), F.lit(cfg.seed)), F.lit(2**31)) / F.lit(float(2**31))
        sample = np.array(z.where(draw < share).select(*zcols).collect() or points.take(1) or [[0.0] * len(zcols)])
        centers = np.array([_first_centers(sample, cfg.clusters, np.random.default_rng(cfg.seed + i)) for i in range(cfg.cluster_restarts)])
        for _ in range(shared_passes):
            centers, costs = _moved_centers(points, centers)
        best = centers[[costs.argmin()]]
        for _ in range(max_passes):
            # Stable once no ticket changes its cluster; means may differ in their last bits for ever.
            before, (best, _) = best, _moved_centers(points, best)
            if np.abs(best - before).max() <= 1e-12 * (1 + np.abs(best).max()):
                break
        else:
            raise RuntimeError(f"clusters still change after {max_passes} passes")
        # Numbered by their centers, so ids don't depend on the start that won.
        order = sorted(best[0].tolist())
        return z.select(key, _nearest(zcols, order).cast("int").alias("workload_cluster")).checkpoint(eager=True)
    finally:
        z.unpersist()


def cluster_profile(df: DataFrame) -> DataFrame:
    """Tickets and mean raw resolution hours, handoffs and waiting hours per cluster, to 1 place."""
    return df.groupBy("workload_cluster").agg(
        F.count(F.lit(1)).alias("tickets"),
        round_half_even(F.avg("resolution_time_hrs"), 1).alias("avg_resolution_hrs"),
        round_half_even(F.avg("total_handoffs"), 1).alias("avg_handoffs"),
        round_half_even(F.avg("total_wait_hours"), 1).alias("avg_wait_hours"),
    )
