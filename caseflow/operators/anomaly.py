"""Outlier detection over workload features: z-scores, an isolation forest, flags and audits.

The isolation forest follows Liu, Ting and Zhou, *Isolation Forest* (ICDM
2008): each tree isolates a random sample of at most 256 tickets by random
axis-parallel splits, and a ticket's anomaly score is
``2 ** (-mean path length / c(sample size))``.

Distribution: the training pool is the ``trees * sample`` tickets with the
smallest seeded hash of their id, a per-task top-k that ignores
partitioning and is bounded by construction (25,600 rows by default).  The
forest is fitted on that pool in one pandas task, and the fitted forest (at
most ``trees * 511`` nodes) is broadcast to score every ticket in Arrow
batches.  No ticket is ever removed.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.config import DEFAULT_CONFIG, CaseflowConfig
from caseflow.operators.ranking import exact_percentile

WORKLOAD_FEATURES = ("resolution_time_hrs", "total_events", "total_handoffs", "total_wait_hours",
                     "ping_pong_count")


def standardize(df: DataFrame, cols, key: str = "number", prefix: str = "z_") -> DataFrame:
    """Z-scores with the population deviation; nulls count as 0 and a constant column scores 0."""
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols}
    stats = df.agg(*[F.avg(v).alias(f"m_{c}") for c, v in filled.items()],
                   *[F.stddev_pop(v).alias(f"s_{c}") for c, v in filled.items()])
    out = [F.col(key)]
    for c, v in filled.items():
        mean = stats.select(f"m_{c}").scalar()
        dev = stats.select(f"s_{c}").scalar()
        out.append(F.when(dev > 0, (v - mean) / dev).otherwise(F.lit(0.0)).alias(f"{prefix}{c}"))
    return df.select(*out)


def standardize_features(store: DataFrame, cols=WORKLOAD_FEATURES) -> DataFrame:
    """Z-scores of the five workload features per ticket."""
    return standardize(store, cols)


# ---- isolation forest --------------------------------------------------------------
FOREST_SCHEMA = T.StructType([
    T.StructField("tree", T.IntegerType()),
    T.StructField("node", T.IntegerType()),
    T.StructField("feature", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("left", T.IntegerType()),
    T.StructField("right", T.IntegerType()),
    T.StructField("size", T.LongType()),
    T.StructField("depth", T.IntegerType()),
])


def average_path(m) -> np.ndarray:
    """Expected path length of an unsuccessful search in a binary tree of ``m`` points."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    big = m > 2
    out[m == 2] = 1.0
    out[big] = 2.0 * (np.log(m[big] - 1.0) + np.euler_gamma) - 2.0 * (m[big] - 1.0) / m[big]
    return out


def _grow(x: np.ndarray, rng: np.random.Generator, max_depth: int, tree: int) -> list[tuple]:
    nodes: list[tuple] = []
    stack = [(np.arange(len(x)), 0, 0)]
    nodes.append(None)
    while stack:
        idx, depth, node = stack.pop()
        pts = x[idx]
        lo, hi = pts.min(axis=0), pts.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if depth >= max_depth or len(idx) <= 1 or usable.size == 0:
            nodes[node] = (tree, node, -1, 0.0, -1, -1, len(idx), depth)
            continue
        f = int(rng.choice(usable))
        thr = float(rng.uniform(lo[f], hi[f]))
        go_left = pts[:, f] < thr
        left, right = len(nodes), len(nodes) + 1
        nodes.extend([None, None])
        nodes[node] = (tree, node, f, thr, left, right, len(idx), depth)
        stack.append((idx[go_left], depth + 1, left))
        stack.append((idx[~go_left], depth + 1, right))
    return nodes


def fit_tree(points: pd.DataFrame, features: list[str], sample: int, seed: int) -> pd.DataFrame:
    """Grow one isolation tree on the ``sample`` points of lowest hash; returns its node table."""
    tree = int(points["tree"].iloc[0])
    x = points.sort_values(["_h", *features])[:sample][features].to_numpy(dtype=float)
    max_depth = int(math.ceil(math.log2(max(len(x), 2))))
    return pd.DataFrame(_grow(x, np.random.default_rng([seed, tree]), max_depth, tree), columns=FOREST_SCHEMA.names)


def forest_arrays(forest: pd.DataFrame) -> list[tuple[np.ndarray, ...]]:
    """Per-tree node arrays (feature, threshold, left, right, size, depth), indexed by node id."""
    out = []
    for _, nodes in forest.sort_values(["tree", "node"]).groupby("tree", sort=True):
        out.append(tuple(nodes[c].to_numpy() for c in ("feature", "threshold", "left", "right", "size", "depth")))
    return out


def path_lengths(trees: list[tuple[np.ndarray, ...]], x: np.ndarray) -> np.ndarray:
    """Mean path length of each point over the fitted trees, vectorised over the points."""
    total = np.zeros(len(x))
    for feat, thr, left, right, size, depth in trees:
        at = np.zeros(len(x), dtype=int)
        active = feat[at] >= 0
        while active.any():
            i = np.flatnonzero(active)
            n = at[i]
            go_left = x[i, feat[n]] < thr[n]
            at[i] = np.where(go_left, left[n], right[n])
            active = feat[at] >= 0
        total += depth[at] + average_path(size[at])
    return total / max(len(trees), 1)


def isolation_scores(z: DataFrame, features: list[str], cfg: CaseflowConfig = DEFAULT_CONFIG,
                     key: str = "number") -> DataFrame:
    """Anomaly score in (0, 1] per row; higher means easier to isolate.

    The fitting and scoring functions travel with the tasks by value, so
    executors need only NumPy and pandas, not this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    trees, sample, seed = cfg.forest_trees, cfg.forest_sample, cfg.seed
    rows = z.count()
    # Each tree draws its own points by hash: twice as many as it needs, of which it keeps the lowest.
    span = 2**31
    draw = lambda tree: F.pmod(F.xxhash64(F.col(key), tree, F.lit(seed)), F.lit(span))
    chosen = F.filter(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: draw(t) < int(span * min(1.0, 2 * sample / max(rows, 1))))
    drawn = z.select(key, *features, F.explode(chosen).alias("tree")).withColumn("_h", draw(F.col("tree")))
    forest_pdf = drawn.groupBy("tree").applyInPandas(lambda pdf: fit_tree(pdf, features, sample, seed), FOREST_SCHEMA).toPandas()
    psi = min(sample, rows)
    norm = float(average_path(np.array([psi]))[0]) or 1.0
    forest_b = z.sparkSession.sparkContext.broadcast(forest_pdf)

    def score(batches):
        forest = forest_arrays(forest_b.value)
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=float)
            paths = path_lengths(forest, x) if len(x) else np.zeros(0)
            yield pd.DataFrame({key: pdf[key], "anomaly_score": np.power(2.0, -paths / norm)})

    schema = T.StructType([T.StructField(key, T.StringType()), T.StructField("anomaly_score", T.DoubleType())])
    return z.select(key, *features).mapInPandas(score, schema)


def flag_outliers(scored: DataFrame, score_col: str = "anomaly_score",
                  cfg: CaseflowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flag scores strictly above the ``1 - contamination`` percentile (linear interpolation)."""
    threshold = exact_percentile(scored, score_col, 1.0 - cfg.contamination)
    t = F.lit(threshold).cast("double")
    return scored.select("*", t.alias("threshold"),
                         F.coalesce((F.col(score_col) > t).cast("int"), F.lit(0)).alias("is_pathological"))


def outlier_audit(store: DataFrame, flags: DataFrame, key: str = "number") -> DataFrame:
    """The flagged tickets with all their feature-store columns."""
    return (store.join(flags.select(key, "is_pathological"), key, "inner")
            .filter(F.col("is_pathological") == 1))


def outlier_contrast(store: DataFrame, flags: DataFrame, key: str = "number") -> DataFrame:
    """Tickets, breach rate and mean resolution hours of flagged versus other tickets."""
    return (store.join(flags.select(key, "is_pathological"), key, "inner")
            .groupBy("is_pathological")
            .agg(F.count(F.lit(1)).alias("tickets"), F.avg("is_breached").alias("breach_rate"),
                 F.avg("resolution_time_hrs").alias("avg_resolution_hrs")))
