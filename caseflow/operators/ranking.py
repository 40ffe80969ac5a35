"""Exact global ranks without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one
task.  Instead, rows are grouped into *buckets* whose order agrees with the
full order (for example ranges of ids, or the minute of a timestamp).  Bucket sizes, one row per bucket, give each bucket its offset
by a running sum; ``row_number()`` then runs within each bucket in parallel.
The bucket table is bounded by the number of buckets, not by the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions import count_at_most


def two_level_rank(df: DataFrame, name: str, buckets: list[tuple[Column, bool]],
                   order: list[Column]) -> DataFrame:
    """Add a 1-based rank ``name`` by ``order``.

    ``buckets`` are ``(expression, ascending)`` pairs such that sorting by
    them sorts rows consistently with ``order``; the expressions must be
    non-null.
    """
    keys = [f"_bk{i}" for i in range(len(buckets))]
    keyed = df.select("*", *[b.alias(k) for (b, _), k in zip(buckets, keys)])
    sizes = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_bsize"))
    bucket_order = [F.col(k).asc() if asc else F.col(k).desc() for (_, asc), k in zip(buckets, keys)]
    before = Window.orderBy(*bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, F.coalesce(F.sum("_bsize").over(before), F.lit(0)).alias("_boff"))
    within = Window.partitionBy(*keys).orderBy(*order)
    return (
        keyed.withColumn("_brn", F.row_number().over(within))
        .join(offsets, keys, "inner")
        .withColumn(name, (F.col("_boff") + F.col("_brn")).cast("long"))
        .drop(*keys, "_boff", "_brn")
    )


def range_bucket(df: DataFrame, col: str, sample: int = 10_000) -> Column:
    """Order-preserving buckets of about equal size for the text column ``col`` of ``df`` (null: the first one).

    Every tenth id of a seeded sample begins a bucket, so neither the length
    nor the shape of the ids matters.  Only the sample reaches the driver.
    """
    ids = df.select(col).where(F.col(col).isNotNull())
    picked = sorted(r[0] for r in ids.orderBy(F.xxhash64(col, F.lit("bounds")), col).limit(sample).collect())
    return count_at_most(F.col(col), F.lit(picked[10::10]) if len(picked) > 10 else F.array().cast("array<string>"))


def _kth_smallest(df: DataFrame, col: str, k: int, buckets: int = 1 << 14) -> float:
    """The value at 0-based rank ``k`` of a numeric column (nulls ignored), exactly.

    Each pass counts the remaining values in equal-width buckets of their
    range (a table of at most ``buckets`` rows) and keeps only the bucket that
    holds rank ``k``, until a single value is left.
    """
    values = df.select(F.col(col).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    while True:
        lo, hi = values.agg(F.min("_v"), F.max("_v")).first()
        if lo == hi:
            return float(lo)
        bucket = F.least(F.floor((F.col("_v") - F.lit(lo)) / F.lit(hi - lo) * F.lit(buckets)), F.lit(buckets - 1)).cast("long")
        for held, n in sorted(map(tuple, values.groupBy(bucket.alias("_b")).agg(F.count(F.lit(1))).collect())):
            if k < n:
                values = values.filter(bucket == F.lit(held))
                break
            k -= n


def exact_percentile(df: DataFrame, col: str, q: float) -> float | None:
    """Exact percentile with linear interpolation between ranks (position ``q * (n - 1)``).

    Only bucket counts reach the driver, so the column can be far larger than driver memory.
    """
    n = df.filter(F.col(col).isNotNull()).count()
    if n == 0:
        return None
    pos = q * (n - 1)
    k = int(pos // 1)
    frac = pos - k
    lower = _kth_smallest(df, col, k)
    if frac == 0:
        return lower
    value = F.col(col).cast("double")
    up_to, above = df.agg(F.count_if(value <= lower), F.min(F.when(value > lower, value))).first()
    upper = lower if up_to > k + 1 else above
    return lower + (upper - lower) * frac
