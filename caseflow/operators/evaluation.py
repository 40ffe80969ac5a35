"""Model evaluation on held-out tickets: exact ROC AUC, class report, routing accuracy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_AUC_BUCKETS = 1 << 16


def roc_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """Exact area under the ROC curve, ties counting one half (one row).

    AUC = sum over positives of (negatives scored lower + half the negatives
    scored equal) / (P * N).  Scores are first counted per distinct value;
    the negatives below each value come from a two-level running sum (score
    buckets, then values within a bucket), so no step needs all scores in
    one task.
    """
    s = F.col(score).cast("double")
    per_value = df.groupBy(s.alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"),
        F.count_if(F.col(label) == 0).alias("_neg"),
    )
    lo = per_value.agg(F.min("_s")).scalar()
    hi = per_value.agg(F.max("_s")).scalar()
    span = F.greatest(hi - lo, F.lit(1e-300))
    bucket = F.least(F.floor((F.col("_s") - lo) / span * (_AUC_BUCKETS - 1)), F.lit(_AUC_BUCKETS - 1))
    keyed = per_value.withColumn("_b", bucket.cast("long"))
    per_bucket = keyed.groupBy("_b").agg(F.sum("_neg").alias("_bneg"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("_b", F.coalesce(F.sum("_bneg").over(before), F.lit(0)).alias("_neg_off"))
    within = Window.partitionBy("_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    lower = (keyed.withColumn("_neg_in", F.coalesce(F.sum("_neg").over(within), F.lit(0)))
             .join(offsets, "_b", "inner"))
    credit = F.col("_pos") * (F.col("_neg_off") + F.col("_neg_in") + F.col("_neg") * 0.5)
    agg = lower.agg(
        F.sum("_pos").cast("long").alias("positives"),
        F.sum("_neg").cast("long").alias("negatives"),
        F.sum(credit).alias("_credit"),
    )
    return agg.select(
        F.coalesce(F.col("positives"), F.lit(0)).alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).alias("negatives"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_credit") / (F.col("positives") * F.col("negatives"))).alias("auc"),
    )


REPORT_ROWS = (("Met SLA", 0), ("Breached SLA", 1))
REPORT_SCHEMA = T.StructType([T.StructField("metric", T.StringType()), T.StructField("value", T.DoubleType())])


def classification_report(df: DataFrame, label: str, pred: str) -> DataFrame:
    """Precision, recall, F1 and support per class, plus accuracy, macro and weighted averages.

    One aggregation counts the confusion matrix; the report rows are
    projections of that single row.  An undefined ratio is 0.
    """
    y, p = F.col(label), F.col(pred)
    counts = df.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if((y == k) & (p == k)).alias(f"tp{k}") for _, k in REPORT_ROWS],
        *[F.count_if(p == k).alias(f"pp{k}") for _, k in REPORT_ROWS],
        *[F.count_if(y == k).alias(f"sup{k}") for _, k in REPORT_ROWS],
    )

    def ratio(a, b):
        return F.coalesce(F.try_divide(F.col(a) if isinstance(a, str) else a,
                                       F.col(b) if isinstance(b, str) else b), F.lit(0.0)).cast("double")

    cls = []
    for name, k in REPORT_ROWS:
        prec = ratio(f"tp{k}", f"pp{k}")
        rec = ratio(f"tp{k}", f"sup{k}")
        cls.append((name, prec, rec, F.col(f"sup{k}")))
    with_f1 = counts.select(
        "*",
        *[c[1].alias(f"p{i}") for i, c in enumerate(cls)],
        *[c[2].alias(f"r{i}") for i, c in enumerate(cls)],
    )
    with_f1 = with_f1.select(
        "*",
        *[ratio(2 * F.col(f"p{i}") * F.col(f"r{i}"), F.col(f"p{i}") + F.col(f"r{i}")).alias(f"f{i}")
          for i in range(len(cls))],
    )
    def row(name, precision, recall, f1, support):
        return F.struct(F.lit(name).alias("row"), precision.alias("precision"), recall.alias("recall"), f1.alias("f1"),
                        support.cast("long").alias("support"))

    n, total, none = len(cls), F.col("total"), F.lit(None).cast("double")
    rows = [row(name, F.col(f"p{i}"), F.col(f"r{i}"), F.col(f"f{i}"), sup) for i, (name, _, _, sup) in enumerate(cls)]
    rows.append(row("accuracy", none, none, ratio(sum(F.col(f"tp{k}") for _, k in REPORT_ROWS), total), total))
    rows.append(row("macro avg", *[sum(F.col(f"{m}{i}") for i in range(n)) / n for m in ("p", "r", "f")], total))
    rows.append(row("weighted avg", *[ratio(sum(F.col(f"{m}{i}") * F.col(f"sup{k}") for i, (_, k) in enumerate(REPORT_ROWS)), total)
                                      for m in ("p", "r", "f")], total))
    return with_f1.select(F.inline(F.array(*rows)))


def routing_accuracy(df: DataFrame, pred: str, label: str) -> DataFrame:
    """Rows, correct recommendations and top-1 accuracy (one row)."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(pred) == F.col(label)).alias("correct"),
    ).select("rows", "correct", F.try_divide(F.col("correct"), F.col("rows")).alias("accuracy"))


def _metrics(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """One (metric, value) row per entry of ``values`` for each row of ``df``."""
    pairs = [F.struct(F.lit(k).alias("metric"), v.cast("double").alias("value")) for k, v in values.items()]
    return df.select(F.inline(F.array(*pairs)))


def evaluation_report(split: DataFrame, roc: DataFrame, report: DataFrame, routing_groups: DataFrame,
                      routing: DataFrame) -> DataFrame:
    """Metric rows: split sizes and share, AUC, class report, routing teams, routing rows and accuracy.

    Every input is aggregated once; its figures become rows afterwards.
    """
    train, test = (F.count_if(F.col("split") == side).alias(side) for side in ("train", "test"))
    sizes = _metrics(split.agg(train, test, F.count(F.lit(1)).alias("n")), {
        "train_rows": F.col("train"), "test_rows": F.col("test"), "train_share": F.try_divide("train", "n")})
    name = F.regexp_replace(F.lower("row"), " ", "_")
    measures = [F.struct(F.concat(name, F.lit(f"_{m}")).alias("metric"), F.col(m).cast("double").alias("value"))
                for m in ("precision", "recall", "f1", "support")]
    return (sizes.unionByName(_metrics(roc, {"roc_auc": F.col("auc")}))
            .unionByName(report.select(F.inline(F.array(*measures))).filter(F.col("value").isNotNull()))
            .unionByName(_metrics(routing_groups.agg(F.count(F.lit(1)).alias("n")), {"routing_groups": F.col("n")}))
            .unionByName(_metrics(routing, {"routing_test_rows": F.col("rows"), "routing_accuracy": F.col("accuracy")})))
