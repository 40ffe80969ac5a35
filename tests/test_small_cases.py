"""Hand-checkable boundary cases of bands, rules, ranks, AUC, tiers, explanations and paging."""

from __future__ import annotations

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import functions as F

from caseflow.config import DEFAULT_CONFIG
from caseflow.operators import decisions, evaluation, features, rules
from caseflow.operators.models import _training_sample
from caseflow.operators.ranking import exact_percentile, range_bucket, two_level_rank


def test_handoff_and_wait_bands(spark):
    h = spark.createDataFrame([(v,) for v in (1, 2, 3, 4, 100, 101)], "v long")
    assert [r[0] for r in h.select(rules.handoff_band(F.col("v"))).collect()] == [
        "Handoffs: 0-1", "Handoffs: 2-3", "Handoffs: 2-3", "Handoffs: 4+", "Handoffs: 4+", "nan"]
    w = spark.createDataFrame([(v,) for v in (0.0, 2.0, 2.01, 24.0, 24.01, 10001.0)], "v double")
    assert [r[0] for r in w.select(rules.wait_band(F.col("v"))).collect()] == [
        "Wait: Low (<2h)", "Wait: Low (<2h)", "Wait: Med (2-24h)", "Wait: Med (2-24h)", "Wait: High (>24h)", "nan"]


def _tx(spark, n_total, breaches_total, n_item, b_item):
    rows = []
    for i in range(n_total):
        in_item = i < n_item
        breached = (i < b_item) if in_item else (i - n_item) < (breaches_total - b_item)
        rows.append((f"T{i}", "Cat: A" if in_item else "Cat: B", "Priority: x", "Handoffs: 0-1",
                     "Wait: Low (<2h)", "PingPong: No",
                     rules.BREACHED if breached else rules.MET))
    return spark.createDataFrame(rows, "number string, Category string, Priority string, Handoffs string, "
                                       "WaitTime string, PingPong string, Target string")


def test_rule_thresholds(spark):
    kept = rules.mine_breach_rules(_tx(spark, 200, 80, 50, 30)).filter("Antecedent = 'Cat: A'").collect()
    assert len(kept) == 1
    r = kept[0]
    assert (r["Support"], r["Confidence"], r["Lift"], r["Frequency"]) == (0.15, 0.6, 1.5, 30)
    assert rules.mine_breach_rules(_tx(spark, 200, 80, 49, 30)).filter("Antecedent = 'Cat: A'").count() == 0
    assert rules.mine_breach_rules(_tx(spark, 200, 100, 50, 30)).filter("Antecedent = 'Cat: A'").count() == 0


def test_no_rules_keeps_schema(spark):
    empty = rules.mine_breach_rules(_tx(spark, 20, 5, 10, 2))
    assert empty.count() == 0
    assert empty.columns == rules.RULE_SCHEMA.names


def test_split_sizes(spark):
    store = spark.range(24918).select(F.format_string("INC%010d", "id").alias("number"),
                                      F.expr("timestamp_ntz'2024-01-01 00:00:00' + make_interval(0,0,0,0,0, id % 977)")
                                      .alias("opened_at"))
    split = features.temporal_split(store)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 19934, "test": 4984}
    ranks = [r[0] for r in split.select("split_rank").orderBy("split_rank").collect()]
    assert ranks == list(range(1, 24919))
    worst_train = split.filter("split = 'train'").agg(F.max("opened_at")).first()[0]
    best_test = split.filter("split = 'test'").agg(F.min("opened_at")).first()[0]
    assert worst_train <= best_test


def test_auc_example(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "y int, s double")
    r = evaluation.roc_auc(df, "y", "s").first()
    assert (r["positives"], r["negatives"], r["auc"]) == (2, 2, 0.875)


def test_auc_all_one_class(spark):
    df = spark.createDataFrame([(1, 0.1), (1, 0.5)], "y int, s double")
    assert evaluation.roc_auc(df, "y", "s").first()["auc"] is None


def test_tiers_at_bounds(spark):
    df = spark.createDataFrame([(v,) for v in (0.3999, 0.40, 0.6999, 0.70)], "predicted_breach_risk double")
    got = [r["risk_tier"] for r in decisions.risk_tier(df).collect()]
    assert got == ["LOW RISK", "MEDIUM", "MEDIUM", "HIGH RISK"]


def _rules(spark, antecedents):
    rows = [(i + 1, a, rules.BREACHED, 0.1, 0.625, 2.26, 10) for i, a in enumerate(antecedents)]
    return spark.createDataFrame(rows, rules.RULE_SCHEMA)


def test_rule_match_substring_and_exact(spark):
    cats = spark.createDataFrame([("Category 4",)], "category string")
    r = _rules(spark, ["Cat: Category 42"])
    assert rules.rule_matches(cats, r).first()["Antecedent"] == "Cat: Category 42"
    assert rules.rule_matches(cats, r, match="exact").first()["Antecedent"] is None


def _ticket(spark, risk, category="Category 9"):
    return spark.createDataFrame([("INC1", category, "1 - Critical", risk, "Group 1")],
                                 "number string, category string, priority string, "
                                 "predicted_breach_risk double, recommended_group string")


def test_explanations(spark):
    empty = spark.createDataFrame([], rules.RULE_SCHEMA)
    assert decisions.explain(_ticket(spark, 0.9), empty).first()["queue_reason"] == "Standard ticket characteristics."
    some = _rules(spark, ["Cat: Category 42 AND Wait: High (>24h)"])
    high = decisions.explain(_ticket(spark, 0.9), some).first()
    assert high["queue_reason"] == "High risk pattern: Category 9 with 1 - Critical priority."
    matched = decisions.explain(_ticket(spark, 0.1, "Category 42"), some).first()
    assert matched["queue_reason"] == ("Matches Rule: {Cat: Category 42 AND Wait: High (>24h)} "
                                       "(Historical Confidence: 62%)")
    assert matched["card_reason"] == "Matches Historical Rule: IF {Cat: Category 42 AND Wait: High (>24h)} => SLA Breach"
    assert (matched["rule_confidence"], matched["rule_lift"], matched["rule_matched"]) == ("62.5%", "2.26x", True)


def test_queue_order_and_paging(spark):
    scored = spark.createDataFrame(
        [("INC3", "C", "P", 0.9, "G"), ("INC2", "C", "P", 0.1, "G"), ("INC1", "C", "P", 0.5, "G")],
        "number string, category string, priority string, predicted_breach_risk double, recommended_group string")
    q = decisions.dispatch_queue(scored, spark.createDataFrame([], rules.RULE_SCHEMA))
    assert [r["Risk_Tier"] for r in q.orderBy("queue_rank").collect()] == ["HIGH RISK", "LOW RISK", "MEDIUM"]
    rows = spark.range(100).select(F.format_string("INC%03d", "id").alias("Ticket_ID"),
                                   *[F.lit("x").alias(c) for c in decisions.QUEUE_COLUMNS[2:]])
    page = decisions.queue_page(rows, 50, 49).collect()
    assert page[0]["has_more"] is True and page[0]["total_matches"] == 100
    assert decisions.queue_page(rows, 50, 50).first()["has_more"] is False


def test_training_sample_is_read_by_all_tasks(spark):
    def add_task(batches):
        for b in batches:
            yield pa.record_batch([b.column(0), pa.array([TaskContext.get().partitionId()] * b.num_rows, pa.int64())], ["number", "task"])

    tickets = spark.range(0, 800, 1, 8).select(F.format_string("INC%04d", "id").alias("number"))
    sample = _training_sample(tickets.mapInArrow(add_task, "number string, task long"), DEFAULT_CONFIG)
    assert sample.count() == 800 and sample.select("task").distinct().count() == 8
    assert sample.select(F.spark_partition_id()).distinct().count() == DEFAULT_CONFIG.training_partitions
    sample.unpersist()


def test_two_level_rank_and_percentile(spark):
    df = spark.range(5000).select(F.format_string("K%05d", (F.col("id") * 7919) % 5000).alias("k"),
                                  ((F.col("id") * 31) % 101).cast("double").alias("v"))
    # One overlong id must not change how evenly the others are spread.
    ids = df.select("k").unionByName(df.sparkSession.createDataFrame([("K00017" + "x" * 500,), ("é",)], "k string"))
    ranked = two_level_rank(ids, "r", [(range_bucket(ids, "k", 1000), True)], [F.col("k").asc()])
    got = [r["k"] for r in ranked.orderBy("r").collect()]
    assert got == sorted(got) and len(got) == 5002
    sizes = [r["count"] for r in ids.groupBy(range_bucket(ids, "k", 1000)).count().collect()]
    assert len(sizes) > 50 and max(sizes) < 300
    values = sorted(r["v"] for r in df.collect())
    pos = 0.97 * (len(values) - 1)
    lo = int(pos)
    want = values[lo] + (values[lo + 1] - values[lo]) * (pos - lo)
    assert abs(exact_percentile(df, "v", 0.97) - want) < 1e-12
