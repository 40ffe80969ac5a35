"""Running breach risk: only the past counts, slices change nothing, the risk gets better as a ticket goes on."""

from dataclasses import replace

from pyspark.sql import functions as F

from caseflow.config import DEFAULT_CONFIG
from caseflow.operators import evaluation
from caseflow.operators.history import known_so_far
from caseflow.operators.models import load_model, predict_breach
from caseflow.operators.traces import ordered_steps, step_features
from caseflow.plans import queries as Q
from caseflow.plans.run import CaseflowRun


def _known(events, cfg=DEFAULT_CONFIG):
    return known_so_far(step_features(ordered_steps(events, cfg), cfg), events, cfg)


def test_slices_change_nothing_and_later_steps_do_not_matter(spark, odd):
    run = CaseflowRun(spark, odd)
    events = run.events()
    known = _known(events).withColumn("wait_hours_so_far", F.round("wait_hours_so_far", 6)).collect()
    assert len(known) == events.count()
    short = _known(events, replace(DEFAULT_CONFIG, max_rows_per_trace_slice=3))
    assert sorted(map(str, short.withColumn("wait_hours_so_far", F.round("wait_hours_so_far", 6)).collect())) == sorted(map(str, known))

    steps = ordered_steps(events).select("number", "sys_mod_count", "step")
    last = steps.groupBy("number").agg(F.max_by("sys_mod_count", "step").alias("sys_mod_count")).where("number is not null")
    cut = _known(events.join(last, ["number", "sys_mod_count"], "left_anti"))
    earlier = cut.select("number", "step").join(_known(events), ["number", "step"]).select(*cut.columns)
    assert cut.count() > 0 and cut.exceptAll(earlier).isEmpty()


def test_plain_recomputation(spark):
    rows = [("A", 1, "New", "G1", "2020-01-01 08:00", None), ("A", 2, "Awaiting Vendor", "G2", "2020-01-01 10:00", "c"),
            ("A", 3, "Active", "G1", "2020-01-01 15:00", "d"), ("A", 4, "Active", None, None, None)]
    cfg = DEFAULT_CONFIG
    events = spark.createDataFrame(rows, "number string, sys_mod_count long, incident_state string, assignment_group string, at string, category string").select(
        "number", "sys_mod_count", "incident_state", "assignment_group", "category", F.lit(None).cast("string").alias("assigned_to"),
        F.col("at").cast("timestamp_ntz").alias("sys_updated_at"), F.lit("2020-01-01 07:00").cast("timestamp_ntz").alias("opened_at"),
        *[F.lit(None).cast("string").alias(c) for c in cfg.category_cols[1:]], *[(F.col("sys_mod_count") == 2).cast("int").alias(c) for c in cfg.flag_cols])
    got = _known(events).orderBy("step").select("category", "assignment_group", "age_hours", "handoffs_so_far", "returns_so_far", "wait_hours_so_far", "has_rfc")
    assert [tuple(r) for r in got.collect()] == [
        ("Unknown", "G1", 1.0, 0, 0, 0.0, 0), ("c", "G2", 3.0, 1, 0, 0.0, 1), ("c", "G1", 8.0, 2, 1, 5.0, 1), ("c", "Unknown", -1.0, 2, 1, 5.0, 1)]


def test_running_risk_laws(spark, sf01):
    risks = Q.running_breach_risk(spark, sf01)
    run = CaseflowRun(spark, sf01)
    test = run.history().where("split = 'test'")
    assert risks.count() == test.count() == run.traces().join(run.split().where("split = 'test'"), "number").count() > 0
    assert risks.where("predicted_breach_risk between 0 and 1").count() == risks.count()
    again = predict_breach(load_model(run.path("running_risk_model")), test).select(*risks.columns)
    assert risks.exceptAll(again).isEmpty()
    ends = risks.groupBy("number", "is_breached").agg(*[f("predicted_breach_risk", "step").alias(n) for f, n in ((F.min_by, "first"), (F.max_by, "last"))])
    first, last = (evaluation.roc_auc(ends, "is_breached", c).first()["auc"] for c in ("first", "last"))
    assert last > first > 0.5
