"""Model laws on the sample tables: valid risks, equal inputs give equal outputs, reloads agree,
and both models beat trivial baselines."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from caseflow.config import DEFAULT_CONFIG
from caseflow.operators import evaluation, features
from caseflow.operators.models import fit_breach_model, fit_routing_model, load_model, predict_breach, recommend_group
from caseflow.plans import queries as Q
from caseflow.plans.run import CaseflowRun

INPUTS = ["open_hour", "open_dayofweek", *features.INTAKE_TEXT_FEATURES, *features.FLAG_FEATURES]


def test_encoders_know_the_categories_of_all_training_tickets(spark):
    n = F.col("id")
    train = spark.range(400).select(
        F.format_string("INC%04d", n).alias("number"), (n % 24).alias("open_hour"), (n % 7).alias("open_dayofweek"),
        F.format_string("Category %02d", F.least(n, F.lit(30))).alias("category"),
        *[F.lit("x").alias(c) for c in features.INTAKE_TEXT_FEATURES[1:]], *[F.lit(0).alias(c) for c in features.FLAG_FEATURES],
        (n % 2).alias("is_breached"), F.format_string("Group %d", n % 2).alias("final_resolving_group"))
    cfg = replace(DEFAULT_CONFIG, max_training_rows=100, breach_rounds=1, routing_rounds=1)
    for fit in (fit_breach_model, fit_routing_model):
        encoders = PipelineModel(stages=fit(train, cfg).stages[:2])
        codes = encoders.transform(train).select("category", "_category_code").distinct().collect()
        assert sorted((r[0], r[1]) for r in codes) == [(f"Category {i:02d}", i) for i in range(31)]


def test_breach_model_laws(spark, sf01):
    scored = Q.train_breach_model(spark, sf01)
    rows = scored.collect()
    assert rows and all(0.0 <= r["predicted_breach_risk"] <= 1.0 for r in rows)
    assert all(r["predicted_breach_flag"] == int(r["predicted_breach_risk"] >= 0.5) for r in rows)
    run = CaseflowRun(spark, sf01)
    test = run.model_inputs().filter("split = 'test'")
    again = predict_breach(load_model(run.path("breach_model")), test).select("number", "predicted_breach_risk")
    joined = scored.join(again.withColumnRenamed("predicted_breach_risk", "again"), "number")
    assert joined.filter(F.abs(F.col("predicted_breach_risk") - F.col("again")) > 1e-12).count() == 0
    per_input = (run.breach_scores().groupBy(*INPUTS)
                 .agg(F.count_distinct("predicted_breach_risk").alias("n")).filter("n > 1"))
    assert per_input.count() == 0
    auc = evaluation.roc_auc(scored, "is_breached", "predicted_breach_risk").first()["auc"]
    assert auc > 0.55


def test_routing_model_laws(spark, sf01):
    run = CaseflowRun(spark, sf01)
    routed = Q.train_routing_model(spark, sf01)
    teams = [r["final_resolving_group"] for r in features.routing_teams(run.cases(), run.split()).collect()]
    rows = routed.collect()
    assert rows and all(r["recommended_group"] in teams for r in rows)
    test = run.model_inputs().filter("split = 'test'")
    again = recommend_group(load_model(run.path("routing_model")), test).select("number", "recommended_group")
    assert routed.select("number", "recommended_group").subtract(again).count() == 0
    on_teams = routed.filter(F.col("final_resolving_group").isin(teams))
    accuracy = on_teams.filter(F.col("final_resolving_group") == F.col("recommended_group")).count() / on_teams.count()
    majority = teams[0]
    baseline = on_teams.filter(F.col("final_resolving_group") == majority).count() / on_teams.count()
    assert accuracy > baseline
