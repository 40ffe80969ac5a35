"""Fitting and scoring use all cores, and a scoring stream takes few batches for many files."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from caseflow.config import DEFAULT_CONFIG
from caseflow.operators import candidates, decisions, features
from caseflow.operators.models import _training_sample, fit_breach_model, fit_routing_model
from caseflow.sources import INTAKE_SCHEMA, folder_state
from caseflow.streaming.scoring import read_cards, start_scoring_stream

RULES = "Antecedent string, Consequent string, Support double, Confidence double, Lift double, rank int"


@pytest.fixture(scope="module")
def train(spark):
    n = F.col("id")
    return spark.range(400).select(
        F.format_string("INC%04d", n).alias("number"), (n % 24).alias("open_hour"), (n % 7).alias("open_dayofweek"),
        *[F.format_string("Value %d", n % 3).alias(c) for c in features.INTAKE_TEXT_FEATURES], *[F.lit(0).alias(c) for c in features.FLAG_FEATURES],
        (n % 2).alias("is_breached"), F.format_string("Group %d", n % 2).alias("final_resolving_group"))


@pytest.fixture(scope="module")
def models(train):
    cfg = replace(DEFAULT_CONFIG, breach_rounds=1, routing_rounds=1)
    return fit_breach_model(train, cfg), fit_routing_model(train, cfg)


@pytest.fixture(scope="module")
def requests(spark):
    known = {"request_id": F.col("id"), **{c: F.lit("Value 1") for c in features.INTAKE_TEXT_FEATURES}}
    return spark.range(50).select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in INTAKE_SCHEMA])


def test_many_training_rows_use_all_cores(spark, train):
    cores = spark.sparkContext.defaultParallelism
    for rows_per_task, tasks in ((400, DEFAULT_CONFIG.training_partitions), (10, cores)):
        sample = _training_sample(train, replace(DEFAULT_CONFIG, rows_per_training_task=rows_per_task))
        assert sample.rdd.getNumPartitions() == tasks and sample.count() == 400
        sample.unpersist()


def test_text_only_requests_are_scored_by_all_cores(spark, models, requests, monkeypatch):
    tasks = []
    predict = decisions.predict_breach
    monkeypatch.setattr(decisions, "predict_breach", lambda model, df: tasks.append(df.rdd.getNumPartitions()) or predict(model, df))
    cards = decisions.score_text_only(requests, *models, spark.createDataFrame([], RULES))
    assert cards.count() == 50 and tasks == [spark.sparkContext.defaultParallelism]


def test_scoring_stream_takes_many_small_files_at_once(spark, models, requests, tmp_path):
    requests.repartition(5).write.parquet(f"{tmp_path}/source")
    start_scoring_stream(spark, f"{tmp_path}/source", f"{tmp_path}/cards", f"{tmp_path}/checkpoint", *models, spark.createDataFrame([], RULES)).awaitTermination()
    assert [name for name, _, _ in folder_state(spark, f"{tmp_path}/cards")] == ["batch_id=0"]
    parts = [name for name, _, _ in folder_state(spark, f"{tmp_path}/checkpoint/state/0") if name.isdigit()]
    assert len(parts) == spark.sparkContext.defaultParallelism
    assert sorted(r.request_id for r in read_cards(spark, f"{tmp_path}/cards").collect()) == list(range(50))


def test_all_teams_are_compared_at_once_with_the_margins_of_the_model(spark):
    n = F.col("id")
    rows = spark.range(300).select((n % 7).cast("double").alias("category"), (n % 24).cast("double").alias("hour"), (n % 5).cast("double").alias("code"),
                                   F.pmod(F.hash(n), F.lit(2)).cast("double").alias("label"))
    kinds = {c: {"ml_attr": {"type": "nominal", "num_vals": k, "name": c}} for c, k in (("category", 7), ("code", 5))}
    pairs = rows.select(*[F.col(c).alias(c, metadata=kinds.get(c)) for c in rows.columns])
    pairs = VectorAssembler(inputCols=["category", "hour", "code"], outputCol="inputs").transform(pairs)
    model = GBTClassifier(featuresCol="inputs", labelCol="label", maxIter=6, maxDepth=6).fit(pairs)
    inputs = np.array([[r.category, r.hour, r.code] for r in rows.collect()]).T
    found = candidates.margins(candidates.read_trees(model), inputs, 2, 5)
    assert found.shape == (300, 5) and len(np.unique(found)) > 10
    own = [r.rawPrediction[1] for r in model.transform(pairs).select("rawPrediction").collect()]
    assert np.allclose(found[np.arange(300), inputs[2].astype(int)], own)
