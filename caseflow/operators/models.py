"""Breach risk and team routing, as Spark ML pipelines.

The two intake-time models see only what is known when a ticket is opened: hour and
weekday of opening, the seven intake text attributes (ordinal codes fitted
on training tickets, marked categorical) and the five presence flags.  No
process metric is used, so a new ticket can be scored at intake.  A third
model judges open tickets after each update by their history so far.

Each fitted model is one :class:`PipelineModel` (fill, encode, assemble,
classify, decode), saved with Spark ML persistence, so a reloaded model
scores batches and streams identically.  Score with :func:`predict_breach`
and :func:`recommend_group`.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.config import DEFAULT_CONFIG, CaseflowConfig
from caseflow.operators.candidates import best_candidate
from caseflow.operators.features import FLAG_FEATURES, INTAKE_TEXT_FEATURES
from caseflow.operators.history import SO_FAR_NUMBERS

FEATURES_COL = "_intake_features"
_TEAM = "_route_team"
_FILL = (
    "SELECT *, CAST(coalesce(open_hour, -1) AS DOUBLE) AS _open_hour, "
    "CAST(coalesce(open_dayofweek, -1) AS DOUBLE) AS _open_dayofweek FROM __THIS__"
)


def _encoders(train: DataFrame, *others: str, texts: tuple[str, ...] = INTAKE_TEXT_FEATURES) -> tuple[list, int]:
    """Fit the fill step and the ordinal encoders of ``texts`` on all training rows, in one pass; returns stages and max arity.

    The feature vector ends with the columns ``others``.
    """
    codes = StringIndexer(inputCols=list(texts), outputCols=[f"_{c}_code" for c in texts],
                          stringOrderType="alphabetAsc", handleInvalid="keep")
    fitted = Pipeline(stages=[SQLTransformer(statement=_FILL), codes]).fit(train).stages
    arity = max(map(len, fitted[1].labelsArray)) + 1
    assembler = VectorAssembler(
        inputCols=["_open_hour", "_open_dayofweek"] + [f"_{c}_code" for c in texts]
        + list(FLAG_FEATURES) + list(others),
        outputCol=FEATURES_COL, handleInvalid="keep",
    )
    return fitted + [assembler], arity


def _training_tasks(rows: int, least: int, train: DataFrame, cfg: CaseflowConfig) -> int:
    """Tasks for each pass over ``rows`` training rows: few rows need few tasks, many rows use all cores."""
    return max(least, min(train.sparkSession.sparkContext.defaultParallelism, rows // cfg.rows_per_training_task))


def _training_sample(train: DataFrame, cfg: CaseflowConfig, *others: str) -> DataFrame:
    """About ``max_training_rows`` training rows, drawn by a hash of the ticket id and the columns ``others``, cached.

    Boosting passes over its rows several times per round, so their number is
    bounded.  The shuffle lets all tasks share the reading of the whole table.
    """
    rows = train.count()
    share = min(1.0, cfg.max_training_rows / max(1, rows))
    tasks = _training_tasks(min(rows, cfg.max_training_rows), cfg.training_partitions, train, cfg)
    draw = F.pmod(F.xxhash64(cfg.case_col, *others, F.lit(cfg.seed)), F.lit(2**31)) / F.lit(float(2**31))
    return train.filter(draw < share).repartition(tasks, cfg.case_col, *others).persist()


def _fit_breach(train: DataFrame, encoders: tuple[list, int], rounds: int, cfg: CaseflowConfig, weight: str = "") -> PipelineModel:
    """Gradient-boosted trees for the breach label on sampled training rows, which are released afterwards."""
    stages, arity = encoders
    try:
        encoded = PipelineModel(stages=stages).transform(train)
        gbt = GBTClassifier(
            featuresCol=FEATURES_COL, labelCol="_label", predictionCol="_breach_pred",
            maxIter=rounds, stepSize=cfg.breach_step_size,
            minInstancesPerNode=cfg.breach_min_rows_per_leaf, maxDepth=cfg.breach_tree_depth,
            maxBins=max(32, arity), seed=cfg.seed, weightCol=weight,
        ).setProbabilityCol("_breach_prob").setRawPredictionCol("_breach_raw")
        # Scoring needs only the probability; empty names skip the other outputs.
        model = gbt.fit(encoded).setRawPredictionCol("").setPredictionCol("")
        return PipelineModel(stages=stages + [model])
    finally:
        train.unpersist()


def _labelled(train: DataFrame) -> DataFrame:
    return train.withColumn("_label", F.col("is_breached").cast("double"))


def fit_breach_model(train: DataFrame, cfg: CaseflowConfig = DEFAULT_CONFIG) -> PipelineModel:
    """Gradient-boosted trees for the breach label on training tickets."""
    return _fit_breach(_training_sample(_labelled(train), cfg), _encoders(train), cfg.breach_rounds, cfg)


def fit_running_risk_model(steps: DataFrame, cfg: CaseflowConfig = DEFAULT_CONFIG) -> PipelineModel:
    """Gradient-boosted trees for the breach label on the steps of training tickets, as ``known_so_far`` describes them.

    ``ticket_steps`` is the number of the ticket's steps: all tickets weigh the
    same, however often they were updated.
    """
    encoders = _encoders(steps, *SO_FAR_NUMBERS, texts=(*INTAKE_TEXT_FEATURES, cfg.state_col, cfg.group_col))
    weighted = _labelled(steps).withColumn("_weight", 1.0 / F.col("ticket_steps"))
    return _fit_breach(_training_sample(weighted, cfg, "step"), encoders, cfg.running_risk_rounds, cfg, "_weight")


def predict_breach(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``predicted_breach_risk`` (class-1 probability) and ``predicted_breach_flag`` (risk >= 0.5)."""
    out = model.transform(df)
    risk = vector_to_array(F.col("_breach_prob"))[1]
    keep = [c for c in df.columns]
    return out.select(*keep, risk.alias("predicted_breach_risk"),
                      (risk >= 0.5).cast("int").alias("predicted_breach_flag"))


def _team_code(code: Column | int, teams: int) -> Column:
    """A candidate team as a categorical model input."""
    column = F.lit(float(code)) if isinstance(code, int) else code.cast("double")
    return column.alias(_TEAM, metadata={"ml_attr": {"type": "nominal", "num_vals": teams, "name": _TEAM}})


def fit_routing_model(train: DataFrame, cfg: CaseflowConfig = DEFAULT_CONFIG) -> PipelineModel:
    """One boosted model for all routing teams of the training rows.

    It tells how likely a team is to resolve a ticket: each training ticket
    appears once per team, with the team as one more categorical input and
    whether it was the final one as the label.
    """
    stages, arity = _encoders(train, _TEAM)
    labels = StringIndexer(inputCol="final_resolving_group", outputCol="_route_label",
                           stringOrderType="alphabetAsc").fit(train)
    teams = len(labels.labels)
    train = _training_sample(train, cfg)
    try:
        encoded = labels.transform(PipelineModel(stages=stages[:-1]).transform(train))
        pairs = encoded.withColumn("_candidate", F.explode(F.sequence(F.lit(0), F.lit(teams - 1))))
        pairs = pairs.select("*", _team_code(F.col("_candidate"), teams), (F.col("_candidate") == F.col("_route_label")).cast("double").alias("_is_final"))
        tasks = _training_tasks(teams * train.count(), 2 * cfg.training_partitions, train, cfg)
        pairs = stages[-1].transform(pairs).select(FEATURES_COL, "_is_final").repartition(tasks).persist()
        gbt = GBTClassifier(
            featuresCol=FEATURES_COL, labelCol="_is_final", predictionCol="_route_pred",
            maxIter=cfg.routing_rounds, stepSize=cfg.routing_step_size,
            minInstancesPerNode=cfg.routing_min_rows_per_leaf, maxDepth=cfg.routing_tree_depth,
            maxBins=max(32, arity), seed=cfg.seed,
        ).setRawPredictionCol("_route_raw").setProbabilityCol("_route_prob")
        try:
            model = gbt.fit(pairs)
        finally:
            pairs.unpersist()
        return PipelineModel(stages=stages + [model, IndexToString(inputCol="_route_pred", outputCol="recommended_group", labels=labels.labels)])
    finally:
        train.unpersist()


def recommend_group(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``recommended_group``: the team most likely to resolve the ticket (the first by name on ties)."""
    *encoders, assembler, boosted, decode = model.stages
    teams = decode.getLabels()
    encoded = PipelineModel(stages=encoders).transform(df)
    # The team is the last input; its code here is only a placeholder.
    inputs = assembler.transform(encoded.select("*", _team_code(0, len(teams))))
    best = best_candidate(boosted, vector_to_array(F.col(FEATURES_COL)), len(assembler.getInputCols()) - 1, len(teams))
    return inputs.select(*df.columns, F.element_at(F.array(*map(F.lit, teams)), best + 1).alias("recommended_group"))


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
