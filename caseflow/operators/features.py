"""Feature store, time split and intake-time model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.config import DEFAULT_CONFIG, CaseflowConfig
from caseflow.operators.cases import CASE_COLUMNS
from caseflow.operators.process import METRIC_COLUMNS
from caseflow.operators.ranking import range_bucket


def feature_store(cases: DataFrame, metrics: DataFrame, cfg: CaseflowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Case attributes joined one-to-one with process metrics on the ticket id.

    Both sides are one row per ticket, so this is a shuffle join on the key;
    neither side is broadcast because both grow with the number of tickets.
    """
    return cases.join(metrics, cfg.case_col, "inner").select(*CASE_COLUMNS, *METRIC_COLUMNS[1:])


INTAKE_TEXT_FEATURES = (
    "category", "subcategory", "contact_type", "location", "impact", "urgency", "priority",
)
FLAG_FEATURES = ("has_cmdb_ci", "has_problem_id", "has_rfc", "has_vendor", "has_caused_by")
INTAKE_FEATURES = ("open_hour", "open_dayofweek", *INTAKE_TEXT_FEATURES, *FLAG_FEATURES)


def temporal_split(store: DataFrame, cfg: CaseflowConfig = DEFAULT_CONFIG,
                   ts: str = "opened_at") -> DataFrame:
    """Exact time split: the oldest ``floor(ratio * n)`` tickets train, the rest test.

    Order: opening time ascending with unknown times last, then ticket id.
    A global ``row_number`` would pull every ticket into one task, so the
    rank is computed in two levels: tickets are bucketed by opening minute
    (unknown times by ranges of ticket ids), the bucket sizes give each bucket its offset through a running sum over the
    bucket table (bounded by the minutes of the calendar), and ``row_number``
    runs within each bucket.
    """
    case = cfg.case_col
    t = F.col(ts)
    keys = ["_late", "_t", "_p"]
    keyed = store.select(
        case, ts,
        t.isNull().alias("_late"),
        F.coalesce(t, F.expr("timestamp_ntz'1970-01-01 00:00:00'")).alias("_t"),
        F.when(t.isNull(), range_bucket(store.where(t.isNull()), case)).otherwise(0).alias("_p"),
    )
    sizes = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    n = keyed.agg(F.count(F.lit(1))).scalar()
    within = Window.partitionBy(*keys).orderBy(t.asc_nulls_last(), F.col(case).asc())
    ranked = (
        keyed.withColumn("_rn", F.row_number().over(within))
        .join(offsets, keys, "inner")
        .withColumn("split_rank", (F.col("_offset") + F.col("_rn")).cast("long"))
    )
    train_rows = F.floor(n * F.lit(cfg.train_ratio))
    return ranked.select(
        case, ts, "split_rank",
        F.when(F.col("split_rank") <= train_rows, "train").otherwise("test").alias("split"),
    )


def split_summary(split: DataFrame) -> DataFrame:
    """Tickets and first/last opening date of each side of the split."""
    return split.groupBy("split").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.date_format(F.min("opened_at"), "yyyy-MM-dd").alias("first_date"),
        F.date_format(F.max("opened_at"), "yyyy-MM-dd").alias("last_date"),
    )


def with_split(df: DataFrame, split: DataFrame, cfg: CaseflowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Attach the ``split`` label of each ticket."""
    return df.join(split.select(cfg.case_col, "split"), cfg.case_col, "inner")


def intake_category_codes(train_cases: DataFrame, features=INTAKE_TEXT_FEATURES) -> DataFrame:
    """Ordinal codes of the intake text features, fitted on training tickets only.

    Values sort by code point; ``code`` is the 0-based position.  The
    vocabulary table is one row per distinct value, so the window runs per
    feature over a table bounded by the vocabularies.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in features]))
    vocab = train_cases.select(pairs.alias("p")).select("p.feature", "p.value").distinct()
    order = Window.partitionBy("feature").orderBy("value")
    return vocab.withColumn("code", (F.row_number().over(order) - 1).cast("int"))


def intake_feature_matrix(cases: DataFrame, split: DataFrame, codes: DataFrame,
                          cfg: CaseflowConfig = DEFAULT_CONFIG, features=INTAKE_TEXT_FEATURES) -> DataFrame:
    """The 14 intake-time inputs per ticket; values without a training code get -1.

    Each feature joins its own slice of the code table; these are small, so
    adaptive execution broadcasts them after checking their real size.
    """
    out = with_split(cases, split, cfg)
    for f in features:
        table = codes.filter(F.col("feature") == f).select(F.col("value").alias(f), F.col("code").alias(f"{f}_code"))
        out = out.join(table, f, "left")
    return out.select(
        cfg.case_col, "split", "open_hour", "open_dayofweek",
        *[F.coalesce(F.col(f"{f}_code"), F.lit(-1)).alias(f"{f}_code") for f in features],
        *FLAG_FEATURES,
    )


def routing_teams(cases: DataFrame, split: DataFrame, cfg: CaseflowConfig = DEFAULT_CONFIG) -> DataFrame:
    """The busiest final teams among training tickets (ties by name), with their train counts."""
    train = with_split(cases, split, cfg).filter(F.col("split") == "train")
    return (train.groupBy("final_resolving_group").agg(F.count(F.lit(1)).alias("train_tickets"))
            .orderBy(F.col("train_tickets").desc(), F.col("final_resolving_group").asc())
            .limit(cfg.routing_top_groups))


def routing_training_rows(cases: DataFrame, split: DataFrame, cfg: CaseflowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tickets (train or test) whose final team is a routing team."""
    teams = routing_teams(cases, split, cfg).select("final_resolving_group")
    return (with_split(cases, split, cfg)
            .join(F.broadcast(teams), "final_resolving_group", "left_semi")
            .select(cfg.case_col, "split", "final_resolving_group"))


def routing_label_codes(cases: DataFrame, split: DataFrame, cfg: CaseflowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Class index of each routing team in code-point order, with its train tickets."""
    teams = routing_teams(cases, split, cfg)
    return teams.select(
        "final_resolving_group",
        (F.row_number().over(Window.orderBy("final_resolving_group")) - 1).cast("int").alias("class_index"),
        "train_tickets",
    )


def intake_drift(train: DataFrame, requests: DataFrame, features=INTAKE_FEATURES) -> DataFrame:
    """Per model input, how far new requests differ from the training tickets.

    ``drift`` is half the summed difference of the values' shares (0: the same
    mix, 1: nothing in common).  Unseen values are those that no training
    ticket has.  Null is a value of its own.  Shares are null when either table
    is empty.  All inputs are counted in one pass over each table.
    """
    def values(df: DataFrame, trained: int, requested: int) -> DataFrame:
        pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features]))
        return df.select(pairs.alias("p"), F.lit(trained).alias("trained"), F.lit(requested).alias("requested")).select("p.*", "trained", "requested")

    # A row without weight keeps every feature in the report of empty tables.
    blank = train.sparkSession.range(1).select(*[F.lit(None).alias(f) for f in features])
    counts = (values(train, 1, 0).unionByName(values(requests, 0, 1)).unionByName(values(blank, 0, 0))
              .groupBy("feature", "value").agg(F.sum("trained").alias("trained"), F.sum("requested").alias("requested")))
    totals = counts.groupBy("feature").agg(F.sum("trained").alias("tickets"), F.sum("requested").alias("requests"))
    gap = F.abs(F.try_divide("trained", "tickets") - F.try_divide("requested", "requests"))
    unseen = F.when((F.col("trained") == 0) & (F.col("requested") > 0), F.col("requested"))
    unseen_share = F.try_divide(F.coalesce(F.sum(unseen), F.lit(0)), F.max("requests"))
    return counts.join(totals, "feature").groupBy("feature").agg(
        (F.sum(gap) / 2).alias("drift"), F.count(unseen).alias("unseen_values"),
        F.when(F.max("tickets") > 0, unseen_share).alias("unseen_share"))
