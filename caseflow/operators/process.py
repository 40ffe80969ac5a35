"""Process mining over step features: per-ticket metrics, state and team graphs.

All of these are hash aggregations over the output of
:func:`caseflow.operators.traces.step_features`, which aggregate partially
before the shuffle, so hot tickets and hot teams cost one row per map task.
Rankings run on the aggregated edge tables, whose size is bounded by the
number of distinct state or team pairs, not by the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.config import DEFAULT_CONFIG, CaseflowConfig
from caseflow.functions import format_fixed

TRANSITION_SCHEMA = T.StructType([
    T.StructField("incident_state", T.StringType()),
    T.StructField("next_state", T.StringType()),
    T.StructField("frequency", T.LongType()),
    T.StructField("avg_duration_hrs", T.DoubleType()),
    T.StructField("rank", T.IntegerType()),
])

METRIC_COLUMNS = (
    "number", "total_events", "unique_groups", "total_handoffs", "ping_pong_count",
    "total_wait_hours", "total_active_hours", "is_ping_pong",
)


def case_process_metrics(features: DataFrame, cfg: CaseflowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per ticket: events with a state, distinct teams, handoffs, ping-pong returns, wait and active hours."""
    agg = features.groupBy(cfg.case_col).agg(
        F.count(cfg.state_col).alias("total_events"),
        F.count_distinct(cfg.group_col).alias("unique_groups"),
        F.sum("is_handoff").cast("long").alias("total_handoffs"),
        F.sum("is_ping_pong_step").cast("long").alias("ping_pong_count"),
        F.coalesce(F.sum("waiting_dwell_hrs"), F.lit(0.0)).alias("total_wait_hours"),
        F.coalesce(F.sum("active_dwell_hrs"), F.lit(0.0)).alias("total_active_hours"),
    )
    return agg.withColumn("is_ping_pong", (F.col("ping_pong_count") > 0).cast("int"))


def rank_by(df: DataFrame, name: str, *order) -> DataFrame:
    """Add a 1-based rank column over a small, already aggregated table."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def directly_follows(features: DataFrame, cfg: CaseflowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Directly-follows graph: frequency and mean step hours per (state, next state), ranked."""
    state = cfg.state_col
    edges = (
        features.filter(F.col(state).isNotNull() & F.col("next_state").isNotNull())
        .groupBy(state, "next_state")
        .agg(F.count(F.lit(1)).alias("frequency"), F.avg("step_duration_hrs").alias("avg_duration_hrs"))
    )
    ranked = rank_by(edges, "rank", F.col("frequency").desc(), F.col(state).asc(), F.col("next_state").asc())
    return ranked.select(state, "next_state", "frequency", "avg_duration_hrs", "rank")


def top_transitions(dfg: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` most frequent transitions, in rank order."""
    return dfg.filter(F.col("rank") <= n).select(
        "rank", "incident_state", "next_state", "frequency", "avg_duration_hrs")


def worst_bottleneck(dfg: DataFrame) -> DataFrame:
    """The transition with the longest mean duration, as a one-line dashboard label."""
    top = dfg.orderBy(
        F.col("avg_duration_hrs").desc_nulls_last(), F.col("incident_state"), F.col("next_state")
    ).limit(1)
    label = F.concat(
        F.col("incident_state"), F.lit(" -> "), F.col("next_state"), F.lit(" ("),
        format_fixed(F.col("avg_duration_hrs"), 1), F.lit(" hrs)"),
    )
    return top.select("incident_state", "next_state", "avg_duration_hrs", label.alias("label"))


def process_summary(metrics: DataFrame) -> DataFrame:
    """Tickets, ping-pong tickets, the rework rate and mean waiting hours (one row)."""
    return metrics.agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum("is_ping_pong").cast("long").alias("ping_pong_tickets"),
        F.avg("total_wait_hours").alias("avg_wait_hours"),
    ).select(
        "tickets",
        F.coalesce(F.col("ping_pong_tickets"), F.lit(0)).alias("ping_pong_tickets"),
        F.try_divide(F.col("ping_pong_tickets"), F.col("tickets")).alias("ping_pong_rate"),
        "avg_wait_hours",
    )


def group_handoff_edges(features: DataFrame, cfg: CaseflowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Team-to-team handoffs: count, distinct tickets and mean hours the handing team held them."""
    return (
        features.filter(F.col("is_handoff") == 1)
        .groupBy(F.col(cfg.group_col).alias("from_group"), F.col("next_group").alias("to_group"))
        .agg(
            F.count(F.lit(1)).alias("handoffs"),
            F.count_distinct(cfg.case_col).alias("tickets"),
            F.avg("step_duration_hrs").alias("avg_hours"),
        )
    )


def group_dwell_profile(features: DataFrame, cfg: CaseflowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per team: events, tickets, waiting and active hours, handoffs out and ping-pong returns."""
    return (
        features.filter(F.col(cfg.group_col).isNotNull())
        .groupBy(cfg.group_col)
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct(cfg.case_col).alias("tickets"),
            F.coalesce(F.sum("waiting_dwell_hrs"), F.lit(0.0)).alias("wait_hours"),
            F.coalesce(F.sum("active_dwell_hrs"), F.lit(0.0)).alias("active_hours"),
            F.sum("is_handoff").cast("long").alias("handoffs_out"),
            F.sum("is_ping_pong_step").cast("long").alias("ping_pong_returns"),
        )
    )


def approx_dwell_quantiles(features: DataFrame, cfg: CaseflowConfig = DEFAULT_CONFIG,
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of step hours per state pair, with the exact pair count.

    ``percentile_approx`` keeps a bounded sketch per group, merged across
    tasks, so tail latencies cost no sort of the step table.
    """
    state = cfg.state_col
    q = F.percentile_approx("step_duration_hrs", [0.5, 0.9, 0.99], accuracy)
    return (
        features.filter(F.col(state).isNotNull() & F.col("next_state").isNotNull()
                        & F.col("step_duration_hrs").isNotNull())
        .groupBy(state, "next_state")
        .agg(F.count(F.lit(1)).alias("pairs"), q.alias("_q"))
        .select(state, "next_state", "pairs",
                F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )
