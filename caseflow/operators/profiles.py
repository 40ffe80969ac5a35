"""Descriptive profiles of tickets: volume, rework, breach and resolution by segment.

All are grouped aggregations with partial (map-side) aggregation, so hot
segments such as the busiest team or an automated caller cost one row per
map task before the shuffle.  Shares use a scalar subquery for the total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions import hours_between
from caseflow.operators.ranking import two_level_rank


def _total(df: DataFrame):
    return df.agg(F.count(F.lit(1))).scalar()


def ping_pong_by_group(store: DataFrame) -> DataFrame:
    """Per final resolving team: tickets, ping-pong tickets and rate, breach rate, mean handoffs."""
    return store.groupBy("final_resolving_group").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum("is_ping_pong").cast("long").alias("ping_pong_tickets"),
        F.avg("is_ping_pong").alias("ping_pong_rate"),
        F.avg("is_breached").alias("breach_rate"),
        F.avg("total_handoffs").alias("avg_handoffs"),
    )


def resolution_time_by_priority(store: DataFrame) -> DataFrame:
    """Per priority: tickets, resolved tickets, mean and max resolution hours, breach rate."""
    return store.groupBy("priority").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count("resolution_time_hrs").alias("resolved_tickets"),
        F.avg("resolution_time_hrs").alias("avg_resolution_hrs"),
        F.max("resolution_time_hrs").alias("max_resolution_hrs"),
        F.avg("is_breached").alias("breach_rate"),
    )


def monthly_case_volume(store: DataFrame) -> DataFrame:
    """Per opening month (``yyyy-MM``; null for unknown opening): volume, breaches, resolution, rework."""
    return store.groupBy(F.date_format("opened_at", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum("is_breached").cast("long").alias("breached"),
        F.avg("is_breached").alias("breach_rate"),
        F.avg("resolution_time_hrs").alias("avg_resolution_hrs"),
        F.avg("is_ping_pong").alias("ping_pong_rate"),
    )


def caller_workload(store: DataFrame) -> DataFrame:
    """Per caller: tickets, share of all tickets, breaches, mean and max update counts."""
    total = _total(store)
    return store.groupBy("caller_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum("is_breached").cast("long").alias("breached"),
        F.avg("total_events").alias("avg_events"),
        F.max("total_events").alias("max_events"),
    ).select("caller_id", "tickets", (F.col("tickets") / total).alias("share"),
             "breached", "avg_events", "max_events")


def breach_rate_by_open_hour(cases: DataFrame) -> DataFrame:
    """Per (weekday, hour) of opening: tickets, breaches and breach rate."""
    return cases.groupBy("open_dayofweek", "open_hour").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum("is_breached").cast("long").alias("breached"),
        F.avg("is_breached").alias("breach_rate"),
    )


def breach_rate_by_category_priority(cases: DataFrame) -> DataFrame:
    """Per (category, priority): tickets, breaches, breach rate and mean resolution hours."""
    return cases.groupBy("category", "priority").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum("is_breached").cast("long").alias("breached"),
        F.avg("is_breached").alias("breach_rate"),
        F.avg("resolution_time_hrs").alias("avg_resolution_hrs"),
    )


def approx_resolution_quantiles(cases: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of resolution hours per priority (exact counts)."""
    q = F.percentile_approx("resolution_time_hrs", [0.5, 0.9], accuracy)
    return (
        cases.filter(F.col("resolution_time_hrs").isNotNull())
        .groupBy("priority")
        .agg(F.count(F.lit(1)).alias("tickets"), q.alias("_q"))
        .select("priority", "tickets", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_distinct_callers_by_group(cases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct callers per final team (HyperLogLog++), never above the ticket count."""
    return cases.groupBy("final_resolving_group").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.approx_count_distinct("caller_id", rsd).alias("_d"),
    ).select("final_resolving_group", "tickets",
             F.least(F.col("_d"), F.col("tickets")).alias("distinct_callers"))


def open_backlog_daily(cases: DataFrame) -> DataFrame:
    """Per calendar day between the first and last opening: opened, finished, still open at midnight.

    Counts per day are aggregated first; the calendar, the daily counts and
    the running totals are bounded by the number of days, not by tickets.
    A ticket is open at the end of a day when it opened by then and has no
    end, or ends at or after the next midnight, so
    ``open_at_end = opened so far - finished so far``.
    """
    opened = cases.filter(F.col("opened_at").isNotNull())
    micros = F.round(F.col("resolution_time_hrs") * F.lit(3.6e9)).cast("long")
    ends = opened.select(
        F.to_date("opened_at").alias("open_day"),
        F.to_date(F.timestamp_add("MICROSECOND", micros, F.col("opened_at"))).alias("end_day"),
    )
    bounds = opened.agg(F.min(F.to_date("opened_at")).alias("d0"), F.max(F.to_date("opened_at")).alias("d1"))
    days = bounds.select(F.explode(F.sequence("d0", "d1", F.expr("INTERVAL 1 DAY"))).alias("day"))
    per_open = ends.groupBy(F.col("open_day").alias("day")).agg(F.count(F.lit(1)).alias("opened"))
    per_end = (ends.filter(F.col("end_day").isNotNull())
               .groupBy(F.col("end_day").alias("day")).agg(F.count(F.lit(1)).alias("finished")))
    daily = (
        days.join(per_open, "day", "left").join(per_end, "day", "left")
        .select("day", F.coalesce("opened", F.lit(0)).alias("opened"),
                F.coalesce("finished", F.lit(0)).alias("finished"))
    )
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "day", "opened", "finished",
        (F.sum("opened").over(upto) - F.sum("finished").over(upto)).cast("long").alias("open_at_end"),
    )


def trace_variants(steps: DataFrame, cases: DataFrame) -> DataFrame:
    """Complete state sequences of tickets, the most frequent first, with tickets and mean resolution hours.

    Ranks are dealt by ticket count and the first states, so that the many rare
    sequences aren't ordered in one task.
    """
    states = (steps.filter(F.col("incident_state").isNotNull()).groupBy("number")
              .agg(F.array_sort(F.collect_list(F.struct("step", "incident_state"))).alias("s"))
              .select("number", F.col("s.incident_state").alias("states")))
    variants = (cases.select("number", "resolution_time_hrs").join(states, "number", "left")
                .groupBy(F.coalesce("states", F.array().cast("array<string>")).alias("states"))
                .agg(F.count(F.lit(1)).alias("tickets"), F.avg("resolution_time_hrs").alias("avg_resolution_hrs")))
    ranked = two_level_rank(variants, "variant_rank", [(F.col("tickets"), False), (F.slice("states", 1, 8), True)],
                            [F.col("tickets").desc(), F.col("states").asc()])
    return ranked.select("variant_rank", "states", "tickets", "avg_resolution_hrs")


def group_sla_trend(store: DataFrame) -> DataFrame:
    """Weekly breach and rework rates per final resolving team, with the change since its previous week."""
    weekly = store.groupBy("final_resolving_group", F.trunc("opened_at", "week").alias("week_start")).agg(
        F.count(F.lit(1)).alias("tickets"), F.avg("is_breached").alias("breach_rate"), F.avg("is_ping_pong").alias("rework_rate"))
    weeks = Window.partitionBy("final_resolving_group").orderBy(F.col("week_start").asc_nulls_last())
    change = F.col("breach_rate") - F.lag("breach_rate").over(weeks)
    return weekly.withColumn("breach_rate_change", F.when(F.col("week_start").isNotNull(), change))


def complete_feature_store(store: DataFrame, flags: DataFrame, clusters: DataFrame) -> DataFrame:
    """The feature store with each ticket's outlier flag and workload cluster; no ticket is left out."""
    return (store.join(flags.select("number", "is_pathological"), "number", "left")
            .join(clusters.select("number", "workload_cluster"), "number", "left"))


def workload_profile(store: DataFrame) -> DataFrame:
    """Size, breach rate and mean workload of outliers, other tickets and each cluster, in one aggregation."""
    segments = [F.struct(F.lit(c).alias("profile"), F.col(c).alias("segment")) for c in ("is_pathological", "workload_cluster")]
    return (store.select("*", F.inline(F.array(*segments))).groupBy("profile", "segment")
            .agg(F.count(F.lit(1)).alias("tickets"), F.avg("is_breached").alias("breach_rate"),
                 F.avg("resolution_time_hrs").alias("avg_resolution_hrs"), F.avg("total_handoffs").alias("avg_handoffs"),
                 F.avg("total_wait_hours").alias("avg_wait_hours")))


def direct_dispatch_savings(routed: DataFrame, steps: DataFrame) -> DataFrame:
    """Handoffs and hours before each ticket reached its final team, and what direct dispatch would have saved.

    ``routed`` has one row per ticket with opened_at, final_resolving_group and
    recommended_group; ``steps`` are the tickets' step features.  A ticket whose
    steps never name its final team has nulls.
    """
    tickets = routed.select("number", "opened_at", "final_resolving_group", "recommended_group")
    own = steps.select("number", "step", "assignment_group", "sys_updated_at", "is_handoff")
    arrivals = (own.join(tickets.select("number", "final_resolving_group"), "number")
                .filter(F.col("assignment_group") == F.col("final_resolving_group"))
                .groupBy("number").agg(F.min(F.struct("step", "sys_updated_at")).alias("arrival")))
    before = (own.join(arrivals, "number").filter(F.col("step") < F.col("arrival.step"))
              .groupBy("number").agg(F.sum("is_handoff").alias("handoffs")))
    arrived = F.col("arrival").isNotNull()
    hours = hours_between(F.col("opened_at"), F.col("arrival.sys_updated_at"))
    right = F.col("recommended_group").eqNullSafe(F.col("final_resolving_group"))
    return (tickets.join(arrivals, "number", "left").join(before, "number", "left")
            .select("number", "final_resolving_group",
                    F.when(arrived, F.coalesce("handoffs", F.lit(0))).cast("long").alias("handoffs_before"),
                    F.when(hours < 0, 0.0).otherwise(hours).alias("hours_before"),
                    "recommended_group", right.alias("routed_right"))
            .select("*", F.when(right, F.col("handoffs_before")).otherwise(0).alias("handoffs_saved"),
                    F.when(right, F.col("hours_before")).otherwise(0.0).alias("hours_saved")))


def _history(tickets: DataFrame, key: str, prefix: str) -> DataFrame:
    """Earlier tickets of the same ``key`` at each of its opening times.

    Openings and endings are first counted per minute, so that the running sums
    of a busy key grow with the calendar and not with its tickets.
    """
    opened = tickets.select(key, F.col("opened_at").alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("ended"), F.lit(0).alias("breached"))
    ended = (tickets.filter(F.col("ended_at").isNotNull())
             .select(key, F.col("ended_at").alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("ended"), F.col("is_breached").alias("breached")))
    counts = opened.unionByName(ended).groupBy(key, "at").agg(*[F.sum(c).alias(c) for c in ("opened", "ended", "breached")])
    earlier = Window.partitionBy(key).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    so_far = {c: F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("opened", "ended", "breached")}
    return counts.filter("at is not null").select(
        key, F.col("at").alias("opened_at"), so_far["opened"].alias(f"{prefix}_prior_tickets"), so_far["ended"].alias(f"{prefix}_prior_finished"),
        F.try_divide(so_far["breached"], so_far["ended"]).alias(f"{prefix}_prior_breach_rate"))


def intake_history_features(cases: DataFrame) -> DataFrame:
    """What was known of a ticket's caller and category when it was opened.

    Counts earlier tickets and those of them that had ended, with their breach
    rate.  Tickets of the same minute don't count for each other, and a ticket
    without an opening time has nulls.
    """
    micros = F.round(F.col("resolution_time_hrs") * F.lit(3.6e9)).cast("long")
    tickets = (cases.filter(F.col("opened_at").isNotNull())
               .select("caller_id", "category", "opened_at", "is_breached",
                       F.timestamp_add("MICROSECOND", micros, F.col("opened_at")).alias("ended_at")))
    out = cases.select("number", "opened_at", "caller_id", "category")
    for key, prefix in (("caller_id", "caller"), ("category", "category")):
        out = out.join(_history(tickets, key, prefix), [key, "opened_at"], "left")
    return out.drop("caller_id", "category").select("number", "opened_at", *[c for c in out.columns if "_prior_" in c])
