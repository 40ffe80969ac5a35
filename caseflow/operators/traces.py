"""Ordered ticket traces and per-step neighbour features.

Every process metric needs each event's neighbours in update order: the next
event (state, team, time) and the two previous teams.  The textbook plan is a
window partitioned by ticket, but a window puts a whole ticket in one task,
and a long-running monitoring ticket can hold a large share of the log.

So the order is computed in two levels:

1. Tickets are cut into *slices*.  An ordinary ticket is one slice.  A hot
   ticket (found from a small sample, so the check costs one cheap pass) is
   cut into time ranges of about ``max_rows_per_trace_slice`` rows.  The
   window runs per (ticket, slice), which spreads a hot ticket over many
   tasks; ordinary tickets keep one plain window and a single shuffle.
2. Each slice of a hot ticket is summarised (row count, first row, last two
   teams).  A window over these few summary rows gives every slice the
   neighbours across its edges and its step offset.  The summary is bounded
   by the number of hot slices, about rows / slice size, and is broadcast
   back onto the events, so the events are shuffled only once.

The result equals a plain per-ticket window, row for row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.config import DEFAULT_CONFIG, CaseflowConfig
from caseflow.functions import count_at_most, hours_between

TRACE_COLUMNS = (
    "number", "step", "sys_mod_count", "sys_updated_at",
    "incident_state", "assignment_group", "assigned_to",
)

_SAMPLE_HITS = 64


def _place(cfg: CaseflowConfig) -> Column:
    """Where an event stands in its ticket: event time with null last, then the update counter."""
    ts = F.col(cfg.event_time_col)
    return F.struct(ts.isNull().alias("late"), ts.alias("at"), F.col(cfg.order_col).alias("seq"))


def _hot_tickets(events: DataFrame, cfg: CaseflowConfig) -> DataFrame:
    """Tickets estimated to reach the slice size, with the sorted places at which new slices begin.

    The places are quantiles of a sample, so slices hold about equally many
    events however unevenly a ticket was updated.
    """
    limit = cfg.max_rows_per_trace_slice
    fraction = min(1.0, _SAMPLE_HITS / limit)
    places = events.select(cfg.case_col, _place(cfg).alias("place"))
    sampled = places.sample(withReplacement=False, fraction=fraction, seed=cfg.seed) if fraction < 1.0 else places
    in_order = F.row_number().over(Window.partitionBy(cfg.case_col).orderBy("place"))
    return (sampled.withColumn("hit", in_order).filter(F.col("hit") % min(limit, _SAMPLE_HITS) == 0)
            .groupBy(cfg.case_col).agg(F.array_sort(F.collect_set("place")).alias("_cuts")))


def _plain_steps(base: DataFrame, cfg: CaseflowConfig) -> DataFrame:
    """Neighbours from one window per ticket (tickets below the slice size)."""
    case, ts, seq = cfg.case_col, cfg.event_time_col, cfg.order_col
    state, group = cfg.state_col, cfg.group_col
    w = Window.partitionBy(case).orderBy(F.col(ts).asc_nulls_last(), F.col(seq).asc())
    return base.select(
        case, F.row_number().over(w).cast("long").alias("step"),
        seq, ts, state, group, cfg.resolver_col,
        F.lead(state).over(w).alias("next_state"),
        F.lead(group).over(w).alias("next_group"),
        F.lead(ts).over(w).alias("next_time"),
        F.lag(group, 1).over(w).alias("prev_group"),
        F.lag(group, 2).over(w).alias("prev2_group"),
    )


def _sliced_steps(rows: DataFrame, cfg: CaseflowConfig) -> DataFrame:
    """Neighbours for hot tickets: a window per (ticket, slice) plus slice-edge fix-ups."""
    case, ts, seq = cfg.case_col, cfg.event_time_col, cfg.order_col
    state, group = cfg.state_col, cfg.group_col
    w = Window.partitionBy(case, "_slice").orderBy(F.col(ts).asc_nulls_last(), F.col(seq).asc())
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = rows.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        F.count(F.lit(1)).over(whole).alias("_cnt"),
        F.lead(state).over(w).alias("_next_state"),
        F.lead(group).over(w).alias("_next_group"),
        F.lead(ts).over(w).alias("_next_time"),
        F.lag(group, 1).over(w).alias("_prev_group"),
        F.lag(group, 2).over(w).alias("_prev2_group"),
    )

    # One summary row per slice: size, first row, last two teams.
    rn, cnt = F.col("_rn"), F.col("_cnt")
    summary = local.groupBy(case, "_slice").agg(
        F.max("_cnt").alias("s_cnt"),
        F.max(F.when(rn == 1, F.struct(F.col(state).alias("st"), F.col(group).alias("g"),
                                       F.col(ts).alias("t")))).alias("s_first"),
        F.max(F.when(rn == cnt, F.struct(F.col(group).alias("g")))).alias("s_last"),
        F.max(F.when(rn == cnt - 1, F.struct(F.col(group).alias("g")))).alias("s_last2"),
    )
    sw = Window.partitionBy(case).orderBy("_slice")
    edges = summary.select(
        case, "_slice",
        F.coalesce(F.sum("s_cnt").over(sw.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("b_offset"),
        F.lead("s_first").over(sw).alias("b_next"),
        F.lag("s_last").over(sw)["g"].alias("b_prev_group"),
        F.when(F.lag("s_cnt").over(sw) >= 2, F.lag("s_last2").over(sw)["g"])
        .otherwise(F.lag("s_last", 2).over(sw)["g"]).alias("b_prev2_group"),
    )

    # The edge table has one row per slice of a hot ticket, about hot rows / slice size.
    joined = local.join(F.broadcast(edges), [case, "_slice"], "left")
    inner = rn < cnt
    return joined.select(
        case,
        (rn + F.coalesce(F.col("b_offset"), F.lit(0))).cast("long").alias("step"),
        seq, ts, state, group, cfg.resolver_col,
        F.when(inner, F.col("_next_state")).otherwise(F.col("b_next")["st"]).alias("next_state"),
        F.when(inner, F.col("_next_group")).otherwise(F.col("b_next")["g"]).alias("next_group"),
        F.when(inner, F.col("_next_time")).otherwise(F.col("b_next")["t"]).alias("next_time"),
        F.when(rn > 1, F.col("_prev_group")).otherwise(F.col("b_prev_group")).alias("prev_group"),
        F.when(rn > 2, F.col("_prev2_group"))
        .when(rn == 2, F.col("b_prev_group"))
        .otherwise(F.col("b_prev2_group")).alias("prev2_group"),
    )


def ordered_steps(events: DataFrame, cfg: CaseflowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Trace rows in update order with their neighbours.

    Order within a ticket: event time ascending with null times last, then the
    update counter.  Adds ``step`` (1-based), ``next_state``, ``next_group``,
    ``next_time``, ``prev_group`` and ``prev2_group``.

    The list of hot tickets is computed first; it has at most
    rows / ``max_rows_per_trace_slice`` entries.  Without hot tickets the plan
    is a single window (one shuffle).  Otherwise ordinary tickets keep the
    single window and only the hot tickets' rows take the sliced path.
    """
    case = cfg.case_col
    base = events.select(case, cfg.order_col, cfg.event_time_col, cfg.state_col, cfg.group_col, cfg.resolver_col)
    found = _hot_tickets(events, cfg)
    hot_rows = found.collect()
    if not hot_rows:
        return _plain_steps(base, cfg)
    hot = F.broadcast(events.sparkSession.createDataFrame(hot_rows, found.schema))
    tagged = base.join(hot, case, "left")
    bulk = tagged.filter(F.col("_cuts").isNull()).drop("_cuts")
    hot_part = (tagged.filter(F.col("_cuts").isNotNull())
                .withColumn("_slice", count_at_most(_place(cfg), F.col("_cuts"))).drop("_cuts"))
    return _plain_steps(bulk, cfg).unionByName(_sliced_steps(hot_part, cfg))


def event_traces(events: DataFrame, cfg: CaseflowConfig = DEFAULT_CONFIG) -> DataFrame:
    """The saved trace table: one row per cleaned event with its 1-based ``step``."""
    return ordered_steps(events, cfg).select(*TRACE_COLUMNS)


def step_features(steps: DataFrame, cfg: CaseflowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per-step process indicators from :func:`ordered_steps` output.

    - ``step_duration_hrs``: hours to the next event, floored at 0; null on the
      last event or when either time is null.
    - ``is_handoff``: the next team is known and differs (a null team differs).
    - ``is_ping_pong_step``: the team is known, equals the team two steps back,
      and differs from the previous team (or that is null).
    - ``waiting_dwell_hrs`` / ``active_dwell_hrs``: step hours in waiting / active states.
    """
    state, group = F.col(cfg.state_col), F.col(cfg.group_col)
    hours = hours_between(F.col(cfg.event_time_col), F.col("next_time"))
    duration = F.when(hours < 0, F.lit(0.0)).otherwise(hours)
    waiting = F.coalesce(state.isin(*cfg.waiting_states), F.lit(False))
    active = F.coalesce(state == F.lit(cfg.active_state), F.lit(False))
    return steps.select(
        "*",
        duration.alias("step_duration_hrs"),
    ).select(
        "*",
        (F.col("next_group").isNotNull() & ~group.eqNullSafe(F.col("next_group")))
        .cast("int").alias("is_handoff"),
        (group.isNotNull() & group.eqNullSafe(F.col("prev2_group"))
         & ~group.eqNullSafe(F.col("prev_group"))).cast("int").alias("is_ping_pong_step"),
        F.when(waiting, F.col("step_duration_hrs"))
        .otherwise(F.when(F.col("step_duration_hrs").isNotNull(), F.lit(0.0)))
        .alias("waiting_dwell_hrs"),
        F.coalesce(F.when(active, F.col("step_duration_hrs")), F.lit(0.0)).alias("active_dwell_hrs"),
    )


def trace_step_features(traces: DataFrame, cfg: CaseflowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per-event next state/team, step hours and indicators, from traces in update order."""
    feats = step_features(ordered_steps(traces, cfg), cfg)
    return feats.select(
        cfg.case_col, "step", cfg.state_col, cfg.group_col,
        "next_state", "next_group", "step_duration_hrs", "is_handoff",
        "is_ping_pong_step", "waiting_dwell_hrs", "active_dwell_hrs",
    )


def collapsed_ping_pong(traces: DataFrame, cfg: CaseflowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ping-pong returns counted on each ticket's sequence of teams with nulls and repeats removed.

    The default count compares adjacent *events*, so A, B, B, A is not a
    return and A, null, A is.  Here the team sequence is first reduced to
    its known teams with consecutive repeats collapsed (A, B, B, A becomes
    A, B, A), and a return is a team equal to the one two places back.  Both
    passes reuse the skew-safe ordering.  One row per ticket with a known team.
    """
    case, group = cfg.case_col, cfg.group_col
    known = ordered_steps(traces.filter(F.col(group).isNotNull()), cfg)
    runs = known.filter(~F.col(group).eqNullSafe(F.col("prev_group"))).select(
        case, cfg.order_col, cfg.event_time_col, cfg.state_col, group, cfg.resolver_col)
    again = ordered_steps(runs, cfg)
    return again.groupBy(case).agg(
        F.sum(F.col(group).eqNullSafe(F.col("prev2_group")).cast("int")).cast("long").alias("ping_pong_count")
    ).withColumn("is_ping_pong", (F.col("ping_pong_count") > 0).cast("int"))
