"""What was known of a ticket after each of its steps.

Every value comes from the step itself and those before it, so later steps
never change what is said of an earlier one.  Running values need a window in
step order; a ticket with more steps than ``max_rows_per_trace_slice`` is cut
into slices of that many steps, and each slice starts from the totals of the
slices before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.config import DEFAULT_CONFIG, CaseflowConfig
from caseflow.functions import hours_between

SO_FAR_NUMBERS = ("step", "age_hours", "handoffs_so_far", "returns_so_far", "wait_hours_so_far")


def _first_known(name: str) -> Column:
    return F.first(name, ignorenulls=True)


def _running(steps: DataFrame, firsts: list[str], highest: list[str], sums: list[str], earlier_sums: list[str],
             cfg: CaseflowConfig) -> DataFrame:
    """Replaces columns by their first known value, maximum or sum up to each step; ``earlier_sums`` leave out the step itself."""
    case = cfg.case_col
    sliced = steps.withColumn("_slice", F.floor((F.col("step") - 1) / F.lit(cfg.max_rows_per_trace_slice)))
    kinds = {**{c: _first_known for c in firsts}, **{c: F.max for c in highest}, **{c: F.sum for c in sums + earlier_sums}}

    # Totals of each slice, added up over the slices before: nothing for tickets with one slice.
    totals = sliced.groupBy(case, "_slice").agg(
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("step"))).alias(c) if c in firsts else kind(c).alias(c) for c, kind in kinds.items()])
    before = Window.partitionBy(case).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(case, "_slice", *[kind(c).over(before).alias(f"_before_{c}") for c, kind in kinds.items()]).where("_slice > 0")

    order = Window.partitionBy(case, "_slice").orderBy("step")
    up_to, earlier = (order.rowsBetween(Window.unboundedPreceding, last) for last in (0, -1))
    local = sliced.withColumns({c: kind(c).over(earlier if c in earlier_sums else up_to) for c, kind in kinds.items()})
    joined = local.join(carried, [case, "_slice"], "left")

    def whole(c: str) -> Column:
        past, here = F.col(f"_before_{c}"), F.col(c)
        if c in firsts:
            return F.coalesce(past, here)
        return F.greatest(past, here) if c in highest else F.coalesce(past, F.lit(0)) + F.coalesce(here, F.lit(0))

    return joined.select(*[whole(c).alias(c) if c in kinds else F.col(c) for c in steps.columns])


def known_so_far(steps: DataFrame, events: DataFrame, cfg: CaseflowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each step with the ticket's intake fields, age, handoffs, returns and waiting hours as known right after it.

    ``steps`` are step features, ``events`` the cleaned events they come from.
    Intake texts are the first known ones so far (else ``Unknown``) and a
    presence flag is 1 once any step had it.  The age is -1 where a time is unknown.
    """
    key, group = [cfg.case_col, cfg.order_col], F.col(cfg.group_col)
    fields = [cfg.opened_col, *cfg.category_cols, *cfg.flag_cols]
    # Copies of an update say the same; one of them describes all their steps.
    described = events.select(*key, *fields).dropDuplicates(key)
    arrived = (F.col("step") > 1) & group.isNotNull() & ~group.eqNullSafe(F.col("prev_group"))
    rows = steps.join(described, key).select(
        cfg.case_col, "step", cfg.event_time_col, cfg.state_col, cfg.group_col, *fields,
        arrived.cast("int").alias("handoffs_so_far"), F.col("is_ping_pong_step").alias("returns_so_far"),
        F.col("waiting_dwell_hrs").alias("wait_hours_so_far"))
    known = _running(rows, [cfg.opened_col, *cfg.category_cols], list(cfg.flag_cols), ["handoffs_so_far", "returns_so_far"],
                     ["wait_hours_so_far"], cfg)
    opened = F.col(cfg.opened_col)
    texts = (*cfg.category_cols, cfg.state_col, cfg.group_col)
    return known.withColumns({c: F.coalesce(F.col(c), F.lit(cfg.unknown)) for c in texts}).withColumns({
        "open_hour": F.hour(opened), "open_dayofweek": F.weekday(opened),
        "age_hours": F.coalesce(hours_between(opened, F.col(cfg.event_time_col)), F.lit(-1.0))})
