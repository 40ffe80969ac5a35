"""Events to cases: one row per ticket from a single aggregation.

``first(x)`` / ``last(x)`` are the value at the earliest / latest event where
``x`` is not null, in trace order (event time ascending, null times last, then
the update counter).  They are ``min_by`` / ``max_by`` with the ordering key
nulled where ``x`` is null; both aggregate partially on the map side, so a
ticket with millions of rows never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.config import DEFAULT_CONFIG, CaseflowConfig
from caseflow.functions import hours_between

CASE_COLUMNS = (
    "number", "opened_at", "open_hour", "open_dayofweek",
    "category", "subcategory", "contact_type", "location", "impact", "urgency", "priority",
    "caller_id", "has_cmdb_ci", "has_problem_id", "has_rfc", "has_vendor", "has_caused_by",
    "made_sla", "is_breached", "resolution_time_hrs", "final_resolving_group",
)


def _order_key(cfg: CaseflowConfig) -> Column:
    ts = F.col(cfg.event_time_col)
    return F.struct(ts.isNull().alias("late"), ts.alias("t"), F.col(cfg.order_col).alias("s"))


def first_value(col: str, cfg: CaseflowConfig = DEFAULT_CONFIG) -> Column:
    """The column's value at the ticket's earliest event where it is not null."""
    return F.min_by(F.col(col), F.when(F.col(col).isNotNull(), _order_key(cfg)))


def last_value(col: str, cfg: CaseflowConfig = DEFAULT_CONFIG) -> Column:
    """The column's value at the ticket's latest event where it is not null."""
    return F.max_by(F.col(col), F.when(F.col(col).isNotNull(), _order_key(cfg)))


def case_table(events: DataFrame, cfg: CaseflowConfig = DEFAULT_CONFIG,
               strict_intake: bool = False) -> DataFrame:
    """One row per ticket: intake attributes, calendar features, label, resolution hours, final team.

    ``events`` are cleaned events.  Text attributes default to ``Unknown``;
    presence flags come from the ticket's first event; a ticket whose last
    known label is not ``true`` (or that has none) counts as breached.

    By default an intake attribute is its first *known* value, so a category
    entered on a later update fills the intake row.  ``strict_intake=True``
    takes the attributes from the first event only, which keeps later
    knowledge out of intake-time features.
    """
    key = _order_key(cfg)
    text_cols = cfg.category_cols + (cfg.caller_col,)
    aggs = [first_value(cfg.opened_col, cfg).alias("_opened")]
    if strict_intake:
        aggs += [F.min_by(F.col(c), key).alias(f"_first_{c}") for c in text_cols]
    else:
        aggs += [first_value(c, cfg).alias(f"_first_{c}") for c in text_cols]
    aggs.append(F.min_by(F.struct(*cfg.flag_cols), key).alias("_flags"))
    aggs += [
        last_value(cfg.label_col, cfg).alias("_label"),
        last_value(cfg.resolved_col, cfg).alias("_resolved"),
        last_value(cfg.closed_col, cfg).alias("_closed"),
        last_value(cfg.group_col, cfg).alias("_group"),
    ]
    agg = events.groupBy(cfg.case_col).agg(*aggs)

    opened = F.col("_opened")
    made_sla = F.lower(F.trim(F.col("_label"))).eqNullSafe("true")
    hours = hours_between(opened, F.coalesce(F.col("_resolved"), F.col("_closed")))
    unknown = F.lit(cfg.unknown)
    return agg.select(
        F.col(cfg.case_col),
        opened.alias(cfg.opened_col),
        F.hour(opened).alias("open_hour"),
        F.weekday(opened).alias("open_dayofweek"),
        *[F.coalesce(F.col(f"_first_{c}"), unknown).alias(c) for c in text_cols],
        *[F.col("_flags")[c].alias(c) for c in cfg.flag_cols],
        made_sla.alias("made_sla"),
        F.when(made_sla, 0).otherwise(1).alias("is_breached"),
        F.when(hours < 0, F.lit(0.0)).otherwise(hours).alias("resolution_time_hrs"),
        F.coalesce(F.col("_group"), unknown).alias("final_resolving_group"),
    )


def label_distribution(cases: DataFrame) -> DataFrame:
    """Tickets and share per breach label value."""
    total = cases.agg(F.count(F.lit(1))).scalar()
    return (
        cases.groupBy("is_breached").agg(F.count(F.lit(1)).alias("tickets"))
        .select("is_breached", "tickets", (F.col("tickets") / total).alias("share"))
    )
