"""Decisions for dispatchers: risk tiers, actions, rule explanations and the queue.

The same decision logic serves three wordings: ``queue`` (the batch
dispatcher queue), ``card`` (a decision card for one new ticket) and
``brief`` (the short console summary).  Everything is a column expression
except the rule lookup, which matches each *distinct category* once against
the small rule table and joins the answer back to the tickets.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.config import DEFAULT_CONFIG, CaseflowConfig
from caseflow.functions import format_fixed, round_half_even
from caseflow.operators.models import predict_breach, recommend_group
from caseflow.operators.ranking import range_bucket, two_level_rank
from caseflow.operators.rules import rule_matches

# Tier labels, badges and colours, from the highest tier to the lowest.
HIGH, MEDIUM, LOW = "HIGH RISK", "MEDIUM", "LOW RISK"
BADGES = {HIGH: "CRITICAL ALERT", MEDIUM: "ELEVATED RISK", LOW: "NORMAL WORKLOAD"}
COLORS = {HIGH: "red", MEDIUM: "amber", LOW: "emerald"}

# Name shown on cards for tickets whose recommended team is unknown.
SERVICE_DESK = "Level 1 Central Service Desk"

# Action wording per tier; {g} is the team.
ACTIONS = {
    "queue": {
        HIGH: "URGENT: Bypass L1 -> Dispatch direct to {g}",
        MEDIUM: "MONITOR: Route to {g} with 24h milestone alert",
        LOW: "STANDARD: Route to {g} (Fast-track)",
    },
    "card": {
        HIGH: "URGENT: Bypass Level 1 Triage -> Dispatch Directly to {g}",
        MEDIUM: "MONITOR: Route to {g} with proactive 24h milestone reminder",
        LOW: "STANDARD: Route to {g} (Eligible for automated fast-track)",
    },
    "brief": {
        HIGH: "URGENT: Bypass Level 1 Triage -> Dispatch Directly to {g}",
        MEDIUM: "MONITOR: Route to {g} with proactive 24h milestone reminder",
        LOW: "STANDARD: Route to {g} (Eligible for automated self-heal / Fast-Track)",
    },
}

# Explanation wording: a matched rule ({a} antecedent, {x} confidence in %),
# a high-risk pattern without a rule ({c} category, {p} priority), or the standard note.
REASONS = {
    "queue": ("Matches Rule: {{{a}}} (Historical Confidence: {x}%)",
              "High risk pattern: {c} with {p} priority.",
              "Standard ticket characteristics."),
    "card": ("Matches Historical Rule: IF {{{a}}} => SLA Breach",
             "High-risk pattern: {c} combined with {p} priority triggers historical delays.",
             "Standard low-complexity ticket characteristics."),
    "brief": ("Matches Rule: IF {{{a}}} => SLA Breach ({x}% confidence, {l}x lift)",
              "Historical risk pattern: {c} with {p} priority triggers delays.",
              "Standard low-complexity ticket characteristics."),
}


def tier_of(risk: Column, cfg: CaseflowConfig = DEFAULT_CONFIG) -> Column:
    """``HIGH RISK`` at or above the high bound, ``MEDIUM`` at or above the medium bound, else ``LOW RISK``."""
    return (F.when(risk >= cfg.high_risk, HIGH).when(risk >= cfg.medium_risk, MEDIUM).otherwise(LOW))


def _by_tier(tier: Column, values: dict) -> Column:
    return F.when(tier == HIGH, values[HIGH]).when(tier == MEDIUM, values[MEDIUM]).otherwise(values[LOW])


def risk_tier(df: DataFrame, risk_col: str = "predicted_breach_risk",
              cfg: CaseflowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``risk_tier``, ``badge``, ``brief_badge`` (bracketed) and ``color``."""
    tier = tier_of(F.col(risk_col), cfg)
    badge = _by_tier(tier, BADGES)
    return df.select("*", tier.alias("risk_tier"), badge.alias("badge"),
                     F.concat(F.lit("["), badge, F.lit("]")).alias("brief_badge"),
                     _by_tier(tier, COLORS).alias("color"))


def _fill_text(template: str, **cols: Column) -> Column:
    """Text from a ``str.format``-style template with columns for its fields (``{{`` is a brace)."""
    pieces: list[Column] = []
    text = ""
    i = 0
    while i < len(template):
        ch = template[i]
        if template.startswith("{{", i) or template.startswith("}}", i):
            text += ch
            i += 2
        elif ch == "{":
            end = template.index("}", i)
            if text:
                pieces.append(F.lit(text))
                text = ""
            pieces.append(cols[template[i + 1:end]])
            i = end + 1
        else:
            text += ch
            i += 1
    if text:
        pieces.append(F.lit(text))
    return F.concat(*pieces)


def action_text(tier: Column, group: Column, style: str = "queue") -> Column:
    """Dispatcher action for a tier and team; ``card`` shows an unknown team as the service desk."""
    if style == "card":
        group = F.when(group == "Unknown", F.lit(SERVICE_DESK)).otherwise(group)
    wording = ACTIONS[style]
    return (F.when(tier == HIGH, _fill_text(wording[HIGH], g=group))
            .when(tier == MEDIUM, _fill_text(wording[MEDIUM], g=group))
            .otherwise(_fill_text(wording[LOW], g=group)))


def recommended_actions(df: DataFrame, tier_col: str = "risk_tier",
                        group_col: str = "recommended_group") -> DataFrame:
    """Add the action text in the queue, card and brief wordings."""
    tier, group = F.col(tier_col), F.col(group_col)
    return df.select("*", *[action_text(tier, group, s).alias(f"{s}_action") for s in ("queue", "card", "brief")])


def explain(df: DataFrame, rules: DataFrame, cfg: CaseflowConfig = DEFAULT_CONFIG,
            category_col: str = "category", priority_col: str = "priority",
            risk_col: str = "predicted_breach_risk", match: str = "substring") -> DataFrame:
    """Add rule-based explanations in the queue and card wordings.

    A ticket cites the best-ranked rule that mentions its category, whatever
    its risk.  Without such a rule, a risk at or above the high bound gives
    the high-risk pattern text, but only when any rule exists at all;
    otherwise the standard note.
    """
    cats = df.select(F.col(category_col).alias("category")).distinct()
    matches = rule_matches(cats, rules, match).select(
        F.col("category").alias("_cat"), F.col("Antecedent").alias("_rule_a"),
        F.col("Confidence").alias("_rule_c"), F.col("Lift").alias("_rule_l"))
    any_rule = rules.agg(F.count(F.lit(1)) > 0).scalar()
    joined = df.join(matches, F.col(category_col).eqNullSafe(F.col("_cat")), "left").drop("_cat")
    has_rule = F.col("_rule_a").isNotNull()
    high = any_rule & (F.col(risk_col) >= cfg.high_risk)
    c, p, a = F.col(category_col), F.col(priority_col), F.col("_rule_a")
    pct = format_fixed(F.col("_rule_c") * 100.0, 0)
    out = {}
    for style, (rule_t, high_t, std_t) in REASONS.items():
        rule_text = _fill_text(rule_t, a=a, x=pct, l=F.col("_rule_l").cast("string"))
        out[f"{style}_reason"] = (F.when(has_rule, rule_text)
                                  .when(high, _fill_text(high_t, c=c, p=p))
                                  .otherwise(F.lit(std_t)))
    out["rule_matched"] = has_rule
    out["rule_confidence"] = F.when(has_rule, format_fixed(F.col("_rule_c") * 100.0, 1, "%"))
    out["rule_lift"] = F.when(has_rule, format_fixed(F.col("_rule_l"), 2, "x"))
    return joined.withColumns(out).drop("_rule_a", "_rule_c", "_rule_l")


QUEUE_COLUMNS = ("queue_rank", "Ticket_ID", "Category", "Priority", "Breach_Risk", "Risk_Tier",
                 "Recommended_Action", "Explainable_Reason")
QUEUE_SCHEMA = T.StructType([T.StructField("queue_rank", T.LongType())]
                            + [T.StructField(c, T.StringType()) for c in QUEUE_COLUMNS[1:]])


def dispatch_queue(scored: DataFrame, rules: DataFrame, cfg: CaseflowConfig = DEFAULT_CONFIG,
                   order: str = "label") -> DataFrame:
    """The dispatcher queue of scored tickets.

    ``scored`` has ``number``, ``category``, ``priority``,
    ``predicted_breach_risk`` and ``recommended_group``.  The default order
    is the tier *label* (so HIGH RISK, LOW RISK, MEDIUM) then ticket id;
    ``order="risk"`` sorts HIGH, MEDIUM, LOW instead.
    """
    risk = F.col("predicted_breach_risk")
    tier = tier_of(risk, cfg)
    base = explain(scored.withColumn("_tier", tier), rules, cfg)
    q = base.select(
        F.col(cfg.case_col).alias("Ticket_ID"),
        F.col("category").alias("Category"),
        F.col("priority").alias("Priority"),
        format_fixed(risk * 100.0, 1, "%").alias("Breach_Risk"),
        F.col("_tier").alias("Risk_Tier"),
        action_text(F.col("_tier"), F.col("recommended_group"), "queue").alias("Recommended_Action"),
        F.col("queue_reason").alias("Explainable_Reason"),
    )
    if order == "risk":
        tier_key = F.when(F.col("Risk_Tier") == HIGH, 0).when(F.col("Risk_Tier") == MEDIUM, 1).otherwise(2)
    else:
        tier_key = F.col("Risk_Tier")
    ids = range_bucket(scored.select(F.col(cfg.case_col).alias("Ticket_ID")), "Ticket_ID")
    ranked = two_level_rank(q, "queue_rank", [(tier_key, True), (ids, True)],
                            [tier_key.asc(), F.col("Ticket_ID").asc()])
    return ranked.select(*QUEUE_COLUMNS)


def tier_sample(queue: DataFrame, quotas=((HIGH, 4), (MEDIUM, 3), (LOW, 3))) -> DataFrame:
    """The first tickets of each tier in queue order; each quota is a per-task top-k."""
    parts = None
    for i, (tier, k) in enumerate(quotas):
        part = (queue.filter(F.col("Risk_Tier") == tier).orderBy("queue_rank").limit(k)
                .withColumn("_tier_pos", F.lit(i)))
        parts = part if parts is None else parts.unionByName(part)
    return parts.select(
        F.row_number().over(Window.orderBy("_tier_pos", "queue_rank")).cast("int").alias("sample_rank"),
        *QUEUE_COLUMNS,
    )


def _by_id_desc(df: DataFrame, name: str) -> DataFrame:
    return two_level_rank(df, name, [(range_bucket(df, "Ticket_ID"), False)], [F.col("Ticket_ID").desc()])


def queue_by_tier(queue: DataFrame, tier: str | None = None) -> DataFrame:
    """Rows of one tier (case-insensitive) in queue order; absent, empty or ALL gives all rows by id descending."""
    if tier is None or tier.strip() == "" or tier.upper() == "ALL":
        return _by_id_desc(queue, "position").select("position", *QUEUE_COLUMNS)
    rows = queue.filter(F.upper(F.col("Risk_Tier")) == tier.upper())
    block = F.floor(F.col("queue_rank") / F.lit(65536))
    ranked = two_level_rank(rows, "position", [(block, True)], [F.col("queue_rank").asc()])
    return ranked.select("position", *QUEUE_COLUMNS)


def queue_search(queue: DataFrame, text: str, regex: bool = True) -> DataFrame:
    """All rows (by id descending) whose id, category or action contains the lowercased search text.

    The text is a regular expression by default; ``regex=False`` matches it literally.
    """
    needle = text.lower()
    cols = [F.lower(F.col(c)) for c in ("Ticket_ID", "Category", "Recommended_Action")]
    hit = None
    for c in cols:
        one = c.rlike(needle) if regex else c.contains(needle)
        hit = one if hit is None else (hit | one)
    rows = queue.filter(F.coalesce(hit, F.lit(False)))
    return _by_id_desc(rows, "position").select("position", *QUEUE_COLUMNS[1:])


def queue_page(rows: DataFrame, limit: int = 50, offset: int = 0) -> DataFrame:
    """One page of rows ordered by id descending, with the total and whether more pages follow.

    The page is a top-(offset + limit) per task, merged on the driver: cost
    grows with the page, not with the queue.
    """
    total = rows.agg(F.count(F.lit(1))).scalar()
    page = rows.orderBy(F.col("Ticket_ID").desc()).offset(offset).limit(limit)
    return page.select(
        (F.row_number().over(Window.orderBy(F.col("Ticket_ID").desc())) - 1 + offset).cast("long").alias("position"),
        *QUEUE_COLUMNS[1:],
        total.alias("total_matches"),
        (F.lit(offset + limit) < total).alias("has_more"),
    )


def queue_page_at(rows: DataFrame, limit: int = 50, offset: int = 0) -> DataFrame:
    """The same page from rows that already have their 1-based ``position``, as saved by position.

    The range of positions reaches the scan, so a deep page costs no more than the first.
    """
    total = rows.agg(F.count(F.lit(1))).scalar()
    return rows.where(F.col("position").between(offset + 1, offset + limit)).select(
        (F.col("position") - 1).alias("position"), *QUEUE_COLUMNS[1:],
        total.alias("total_matches"), (F.lit(offset + limit) < total).alias("has_more"))


def intake_defaults(intake: DataFrame, cfg: CaseflowConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per request id, with each missing field set to the service default."""
    requests = intake.dropDuplicates(["request_id"])
    filled = [F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in cfg.intake_defaults.items()]
    return requests.select("request_id", *filled)


def kpi_summary(queue: DataFrame, rules: DataFrame, auc: DataFrame, routing: DataFrame,
                bottleneck: DataFrame) -> DataFrame:
    """Dashboard headline figures from saved results; empty inputs give zeros and nulls."""
    tier = F.col("Risk_Tier")
    return queue.agg(
        F.count(F.lit(1)).alias("total_queued"),
        F.count_if(tier == HIGH).alias("high_risk_count"),
        F.count_if(tier == MEDIUM).alias("med_risk_count"),
        F.count_if(tier == LOW).alias("low_risk_count"),
    ).select(
        "*",
        rules.agg(F.count(F.lit(1))).scalar().alias("rules_count"),
        auc.agg(F.max("auc")).scalar().alias("model_auc"),
        routing.agg(F.max("accuracy")).scalar().alias("routing_accuracy"),
        bottleneck.agg(F.max("label")).scalar().alias("top_bottleneck"),
    )


CARD_COLUMNS = ("request_id", "category", "subcategory", "breach_probability", "breach_probability_raw",
                "risk_tier", "badge", "color", "recommended_group", "recommended_action",
                "explainable_reason", "rule_matched", "rule_confidence", "rule_lift")
BRIEF_COLUMNS = ("request_id", "breach_probability", "risk_tier", "brief_badge", "recommended_group",
                 "recommended_action", "explainable_reason")


def _scored(requests: DataFrame, breach_model, routing_model) -> DataFrame:
    """Requests with the results of both models.

    De-duplicated requests are few bytes each but costly to score, so they are dealt evenly to all cores first.
    """
    cores = requests.sparkSession.sparkContext.defaultParallelism
    return recommend_group(routing_model, predict_breach(breach_model, requests.repartition(cores, "request_id")))


def score_tickets(intake: DataFrame, breach_model, routing_model, rules: DataFrame,
                  cfg: CaseflowConfig = DEFAULT_CONFIG, style: str = "card") -> DataFrame:
    """Decision cards for new tickets: defaults, both models, tier, action and rule explanation.

    ``style="brief"`` returns the short summary.
    """
    scored = _scored(intake_defaults(intake, cfg), breach_model, routing_model)
    cards = explain(risk_tier(scored, "predicted_breach_risk", cfg), rules, cfg)
    action_style = "brief" if style == "brief" else "card"
    out = cards.select(
        "*",
        F.col("predicted_breach_risk").alias("breach_probability_raw"),
        round_half_even(F.col("predicted_breach_risk") * 100.0, 1).alias("breach_probability"),
        action_text(F.col("risk_tier"), F.col("recommended_group"), action_style).alias("recommended_action"),
        F.col(f"{action_style}_reason").alias("explainable_reason"),
    )
    return out.select(*(BRIEF_COLUMNS if style == "brief" else CARD_COLUMNS))


def brief_cards(scored: DataFrame, rules: DataFrame, cfg: CaseflowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Short decision cards for scored tickets, for console or chat delivery."""
    cards = explain(risk_tier(scored, "predicted_breach_risk", cfg), rules, cfg)
    return cards.select(
        F.col(cfg.case_col).alias("Ticket_ID"), F.col("predicted_breach_risk").alias("Breach_Probability"),
        F.col("risk_tier").alias("Risk_Tier"), F.col("brief_badge").alias("Badge"), F.col("recommended_group").alias("Recommended_Group"),
        action_text(F.col("risk_tier"), F.col("recommended_group"), "brief").alias("Recommended_Action"),
        F.col("brief_reason").alias("Explainable_Reason"))


def score_text_only(requests: DataFrame, breach_model, routing_model, rules: DataFrame,
                    cfg: CaseflowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Short decision cards for requests of which only the text fields are known, such as mail imports.

    All else gets the scorer's defaults.  Texts are scored as they are; a null
    text counts as one that no training ticket has.
    """
    filled = (requests.dropDuplicates(["request_id"]).select("request_id", *cfg.category_cols)
              .withColumns({name: F.lit(value) for name, value in cfg.scorer_defaults.items()}))
    scored = _scored(filled, breach_model, routing_model)
    return brief_cards(scored, rules, replace(cfg, case_col="request_id")).withColumnRenamed("Ticket_ID", "request_id")
