"""Root-cause rules: one- and two-item conditions that predict a missed service level.

The consequent is fixed (a breach) and antecedents have at most two items,
so instead of a frequent-itemset miner every candidate is counted exactly in
one pass: a single ``GROUPING SETS`` aggregation over the 5 single columns
and the 10 column pairs.  The aggregation is partial on the map side, so the
shuffle carries one row per (grouping, value combination, map task).
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.config import DEFAULT_CONFIG, CaseflowConfig
from caseflow.functions import round_half_even

ITEM_COLUMNS = ("Category", "Priority", "Handoffs", "WaitTime", "PingPong")
BREACHED = "Outcome: SLA Breached"
MET = "Outcome: SLA Met"

RULE_SCHEMA = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("Antecedent", T.StringType()),
    T.StructField("Consequent", T.StringType()),
    T.StructField("Support", T.DoubleType()),
    T.StructField("Confidence", T.DoubleType()),
    T.StructField("Lift", T.DoubleType()),
    T.StructField("Frequency", T.LongType()),
])


def top_values(df: DataFrame, col: str, k: int) -> DataFrame:
    """The ``k`` most frequent values of a column (ties by value); at most ``k`` rows."""
    return (df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.col("_n").desc(), F.col(col).asc()).limit(k).select(col))


def handoff_band(col) -> F.Column:
    """Right-closed bands of handoff counts: 0-1, 2-3, 4-100; anything else is ``nan``."""
    return (F.when((col > -1) & (col <= 1), "Handoffs: 0-1")
            .when((col > 1) & (col <= 3), "Handoffs: 2-3")
            .when((col > 3) & (col <= 100), "Handoffs: 4+")
            .otherwise("nan"))


def wait_band(col) -> F.Column:
    """Right-closed bands of waiting hours: up to 2, up to 24, up to 10000; else ``nan``."""
    return (F.when((col > -1) & (col <= 2), "Wait: Low (<2h)")
            .when((col > 2) & (col <= 24), "Wait: Med (2-24h)")
            .when((col > 24) & (col <= 10000), "Wait: High (>24h)")
            .otherwise("nan"))


def breach_transactions(store: DataFrame, cfg: CaseflowConfig = DEFAULT_CONFIG, named: DataFrame | None = None) -> DataFrame:
    """Each ticket as five categorical items plus its outcome.

    Categories outside the most frequent ``rule_top_categories`` of ``named``
    (by default these tickets themselves) collapse to ``Cat: Other``; the top
    list is at most that many rows and is broadcast.
    """
    top = top_values(store if named is None else named, "category", cfg.rule_top_categories).withColumn("_top", F.lit(True))
    tx = store.join(F.broadcast(top), "category", "left")
    return tx.select(
        cfg.case_col,
        F.when(F.col("_top"), F.concat(F.lit("Cat: "), F.col("category")))
        .otherwise(F.lit("Cat: Other")).alias("Category"),
        F.concat(F.lit("Priority: "), F.col("priority")).alias("Priority"),
        handoff_band(F.col("total_handoffs")).alias("Handoffs"),
        wait_band(F.col("total_wait_hours")).alias("WaitTime"),
        F.when(F.col("is_ping_pong") == 1, "PingPong: Yes").otherwise("PingPong: No").alias("PingPong"),
        F.when(F.col("is_breached") == 1, BREACHED).otherwise(MET).alias("Target"),
    )


def breach_base_rate(tx: DataFrame) -> DataFrame:
    """Tickets, breached tickets and the overall breach share (one row)."""
    return tx.agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("Target") == BREACHED).alias("breached"),
    ).select("tickets", "breached", F.try_divide(F.col("breached"), F.col("tickets")).alias("base_rate"))


def _groupings(cols: tuple[str, ...], max_len: int) -> list[tuple[str, ...]]:
    sets: list[tuple[str, ...]] = []
    for size in range(1, max_len + 1):
        sets.extend(combinations(cols, size))
    return sets


def antecedent_breach_counts(tx: DataFrame, cols: tuple[str, ...] = ITEM_COLUMNS, max_len: int = 2,
                             min_count: int = 50) -> DataFrame:
    """Matches ``n`` and breaches ``b`` of every 1- and 2-item antecedent with ``n >= min_count``."""
    sets = _groupings(cols, max_len)
    width = len(cols)
    # grouping_id has bit (width - 1 - i) set when column i is not grouped.
    names = {}
    for s in sets:
        gid = sum(1 << (width - 1 - i) for i, c in enumerate(cols) if c not in s)
        names[gid] = ",".join(s)
    gid_name = F.create_map(*[x for g, n in sorted(names.items()) for x in (F.lit(g), F.lit(n))])
    agg = tx.groupingSets([list(s) for s in sets], *cols).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("Target") == BREACHED).alias("b"),
    )
    in_set = [F.when(F.col("_gid").bitwiseAND(F.lit(1 << (width - 1 - i))) == 0, F.col(c))
              for i, c in enumerate(cols)]
    return agg.filter(F.col("n") >= min_count).select(
        gid_name[F.col("_gid")].alias("item_columns"),
        F.concat_ws(" AND ", *in_set).alias("antecedent"),
        "n", "b",
    )


def mine_breach_rules(tx: DataFrame, cfg: CaseflowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ranked breach rules: support, confidence and lift thresholds tested before rounding."""
    counts = antecedent_breach_counts(tx, ITEM_COLUMNS, 2, cfg.rule_min_count)
    base = breach_base_rate(tx)
    total = base.select("tickets").scalar()
    rate = base.select("base_rate").scalar()
    support = F.col("b") / total
    confidence = F.col("b") / F.col("n")
    lift = F.when(rate == 0, F.lit(0.0)).otherwise(confidence / rate)
    rules = (
        counts.select("antecedent", "b", support.alias("s"), confidence.alias("c"), lift.alias("l"))
        .filter((F.col("c") >= cfg.rule_min_confidence) & (F.col("l") > cfg.rule_min_lift)
                & (F.col("s") >= cfg.rule_min_support))
        .select(
            F.col("antecedent").alias("Antecedent"),
            F.lit(BREACHED).alias("Consequent"),
            round_half_even(F.col("s"), 4).alias("Support"),
            round_half_even(F.col("c"), 4).alias("Confidence"),
            round_half_even(F.col("l"), 2).alias("Lift"),
            F.col("b").alias("Frequency"),
        )
    )
    order = Window.orderBy(F.col("Confidence").desc(), F.col("Lift").desc(), F.col("Antecedent").asc())
    return rules.withColumn("rank", F.row_number().over(order)).select(*RULE_SCHEMA.names)


def validate_breach_rules(train: DataFrame, test: DataFrame, cfg: CaseflowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rules mined from the feature store of older tickets, with their confidence and lift on newer ones.

    A rule ``holds`` if both still clear the limits of mining.
    """
    mined = mine_breach_rules(breach_transactions(train, cfg), cfg)
    newer = breach_transactions(test, cfg, named=train)
    seen = antecedent_breach_counts(newer, min_count=1).select(F.col("antecedent").alias("Antecedent"), "n", "b")
    rate = breach_base_rate(newer).select("base_rate").scalar()
    confidence = F.col("test_breached") / F.nullif(F.col("test_matches"), F.lit(0))
    return (mined.join(seen, "Antecedent", "left")
            .select("rank", "Antecedent", F.col("Confidence").alias("train_confidence"), F.col("Lift").alias("train_lift"),
                    F.coalesce("n", F.lit(0)).alias("test_matches"), F.coalesce("b", F.lit(0)).alias("test_breached"))
            .withColumn("test_confidence", confidence)
            .withColumn("test_lift", F.when(F.col("test_confidence").isNull(), None).when(rate == 0, 0.0).otherwise(F.col("test_confidence") / rate))
            .withColumn("holds", F.coalesce((F.col("test_confidence") >= cfg.rule_min_confidence) & (F.col("test_lift") > cfg.rule_min_lift), F.lit(False))))


def list_rules(rules: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` top-ranked rules."""
    return rules.filter(F.col("rank") <= n).select(*RULE_SCHEMA.names)


def rule_matches(categories: DataFrame, rules: DataFrame, match: str = "substring") -> DataFrame:
    """For each category, the best-ranked rule whose antecedent mentions it.

    ``substring`` (the default) matches the category text anywhere in the
    antecedent, so ``Category 4`` also matches a rule on ``Category 42``;
    ``exact`` requires the rule's category item to be that category.  The
    rule table is small by construction (one row per kept antecedent), so it
    is broadcast to the distinct categories.
    """
    cats = categories.select("category").distinct()
    r = rules.select(F.col("rank").alias("rule_rank"), "Antecedent", "Confidence", "Lift")
    if match == "exact":
        cond = F.array_contains(F.split(F.col("Antecedent"), " AND "),
                                F.concat(F.lit("Cat: "), F.col("category")))
    else:
        cond = F.col("Antecedent").contains(F.col("category"))
    best = (
        cats.join(F.broadcast(r), cond, "inner")
        .groupBy("category")
        .agg(F.min_by(F.struct("rule_rank", "Antecedent", "Confidence", "Lift"), F.col("rule_rank")).alias("m"))
    )
    return cats.join(best, "category", "left").select(
        "category",
        F.col("m.rule_rank").alias("rule_rank"),
        F.col("m.Antecedent").alias("Antecedent"),
        F.col("m.Confidence").alias("Confidence"),
        F.col("m.Lift").alias("Lift"),
    )
