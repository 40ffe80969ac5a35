"""Mixing documents to target shares of sources, languages and topics by iterative proportional fitting.

Everything here is DataFrame operations; no Python runs on the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.shared import checkpointed, join_groups

MARGINS = ("source", "lang", "topic")


def length_topic(tokens: Column) -> Column:
    """The length class of a text, for corpora whose documents carry no topic."""
    return F.when(tokens < 100, "note").when(tokens < 500, "article").when(tokens < 2000, "essay").otherwise("book")


def tempered_targets(cells: DataFrame, power: float, share: float) -> dict[str, DataFrame]:
    """Target tokens per value of each margin: ``share`` of all tokens, dealt by (tokens of the value) ** ``power``."""
    whole = cells.agg(F.sum("tokens")).first()[0] or 0
    targets = {}
    for margin in MARGINS:
        sums = checkpointed(cells.groupBy(margin).agg(F.sum("tokens").alias("tokens")))
        scale = share * whole / (sums.agg(F.sum(F.col("tokens") ** power)).first()[0] or 1)
        targets[margin] = checkpointed(sums.select(margin, F.least(F.col("tokens") ** power * scale, "tokens").alias("target")))
    return targets


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-3) -> DataFrame:
    """Adds ``weight``: the tokens to take of each cell so that every margin meets its targets.

    ``cells`` has the margins and ``tokens``, one row per combination.  Each
    round scales the cells to one margin after the other; no cell gives more
    tokens than it has.  The rounds end when they move less than ``tolerance``
    of the weights.  A value with too few tokens for its target stays below it.
    """
    raked = cells.withColumn("weight", F.col("tokens").cast("double"))
    for margin in MARGINS:
        raked = raked.join(targets[margin].withColumnRenamed("target", f"{margin}_target"), margin)
    raked = checkpointed(raked)
    moved = 1.0
    while moved >= tolerance:
        scaled = raked.withColumn("before", F.col("weight"))
        for margin in MARGINS:
            whole = F.greatest(F.sum("weight").over(Window.partitionBy(margin)), F.lit(1e-9))
            scaled = scaled.withColumn("weight", F.least(F.col("weight") * F.col(f"{margin}_target") / whole, "tokens"))
        scaled = checkpointed(scaled)
        moved = scaled.agg(F.sum(F.abs(F.col("weight") - F.col("before"))) / F.sum("weight")).first()[0] or 0.0
        raked = scaled.drop("before")
    return raked


def mix_documents(docs: DataFrame, topic: Column | None = None, power: float = 0.7, share: float = 0.5,
                  seed: int = 1) -> DataFrame:
    """Gives every document the probability that brings the corpus to its target mix, and samples by it.

    A document weighs as many tokens as it has words.  Large sources, languages
    and topics are taken less than small ones: the target of each value follows
    its tokens to the ``power``, and in all about ``share`` of the tokens stay.
    ``topic`` is any column of ``docs``; without it the length class is used.
    The draw is a hash of doc_id, so it is the same in every run.

    Null sources, languages and topics count as values of their own, and null
    texts as texts without words, which always stay out.  Repeated rows share
    their draw.  Returns ``row`` (the whole row of ``docs``, whatever its
    columns are named), source, lang, topic, tokens, probability and sampled.
    """
    tokens = F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(r"\S+")).cast("long")
    named = lambda c: F.coalesce(c.cast("string"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("draw_id"), named(F.col("source")).alias("source"),
                       named(F.col("lang")).alias("lang"), tokens.alias("tokens"),
                       *([] if topic is None else [named(topic).alias("topic")]))
    if topic is None:
        rows = rows.withColumn("topic", length_topic(F.col("tokens")))
    cells = checkpointed(rows.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("docs")).where("tokens > 0"))
    raked = rake(cells, tempered_targets(cells, power, share))
    chances = checkpointed(raked.select(*MARGINS, "docs", (F.col("weight") / F.col("tokens")).alias("probability")))
    draw = F.pmod(F.xxhash64("draw_id", F.lit(seed)), F.lit(2**53)) / F.lit(float(2**53))
    chance = F.when(F.col("tokens") > 0, F.coalesce("probability", F.lit(0.0))).otherwise(0.0)
    return (join_groups(rows, chances, list(MARGINS)).withColumn("probability", chance)
            .select("row", *MARGINS, "tokens", "probability", (draw < F.col("probability")).alias("sampled")))
