"""Exact deduplication: a two-pass Bloom filter finds the few texts that may repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.shared import checkpointed, filter_words, flag_possible, join_groups, repeat_filter, split_by_ids


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document with the copy that represents its text.

    Texts are equal when they are identical after all characters of
    ``[\\x20\\x09-\\x0D]`` are deleted.  The first pass sets the bits of every
    text's hash in a Bloom filter and keeps those that are set again; the second
    pass tests each row against them.  Only rows whose text may repeat are
    shuffled and compared by their SHA-256, the rest pass straight through.
    The filter's size is bounded: past the bound it lets more unique rows
    through to the comparison, and the result stays the same.

    The longest original text of a group stays; of equally long ones, the
    smallest doc_id, where null comes last.  Null counts as the empty text.
    Rows that repeat a doc_id share its decision.  Only ``doc_id`` and ``text``
    are read, so other columns may have any name.  Returns doc_id, keep_id,
    group_size, kept and text_sha256.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")
    rows = checkpointed(docs.select("doc_id", F.char_length(text).alias("n_chars"),
                                    F.unhex(F.sha2(bare.cast("binary"), 256)).alias("sha")))
    words = filter_words(rows.count())
    repeats = repeat_filter(rows.select(F.xxhash64("sha")), words)
    flagged = flag_possible(rows, F.xxhash64("sha"), repeats, words, "maybe")
    best = F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"))
    groups = checkpointed(flagged.where("maybe").groupBy("sha").agg(F.min(best).alias("best"), F.count("*").alias("size"))
                          .where("size > 1"))
    compared = join_groups(flagged.where("maybe"), groups, ["sha"])
    alone = flagged.where("not maybe").withColumns(
        {"best": F.lit(None).cast(groups.schema["best"].dataType), "size": F.lit(None).cast("long")})
    keep = F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("best.id"))
    return compared.unionByName(alone).select(
        "doc_id", keep.alias("keep_id"), F.coalesce("size", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text no better copy represents."""
    dropped = exact_duplicates(docs).where("not kept and doc_id is not null").select("doc_id").distinct()
    return split_by_ids(docs, dropped, "doc_id")[1]
