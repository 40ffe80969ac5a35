"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard similarity."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.components import connected_components
from caseflow.llm.shared import checkpointed, join_groups, release_shuffles, split_by_ids
from caseflow.llm.words import joined_words, mix, shingle_set, text_batches

#: Bands of a signature, and the most coordinates in each.
BANDS, MOST_ROWS = 36, 7

_SHIFTS = np.arange(BANDS * MOST_ROWS, dtype=np.uint32)[:, None]
_MIXERS = np.random.default_rng(11).integers(1, 2**63, MOST_ROWS, dtype=np.uint64) | np.uint64(1)


def band_rows(percent: int) -> int:
    """Coordinates per band: the most with which a pair of this similarity is missed at most once in a million times.

    That is 7 for 85 percent and 5 for 80.
    """
    return max((r for r in range(1, MOST_ROWS + 1) if (1 - (percent / 100) ** r) ** BANDS <= 1e-6), default=1)


def signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """The first ``size`` MinHash coordinates of a non-empty shingle set, from two permutations.

    The first permutation places the shingles on a circle of 2**32 positions.
    Coordinate k is the least value of the second one after a shift by k.
    """
    placed = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(size, 2**32 - 1, np.uint32)
    for i in range(0, len(placed), 512):
        y = placed[i:i + 512] + _SHIFTS[:size]
        y *= np.uint32(0x9E3779B1)
        y ^= y >> np.uint32(15)
        y *= np.uint32(0x85EBCA77)
        np.minimum(least, y.min(axis=1), out=least)
    return least


def band_keys(shingles: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit bucket key per band of ``rows`` coordinates; keys of different bands differ."""
    bands = signature(shingles, BANDS * rows).reshape(BANDS, rows).astype(np.uint64)
    return mix((bands * _MIXERS[:rows]).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _set_key(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _describe(batches: Iterator[pa.RecordBatch], band_size: int) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        seen: dict[bytes, tuple] = {}
        rows = []
        for text in batch.column(1).to_pylist():
            joined = joined_words(text)
            if joined not in seen:
                s = shingle_set(joined)
                seen[joined] = (len(s), _set_key(s), band_keys(s, band_size)) if len(s) else (0, None, None)
            rows.append(seen[joined])
        yield pa.record_batch([batch.column(0), pa.array([r[0] for r in rows], pa.int64()),
                               pa.array([r[1] for r in rows], pa.binary()),
                               pa.array([r[2] for r in rows], pa.list_(pa.int64()))],
                              ["doc_id", "n_shingles", "set_key", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        sets = [shingle_set(joined_words(t)) for t in batch.column(0).to_pylist()]
        yield pa.record_batch([pa.array([_set_key(s) for s in sets], pa.binary()),
                               pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["set_key", "shingles"])


def _alike(a: Column, b: Column, percent: int) -> Column:
    """Set sizes that allow the wanted similarity."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _with_sets(pairs: DataFrame, sets: DataFrame, common: DataFrame | None = None) -> DataFrame:
    """Adds the shingle sets ``sa`` and ``sb`` to the pairs (a, b), and a's row of ``common`` where given.

    A set with many partners is copied to 256 groups of them, so no task gets all.
    """
    pairs = pairs.withColumn("salt", F.pmod(F.xxhash64("b"), F.lit(256)))
    left = pairs.select("a", "salt").distinct().join(sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("sa")), "a")
    if common is not None:
        left = left.join(common, "a", "left")
    right = pairs.join(sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("sb")), "b")
    return right.join(left, ["a", "salt"]).drop("salt")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""
    return (_with_sets(pairs, sets).withColumn("both", F.size(F.array_intersect("sa", "sb")))
            .where(F.col("both") * 100 >= (F.size("sa") + F.size("sb") - F.col("both")) * percent).select("a", "b"))


def _common_differences(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """For each a with many partners b: the shingles in which it differs from an eighth of them or more, by a sample of 32 to 64."""
    many = checkpointed(pairs.groupBy("a").agg(F.count("*").alias("partners")).where("partners >= 64"))
    sample = join_groups(pairs, many, ["a"]).where("pmod(xxhash64(b), partners div 32) = 0").select("a", "b")
    differing = _with_sets(sample, sets).select("a", F.explode(F.concat(F.array_except("sa", "sb"), F.array_except("sb", "sa"))).alias("shingle"))
    return (differing.groupBy("a", "shingle").count().where("count >= 4")
            .groupBy("a").agg(F.sort_array(F.collect_list("shingle")).alias("common")))


def _unconnected_pairs(stars: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets b that may reach the similarity, of those that share an a in ``stars`` (a, b, part, linked) but no part.

    Copies of one text share most of their shingles even where they are too
    unlike to link, so whole sets would bring nearly all pairs together.  Each
    set is therefore reduced to its difference from a: the shingles that only one
    of the two has.  The difference between two sets is also that between their
    differences.  If it is small enough for a link while one of them isn't linked
    to a, the two differences share more than half of the smaller one.  With
    the shingles in one order, those that few differences hold first, they then
    share one of the first.  (Two sets whose differences are small enough not to
    need any shared shingle are both linked to a.)
    """
    # Sets of n and m shingles are linked if they differ in at most (n + m) * loose / tight shingles.
    loose, tight = 100 - percent, 100 + percent
    none = F.array().cast("array<bigint>")
    added, removed = F.array_except("sb", "sa"), F.array_except("sa", "sb")
    ordered = F.concat(F.array_except(added, "common"), F.array_except(removed, "common"), F.array_intersect("common", F.concat(added, removed)))
    few = F.expr(f"size - greatest(0, floor((size * {tight} + (n_a - n) * {loose}) / {2 * tight}))").cast("int")
    most = F.expr(f"n * {loose} div {percent} + 1").cast("int")
    reduced = (_with_sets(stars, sets, _common_differences(stars, sets)).withColumn("common", F.coalesce("common", none))
               .select("a", "b", "part", "linked", F.size("sb").alias("n"), F.size("sa").alias("n_a"), ordered.alias("rest"))
               .withColumn("size", F.size("rest")).withColumn("most", F.when(~F.col("linked"), most).otherwise(0))
               .withColumn("few", F.when(F.col("linked"), few).otherwise(F.least(few, F.expr(f"n * {loose} div {2 * percent} + 1").cast("int")))))
    reduced = checkpointed(reduced.withColumn("rest", F.slice("rest", 1, F.greatest("most", "few"))))
    larger = (reduced.where("not linked")
              .select("a", "b", "part", "n", "size", F.posexplode(F.slice("rest", 1, F.col("most"))).alias("at", "shingle")))
    smaller = reduced.select("a", "linked", *(F.col(c).alias(f"{c}_2") for c in ("b", "part", "n", "size")),
                             F.posexplode(F.slice("rest", 1, F.col("few"))).alias("at_2", "shingle"))
    follow = F.least(F.col("size") - F.col("at"), F.col("size_2") - F.col("at_2"))
    return (larger.join(smaller, ["a", "shingle"]).where("part <> part_2 and (linked or size > size_2 or size = size_2 and b < b_2)")
            .where(follow * 2 * tight >= (F.col("size") + F.col("size_2")) * tight - (F.col("n") + F.col("n_2")) * loose)
            .select(F.col("b").alias("a"), F.col("b_2").alias("b")).distinct())


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row per document with the group of near copies that it belongs to.

    Documents are linked when their sets of distinct five-word shingles have a
    Jaccard similarity of at least ``percent`` / 100; a text of fewer words is
    one shingle.  Documents with equal sets are handled as one.  The others meet
    in the buckets of their MinHash bands, and each candidate pair is checked on
    the full sets.  In a bucket, all members are first compared with the most
    typical one.  Where that leaves members unconnected, all pairs that can still
    be alike are found by how they differ from it, so that no link is lost.

    Null, empty and blank texts have no shingles and no links.  Rows that repeat
    a doc_id are described one by one.  Rows with a null doc_id are kept and
    never linked.  Only ``doc_id`` and ``text`` are read.  Returns doc_id,
    n_shingles, component_id (the smallest doc_id of the group) and kept.
    """
    texts = docs.select("doc_id", "text")
    band_size = band_rows(percent)
    rows = checkpointed(texts.mapInArrow(lambda batches: _describe(batches, band_size), "doc_id long, n_shingles long, set_key binary, bands array<long>"))
    known = rows.where("doc_id is not null and set_key is not null")
    classes = checkpointed(known.groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"),
                                                        F.any_value("n_shingles").alias("n"), F.any_value("bands").alias("bands")))
    spread = classes.select(F.explode("bands").alias("bucket"), "first_id", "set_key", "n")
    shared = checkpointed(spread.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1"))
    meeting = checkpointed(join_groups(split_by_ids(spread, shared.select("bucket"), "bucket")[0], shared, ["bucket"]))
    sets = checkpointed(split_by_ids(texts, meeting.select("first_id").distinct(), "doc_id")[0].select("text")
                        .mapInArrow(_sets, "set_key binary, shingles array<long>").dropDuplicates(["set_key"]))
    release_shuffles(docs.sparkSession)

    # The head of a bucket is the set that meets most others anywhere: the most typical copy.
    met = meeting.groupBy("set_key").agg(F.sum("members").alias("met"))
    heads = checkpointed(meeting.join(met, "set_key").groupBy("bucket").agg(F.max(F.struct("met", F.col("set_key").alias("a"), F.col("n").alias("n_a"))).alias("head"))
                         .select("bucket", "head.a", "head.n_a"))
    stars = checkpointed(join_groups(meeting.select("bucket", "set_key", "n"), heads, ["bucket"])
                         .select("a", F.col("set_key").alias("b"), "n_a", "n").where("a <> b").distinct())
    links = checkpointed(_confirmed(stars.where(_alike(F.col("n"), F.col("n_a"), percent)).select("a", "b"), sets, percent))
    release_shuffles(docs.sparkSession)
    # The smallest head that a set is linked to, and that head's own: most sets of a group agree on it.
    first = checkpointed(links.groupBy("b").agg(F.min("a").alias("head")))
    second = first.select(F.col("b").alias("head"), F.col("head").alias("top"))
    tops = first.join(second, "head", "left").select("b", F.coalesce("top", "head").alias("top"))
    placed = (stars.select("a", "b").join(links.withColumn("linked", F.lit(True)), ["a", "b"], "left").join(tops, "b", "left")
              .select("a", "b", F.xxhash64(F.coalesce("top", "b")).alias("part"), F.coalesce("linked", F.lit(False)).alias("linked")))
    placed = checkpointed(placed)
    mixed = checkpointed(placed.groupBy("a").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low <> high").select("a", F.lit(True).alias("mixed")))
    rest = _unconnected_pairs(checkpointed(join_groups(placed, mixed, ["a"]).where("mixed").drop("mixed")), sets, percent)
    links = checkpointed(links.unionByName(_confirmed(rest, sets, percent)))
    del rest
    release_shuffles(docs.sparkSession)
    groups = connected_components(links)

    named = classes.select("set_key", "first_id", "copies").join(groups, F.col("set_key") == F.col("node"), "left")
    named = named.withColumn("component", F.coalesce("component", "set_key"))
    lowest = checkpointed(named.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count("*").alias("sets")))
    final = checkpointed(join_groups(named.select("component", "set_key", "copies"), lowest, ["component"])
                         .select("set_key", "component_id", "copies"))
    linked = join_groups(known.select("doc_id", "n_shingles", "set_key"), final, ["set_key"])
    single = rows.where("doc_id is null or set_key is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (linked.select("doc_id", "n_shingles", "component_id").unionByName(single)
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, with one document left of each group of near copies."""
    dropped = near_duplicates(docs, percent).where("not kept").select("doc_id").distinct()
    return split_by_ids(docs, dropped, "doc_id")[1]
