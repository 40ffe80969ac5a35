"""Helpers that the corpus operators share: checkpoints, joins with groups, Bloom filters."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.session import work_root

#: Largest Bloom filter that is sent to every executor: 2**25 words of 64 bits, 256 MB.
MAX_FILTER_WORDS = 2**25

_BLOCK = 64


def checkpointed(df: DataFrame) -> DataFrame:
    """Computes ``df`` once and keeps it in the shared checkpoint folder."""
    work_root(df.sparkSession)
    return df.checkpoint()


def release_shuffles(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle files of finished steps.

    It does so when the driver collects its garbage, which a driver with free
    memory puts off; the files of a job with many steps would pile up until then.
    """
    spark.sparkContext._jvm.System.gc()


def stored(df: DataFrame) -> DataFrame:
    """Computes ``df`` once as a compressed table in the shared folder, for large intermediate results.

    Like checkpoints, such tables stay until the folder is cleared.
    """
    path = f"{work_root(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], most: int = 20_000) -> DataFrame:
    """Adds the columns of ``groups`` (one row per non-null key) to ``rows``; rows without a group get nulls.

    Up to ``most`` groups are broadcast, so that no row moves.  More are joined
    by a shuffle in which Spark splits the partition of a hot group; it can do
    so because ``groups`` is a checkpointed table.
    """
    few = groups.count() <= most
    return rows.join(F.broadcast(groups) if few else groups, keys, "left")


def _word(hash64: Column, words: int) -> Column:
    return F.pmod(F.shiftrightunsigned(hash64, 24), F.lit(words))


def _bits(hash64: Column) -> list[Column]:
    """Four bit positions in the hash's word, from its lowest 24 bits."""
    return [F.shiftrightunsigned(hash64, 6 * k).bitwiseAND(F.lit(63)).cast("int") for k in range(4)]


def _bit(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def filter_words(rows: int) -> int:
    """Words for about 16 bits a row, as a power of two up to the bound."""
    return min(MAX_FILTER_WORDS, max(_BLOCK, 1 << (max(rows, 1) // 4).bit_length()))


def _blocks(words: DataFrame) -> DataFrame:
    """Packs (word, bits) rows into blocks of 64 words, the rows that are broadcast."""
    return (words.groupBy((F.col("word") / _BLOCK).cast("int").alias("block"))
            .agg(F.map_from_entries(F.collect_list(F.struct((F.col("word") % _BLOCK).cast("int"), "bits"))).alias("m"))
            .select("block", F.transform(F.sequence(F.lit(0), F.lit(_BLOCK - 1)),
                                         lambda i: F.coalesce(F.col("m")[i], F.lit(0).cast("long"))).alias("filter")))


def repeat_filter(hashes: DataFrame, words: int) -> DataFrame:
    """A Bloom filter of the 64-bit values that ``hashes`` (one column) holds more than once.

    Every value sets four bits of one word.  A bit that is set once only belongs
    to a single value, so the filter keeps the bits that are set again.
    """
    h = F.col(hashes.columns[0])
    again = (hashes.select(_word(h, words).alias("word"), F.explode(F.array(*_bits(h))).alias("bit"))
             .groupBy("word", "bit").count().where("count > 1"))
    return checkpointed(_blocks(again.groupBy("word").agg(F.bit_or(_bit(F.col("bit"))).alias("bits"))))


def member_filter(hashes: DataFrame, words: int) -> DataFrame:
    """A Bloom filter of all 64-bit values in ``hashes`` (one column)."""
    h = F.col(hashes.columns[0])
    mask = _mask(h)
    return checkpointed(_blocks(hashes.groupBy(_word(h, words).alias("word")).agg(F.bit_or(mask).alias("bits"))))


def _mask(hash64: Column) -> Column:
    a, b, c, d = (_bit(p) for p in _bits(hash64))
    return a.bitwiseOR(b).bitwiseOR(c).bitwiseOR(d)


def flag_possible(rows: DataFrame, hash64: Column, blocks: DataFrame, words: int, flag: str) -> DataFrame:
    """Adds the boolean ``flag``: false only where ``hash64`` is surely not in the filter.

    The filter is broadcast; its size is bounded by ``MAX_FILTER_WORDS``.  The
    rows don't move.
    """
    word = _word(hash64, words)
    named = blocks.select(F.col("block").alias("__block"), F.col("filter").alias("__filter"))
    joined = rows.join(F.broadcast(named), (word / _BLOCK).cast("int") == F.col("__block"), "left")
    held = F.col("__filter")[(word % _BLOCK).cast("int")].bitwiseAND(_mask(hash64)) == _mask(hash64)
    return joined.withColumn(flag, F.coalesce(held, F.lit(False))).drop("__block", "__filter")


def split_by_ids(docs: DataFrame, ids: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows of ``docs`` whose key is in ``ids`` (distinct, non-null), and all other rows.

    A Bloom filter lets most rows outside ``ids`` pass without a shuffle.
    """
    ids = checkpointed(ids.select(F.col(ids.columns[0]).alias("__id")))
    words = filter_words(ids.count())
    blocks = member_filter(ids.select(F.xxhash64("__id")), words)
    flagged = flag_possible(docs, F.xxhash64(F.col(key)), blocks, words, "__possible")
    maybe = flagged.where("__possible").drop("__possible")
    sure = flagged.where("not __possible").drop("__possible")
    match = F.col(key) == F.col("__id")
    return maybe.join(ids, match, "left_semi"), sure.unionByName(maybe.join(ids, match, "left_anti"))
