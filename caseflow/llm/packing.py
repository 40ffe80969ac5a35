"""Packing tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caseflow.llm.words import text_batches

_PLAIN_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
#: In a run of white space the last character belongs to what follows.
_SPLIT = _PLAIN_SPLIT.removesuffix(r"\s+") + r"\s+(?!\S)|\s+"
_SPACE_RUN = re.compile(r"\s\s")
_PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


@functools.cache
def load_encoder(vocabulary: str, split: str = _SPLIT) -> tiktoken.Encoding:
    """An encoder for a byte-level BPE ``tokenizer.json`` whose ids follow the order of its merges."""
    with open(vocabulary, encoding="utf-8") as f:
        spec = json.load(f)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    to_byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(to_byte[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=split, mergeable_ranks=ranks, special_tokens=special)


@functools.cache
def _slow_encoder(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary)


def token_ids(text: str, vocabulary: str) -> np.ndarray:
    """The ids of a text.  The fast encoder can't split very long white space, so such texts take the slow one.

    Texts without runs of white space need no look-ahead, which takes a quarter of the time.
    """
    try:
        split = _SPLIT if _SPACE_RUN.search(text) else _PLAIN_SPLIT
        return load_encoder(vocabulary, split).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(_slow_encoder(vocabulary).encode(text, add_special_tokens=False).ids, np.uint32)


def token_pieces(docs: DataFrame, vocabulary: str, size: int, end_id: int) -> DataFrame:
    """The token ids of every document and the end id, cut into pieces of at most ``size``.

    ``ids`` holds them as little-endian unsigned 32-bit numbers.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.append(token_ids(text or "", vocabulary), end_id).astype("<u4")
                rows += [(doc_id, i, min(size, len(ids) - i), len(ids), ids[i:i + size].tobytes())
                         for i in range(0, len(ids), size)]
            types = [pa.int64()] * 4 + [pa.binary()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                  ["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, _PIECES)


def first_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each length; the lengths must not increase.

    A tournament tree over the bins holds the largest free space below each
    node, so the first bin with enough space is found from the root in
    logarithmic time.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    free = [size] * (2 * leaves)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        node = 1
        while node < leaves:
            node *= 2
            if free[node] < length:
                node += 1
        bins[i], offsets[i] = node - leaves, size - free[node]
        free[node] -= length
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def spread_texts(docs: DataFrame, least: int = 2**26) -> tuple[DataFrame, int]:
    """The documents so placed that all cores share the work on their texts, and the total size in bytes.

    One task reads a whole row group of a Parquet file, and some writers put a
    million rows into one.  So where a task has clearly more than a core's share of
    the texts, and over ``least`` bytes, the rows are shuffled; otherwise they don't move.
    """
    # Every document counts 16 bytes more, as empty ones have a token too.
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    tasks = docs.groupBy(F.spark_partition_id()).agg(F.sum(size).alias("bytes"))
    total, largest = tasks.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.coalesce(F.max("bytes"), F.lit(0))).first()
    cores = docs.sparkSession.sparkContext.defaultParallelism
    if largest > max(least, 1.5 * total / cores):
        docs = docs.repartition(max(cores, total // least + 1), "doc_id", "text")
    return docs, total


def pack_documents(docs: DataFrame, vocabulary: str, size: int = 2048, end_id: int = 1,
                   group_bytes: int = 2**22) -> DataFrame:
    """Packs all documents into sequences of at most ``size`` tokens.

    A document is its token ids and then ``end_id``; null counts as the empty
    text.  Longer documents are cut at multiples of ``size``.  The pieces are
    dealt at random (by a hash) to groups of about ``group_bytes`` of text, and each
    group is packed on its own by first-fit decreasing.  Rows that repeat a
    doc_id, or have none, are packed like any other.  Only ``doc_id`` and
    ``text`` are read.

    Returns one row per piece: doc_id, start, length, doc_tokens, ids,
    sequence_id and offset (its place in the sequence, without gaps from 0).
    """
    docs, total = spread_texts(docs.select("doc_id", "text"))
    groups = total // group_bytes + 1

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending"), ("ids", "ascending")])
        bins, offsets = first_fit_decreasing(table["length"].to_numpy(), size)
        group = table["group"][0].as_py()
        return table.drop_columns(["group"]).append_column("sequence_id", pa.array(bins + (group << 32))).append_column("offset", pa.array(offsets))

    pieces = token_pieces(docs, vocabulary, size, end_id)
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(pack, _PIECES + ", sequence_id long, offset long")
