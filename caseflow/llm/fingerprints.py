"""Context-triggered piecewise hashes: text fingerprints that stay similar when part of a text changes."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.words import mix, prefix_sums, text_batches

_LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
_WINDOW, _LEAST_BLOCK, _CHUNKS = 7, 3, 64
_RUNS = re.compile(r"(.)\1{3,}")


def fingerprint(text: str | None) -> str:
    """``block size:signature:signature at twice the block size``.

    A chunk ends where the hash of the last seven bytes is one below a multiple
    of the block size, so an edit changes only the chunks around it.  Each chunk
    gives one letter; more than three equal letters in a row count as three.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    total, inverse = prefix_sums(data)
    rolling = mix((total[_WINDOW:] - total[:-_WINDOW]) * inverse[:max(0, len(total) - _WINDOW)]) >> np.uint64(32)

    def signature(block: int) -> str:
        cuts = np.flatnonzero(rolling % np.uint64(block) == block - 1) + _WINDOW
        edges = np.unique(np.concatenate([[0], cuts, [len(data)]]))
        chunks = mix((total[edges[1:]] - total[edges[:-1]]) * inverse[edges[:-1]])
        return _RUNS.sub(r"\1\1\1", _LETTERS[chunks >> np.uint64(58)].tobytes().decode())

    block = _LEAST_BLOCK
    while block * _CHUNKS < len(data):
        block *= 2
    first, second = signature(block), signature(2 * block)
    while len(first) < _CHUNKS // 2 and block > _LEAST_BLOCK:
        block //= 2
        first, second = signature(block), first
    return f"{block}:{first}:{second}"


def _common(a: str, b: str) -> int:
    """Length of the longest common subsequence, with one bit per letter of ``a``."""
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for c in b:
        hit = row & places.get(c, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def _signature_likeness(a: str, b: str) -> float:
    """One minus the edit distance (insertions and deletions) as a share of all letters.

    Signatures without a common run of letters are unrelated: 0.
    """
    run = max(1, min(4, len(a) // 2, len(b) // 2))
    if not {a[i:i + run] for i in range(len(a) - run + 1)} & {b[i:i + run] for i in range(len(b) - run + 1)}:
        return 0.0
    return 2 * _common(a, b) / (len(a) + len(b))


def likeness(a: str, b: str) -> float:
    """Likeness of two fingerprints from 0 to 1; their block sizes must be equal or differ by a factor of two."""
    if a == b:
        return 1.0
    (x, a1, a2), (y, b1, b2) = a.split(":"), b.split(":")
    x, y = int(x), int(y)
    if x == y:
        return max(_signature_likeness(a1, b1), _signature_likeness(a2, b2))
    return _signature_likeness(a2, b1) if 2 * x == y else _signature_likeness(a1, b2) if x == 2 * y else 0.0


def _dealt(docs: DataFrame, rows_per_part: int = 2000, most_parts: int = 10_000) -> DataFrame:
    """Documents in parts by descending doc_id; each part also has the first document of the next part, as a guest.

    The last part's guest is the very first document.  The driver holds one id per part.
    """
    parts = min(most_parts, docs.count() // rows_per_part + 1)
    shares = [i / parts for i in range(1, parts)]
    cuts = np.array(sorted(set(docs.approxQuantile("doc_id", shares, 0.2 / parts) if shares else [])), np.float64)

    @F.pandas_udf("long")
    def part_of(ids: pd.Series) -> pd.Series:
        return pd.Series(len(cuts) - np.searchsorted(cuts, ids.fillna(-np.inf).to_numpy(np.float64), "left"))

    placed = docs.select(part_of("doc_id").alias("part"), "doc_id", "text")
    heads = [(r.part, r.head) for r in placed.groupBy("part").agg(F.max("doc_id").alias("head")).orderBy("part").collect()]
    known = [h for _, h in heads if h is not None]
    after = {part: next((h for _, h in heads[i + 1:] if h is not None), known[0] if known else None) for i, (part, _) in enumerate(heads)}
    guests = docs.sparkSession.createDataFrame([(p, h) for p, h in after.items()], "part long, doc_id long")
    visiting = (docs.select("doc_id", "text").join(F.broadcast(guests), "doc_id")
                .groupBy("part", "doc_id").agg(F.min(F.coalesce("text", F.lit(""))).alias("text")))
    return (placed.withColumn("guest", F.lit(False)).unionByName(visiting.withColumn("guest", F.lit(True)))
            .repartition("part").sortWithinPartitions("part", "guest", F.desc_nulls_last("doc_id"), "text"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text, of an edited version of it, and how alike they are.

    The edited text has its last third replaced by the start of the next
    document in descending order of doc_id; the first document follows the last.
    It shows how far fingerprints hold under a large edit.  Null counts as the
    empty text.  Rows that repeat a doc_id follow each other by text; null ids
    come last.  Only ``doc_id`` and ``text`` are read.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness to the edited text, to the next document).
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in text_batches(batches):
            rows = []
            for part, doc_id, text, guest in zip(*(c.to_pylist() for c in batch.columns)):
                text = text or ""
                own = fingerprint(text)
                if held and held[0] == part:
                    _, last_id, last, last_print = held
                    third = len(last) // 3
                    edited = last[:len(last) - third] + text[:third]
                    edited_print = fingerprint(edited)
                    rows.append((last_id, len(last), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), last_print, edited_print,
                                 likeness(last_print, edited_print), likeness(last_print, own)))
                held = None if guest else (part, doc_id, text, own)
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 7, types)],
                                  ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return _dealt(docs).mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                            "edited_fingerprint string, near_edited double, near_next double")
