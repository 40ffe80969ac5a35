"""Periodic runs of words: stretches in which a text repeats itself over and over."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caseflow.llm.words import span_hashes, text_batches

#: A run has at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3

_RUN = "struct<start: long, length: long, period: long>"
_RUN_TYPE = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])


def _earlier_occurrences(joined: bytes, n_words: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Word numbers whose context occurred before, with the lag to its last occurrence, for wider and wider contexts.

    A context is the word and those before it.  Within a run of period q, a
    context of q words or more last occurred exactly q words ago.  So contexts of
    ``width`` words need to give only the lags from half that width up to it, and
    each word has few lags, however often it occurs.
    """
    width, least = LEAST_WORDS * 2 // 3, 0
    while n_words > width + least:
        hashes = span_hashes(joined, width)
        order = np.argsort(hashes, kind="stable")
        same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
        if not len(same):
            return
        at, lag = order[same + 1], order[same + 1] - order[same]
        fits = (lag > least) & (lag <= width)
        yield at[fits] + width - 1, lag[fits], width
        width, least = 2 * width, width


def periodic_runs(joined: bytes) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) in words that are joined by single spaces, by start and period.

    Goes through the words once and keeps the match length of every active lag.
    A word that matches the one a lag earlier makes that diagonal longer; where
    the next word doesn't, the diagonal ends and is a run if it is long enough.
    """
    n_words = joined.count(b" ") + 1 if joined else 0
    found = list(_earlier_occurrences(joined, n_words))
    if not found:
        return []
    at, lag = (np.concatenate([f[i] for f in found]) for i in (0, 1))
    width = np.concatenate([np.full(len(f[0]), f[2]) for f in found])
    runs = []

    def end(period: int, last: int, matched: int) -> None:
        length = matched + period
        if length >= max(LEAST_WORDS, LEAST_PERIODS * period):
            runs.append((last - length + 1, length, period))

    active: dict[int, tuple[int, int]] = {}
    order = np.argsort(at, kind="stable")
    for word, period, context in zip(at[order].tolist(), lag[order].tolist(), width[order].tolist()):
        last, matched = active.get(period, (-1, 0))
        if matched and last == word - 1:
            active[period] = word, matched + 1
        else:
            if matched:
                end(period, last, matched)
            active[period] = word, context
    for period, (last, matched) in active.items():
        end(period, last, matched)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _without_repeats(joined: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    words = joined.split(b" ")
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)])


def collapse_periodic_runs(docs: DataFrame) -> DataFrame:
    """Finds the periodic runs in every text and leaves the first period of each.

    Words are runs of characters other than ASCII white space, compared exactly
    and numbered from 0.  A run is a stretch of consecutive words that has a
    smallest period q, is at least ``LEAST_WORDS`` and ``LEAST_PERIODS`` * q
    words long, and can't be extended with that period.  Every word that some run
    holds after its first q words is dropped from the text.

    Null, empty and blank texts have no words and no runs.  Rows that repeat a
    doc_id, or have none, are handled like any other.  Only ``doc_id`` and
    ``text`` are read.  Returns doc_id, n_words, runs (by start, then period),
    strongest (the run with most periods, then the first, then that of the
    smallest period; null without runs) and text (the words left, joined by
    single spaces).
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            counts, found, strongest, texts = [], [], [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                words = (text or b"").split()
                joined = b" ".join(words)
                runs = periodic_runs(joined) if len(words) >= LEAST_WORDS else []
                counts.append(len(words))
                found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                best = max(range(len(runs)), key=lambda i: (Fraction(runs[i][1], runs[i][2]), -i), default=None)
                strongest.append(None if best is None else found[-1][best])
                texts.append(_without_repeats(joined, runs) if runs else joined)
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(found, pa.list_(_RUN_TYPE)),
                                   pa.array(strongest, _RUN_TYPE), pa.array(texts, pa.binary()).cast(pa.string())],
                                  ["doc_id", "n_words", "runs", "strongest", "text"])

    return docs.select("doc_id", "text").mapInArrow(
        collapse, f"doc_id long, n_words long, runs array<{_RUN}>, strongest {_RUN}, text string")
