"""Words and word shingles of whole texts, hashed with numpy inside Spark tasks.

Words are runs of characters outside ``[\\x20\\x09-\\x0D]`` after A-Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_CODES = np.random.default_rng(20240701).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_SPACE = 32

_powers = np.ones((2, 1), np.uint64)


def _power_table(n: int) -> np.ndarray:
    """Powers of the hash base and of its inverse, for texts of up to n bytes."""
    global _powers
    while _powers.shape[1] < n:
        m = _powers.shape[1]
        step = np.array([[pow(_BASE, m, 2**64)], [pow(_INVERSE, m, 2**64)]], np.uint64)
        _powers = np.concatenate([_powers, _powers * step], axis=1)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit hashes over all their bits (one to one)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def joined_words(text: str | None) -> bytes:
    """The lower-cased words of a text with one space between them."""
    return b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())


def prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which the hash of bytes a to b is ``(sums[b] - sums[a]) * inverse[a]``, and ``inverse``."""
    power, inverse = _power_table(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * power[:len(data)], out=total[1:])
    return total, inverse


def word_edges(joined: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a non-empty joined text starts and ends."""
    data = np.frombuffer(joined, np.uint8)
    gaps = np.flatnonzero(data == _SPACE)
    return np.append(0, gaps + 1), np.append(gaps, len(data))


def span_hashes(joined: bytes, width: int) -> np.ndarray:
    """A 64-bit hash for each run of ``width`` words, or for the whole of a shorter text."""
    if not joined:
        return np.empty(0, np.uint64)
    total, inverse = prefix_sums(np.frombuffer(joined, np.uint8))
    starts, ends = word_edges(joined)
    if len(starts) > width:
        starts, ends = starts[:len(starts) - width + 1], ends[width - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    return mix((total[ends] - total[starts]) * inverse[starts])


def shingle_set(joined: bytes, width: int = 5) -> np.ndarray:
    """The distinct shingle hashes of a text, sorted."""
    return np.unique(span_hashes(joined, width))


def text_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that what a task builds for one batch stays small."""
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)
