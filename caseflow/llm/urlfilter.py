"""URL filters: all wildcard rules run at once over each canonical URL, as one bit-parallel automaton."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Pages that seldom hold text worth training on: hosts by their names, then paths.
UNWANTED = (
    "*adult**", "*casino**", "*pills**", "*poker**", "*porn**", "*spam**",
    "**/cart/**", "**/checkout/**", "**/login**", "**/signup**",
    "**.css", "**.exe", "**.gif", "**.jpg", "**.js", "**.mp4", "**.png", "**.zip",
)


class GlobAutomaton:
    """Shift-And masks of many globs, matched against whole texts.

    ``*`` stands for any characters but ``/``, ``**`` for any at all.  Every glob
    has a bit for its start and one for each literal byte.  The masks hold the
    bits of all globs side by side, in as many machine words as these need.
    """

    def __init__(self, globs: Iterable[bytes]):
        self._start = self._ends = within = anywhere = 0
        self._step = [0] * 256
        self._owner = {}
        bit = 1
        for i, glob in enumerate(globs):
            self._start |= bit
            for part in re.findall(rb"\*\*|.", glob, re.DOTALL):
                if part == b"**":
                    anywhere |= bit
                elif part == b"*":
                    within |= bit
                else:
                    bit <<= 1
                    self._step[part[0]] |= bit
            self._ends |= bit
            self._owner[bit.bit_length()] = i
            bit <<= 1
        self._stay = [anywhere | within] * 256
        self._stay[ord("/")] = anywhere

    def last_match(self, text: bytes) -> int | None:
        """The number of the last glob that matches, or None."""
        state = self._start
        for byte in text:
            state = state << 1 & self._step[byte] | state & self._stay[byte]
            if not state:
                return None
        ends = state & self._ends
        return self._owner[ends.bit_length()] if ends else None


def host_and_path(url: str | None) -> tuple[str, str]:
    """The host (A-Z lower-cased) and the path of a URL; both are empty without ``://``."""
    _, _, rest = (url or "").partition("://")
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), path


def judge_urls(pages: DataFrame, sites: Iterable[tuple[str, str]], unwanted: Iterable[str] = UNWANTED) -> DataFrame:
    """Whether each page may be used, by its URL alone.

    ``sites`` are rules (site, verdict), such as ``("example.org/blog/", "block")``:
    they hold for the host and all its subdomains where the path starts as the
    rule's does.  Of several that fit, the longest decides, then the later one.
    Where none fits, pages that match one of the ``unwanted`` globs are blocked
    and all others allowed.  Globs are matched against a dot, the host and the
    path; scheme, query and fragment don't count.

    A null URL, or one without ``://``, has an empty host and path and is
    allowed.  Rows that repeat a page_id, or have none, are judged like any other.
    Only ``page_id`` and ``url`` are read.  Returns page_id, host, path, rule
    (the site rule that decided, else null) and verdict.
    """
    sites = sorted(sites, key=lambda rule: len(rule[0]))
    general = list(unwanted)
    globs = [g.encode() for g in general + [f"*.{site}**" for site, _ in sites]]
    outcomes = [(None, "block")] * len(general) + sites

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = GlobAutomaton(globs)
        for batch in batches:
            rows = []
            for url in batch.column(1).to_pylist():
                host, path = host_and_path(url)
                found = automaton.last_match(f".{host}{path}".encode("utf-8", "surrogatepass"))
                rows.append((host, path, *((None, "allow") if found is None else outcomes[found])))
            columns = zip(*rows) if rows else [()] * 4
            yield pa.record_batch([batch.column(0), *(pa.array(c, pa.string()) for c in columns)],
                                  ["page_id", "host", "path", "rule", "verdict"])

    return pages.select("page_id", "url").mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string")
