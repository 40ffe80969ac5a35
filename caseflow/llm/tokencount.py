"""Token counts of whole texts under a unigram vocabulary, without building the tokens."""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from caseflow.llm.words import text_batches

_SPACE = "▁"
#: Pieces hold the space mark only at their start and never a line break, so a text can be cut there.
_UNITS = re.compile(f"{_SPACE}+[^{_SPACE}\n]*|[^{_SPACE}\n]+|\n")
_UNKNOWN_PENALTY = 10.0
#: A score at or below this marks a piece as switched off.
_OFF = -1e8


@functools.cache
def load_pieces(vocabulary: str) -> tuple[ahocorasick.Automaton, float]:
    """An automaton over the scored pieces of a SentencePiece file, and the score of an unknown character."""
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    automaton, least = ahocorasick.Automaton(), 0.0
    for i in range(model.get_piece_size()):
        score = model.get_score(i)
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) and score > _OFF:
            piece = model.id_to_piece(i)
            automaton.add_word(piece, (len(piece), score))
            least = min(least, score)
    automaton.make_automaton()
    return automaton, least - _UNKNOWN_PENALTY


def count_pieces(unit: str, automaton: ahocorasick.Automaton, unknown: float) -> int:
    """The number of tokens on the best path through ``unit``.

    The automaton names the pieces that end at each character, longest first.
    Of equally good paths to a character, the one with the longest last piece
    wins, as in the tokenizer.  A character that is no piece becomes one token
    per byte.
    """
    best, count = [0.0] * (len(unit) + 1), [0] * (len(unit) + 1)
    matches: list[list] = [[] for _ in unit]
    for end, match in automaton.iter(unit):
        matches[end].append(match)
    for i, found in enumerate(matches):
        top, tokens = -float("inf"), 0
        for length, score in found:
            value = best[i + 1 - length] + score
            if value > top:
                top, tokens = value, count[i + 1 - length] + 1
        if not found or found[-1][0] > 1:
            value = best[i] + unknown
            if value > top:
                top, tokens = value, count[i] + len(unit[i].encode("utf-8", "surrogatepass"))
        best[i + 1], count[i + 1] = top, tokens
    return count[-1]


def token_counts(docs: DataFrame, vocabulary: str, memory: int = 500_000) -> DataFrame:
    """One row (doc_id, n_chars, n_tokens) per document, for its whole text.

    The count is that of the best segmentation under the scores of the
    ``vocabulary`` file, found by Viterbi with Aho-Corasick matches.  Scores are
    added in double precision.  Texts are cut into words, which no piece crosses,
    and each task remembers the counts of up to ``memory`` words.  A null or
    empty text has no tokens.  Repeated rows and null ids are kept as they are.
    Only ``doc_id`` and ``text`` are read.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, unknown = load_pieces(vocabulary)
        known: dict[str, int] = {}
        for batch in text_batches(batches):
            totals, sizes = [], []
            for text in batch.column(1).to_pylist():
                total = 0
                for unit in _UNITS.findall(_SPACE + text.replace(" ", _SPACE)) if text else ():
                    n = known.get(unit)
                    if n is None:
                        if len(known) >= memory:
                            known.clear()
                        n = known[unit] = count_pieces(unit, automaton, unknown)
                    total += n
                totals.append(total)
                sizes.append(len(text or ""))
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(totals, pa.int64())],
                                  ["doc_id", "n_chars", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_chars long, n_tokens long")
