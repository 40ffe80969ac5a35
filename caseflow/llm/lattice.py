"""Language-model scores of texts: the probability of a text over all its segmentations into subwords."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.shared import stored
from caseflow.llm.words import joined_words, span_hashes, text_batches, word_edges

#: The end of a text, counted as a word that no text can hold.
_END, _END_KEY = b"\n", -1
#: Words of more bytes are computed one by one, shorter ones together with others of their length.
LONG_WORD = 256

_WORDS = "key long, word binary, count long"


@functools.cache
def load_trie(vocabulary: str) -> tuple[np.ndarray, np.ndarray]:
    """Next states by (state, byte), 0 for none, and the score of each state (nan where no piece ends).

    Holds the pieces of a SentencePiece file that lower-cased words can have, and
    every single byte.  A space marks the start of a word.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    scores: dict[bytes, float] = {bytes([b]): -float(model.get_piece_size()) for b in range(256)}
    for i in range(model.get_piece_size()):
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            piece = model.id_to_piece(i).replace("▁", " ").encode()
            if piece == piece.lower() and b" " not in piece[1:]:
                scores[piece] = max(model.get_score(i), scores.get(piece, -np.inf))
    states: dict[bytes, int] = {b"": 0}
    for piece in scores:
        for end in range(1, len(piece) + 1):
            states.setdefault(piece[:end], len(states))
    step = np.zeros((len(states), 256), np.int32)
    score = np.full(len(states), np.nan)
    for prefix, state in states.items():
        if prefix:
            step[states[prefix[:-1]], prefix[-1]] = state
            score[state] = scores.get(prefix, np.nan)
    return step, score


def first_weights(vocabulary: str) -> np.ndarray:
    """Log probabilities of the pieces from the scores in the file.

    The scores of a merge vocabulary are negative ranks, which follow Zipf's law.
    """
    score = load_trie(vocabulary)[1]
    weight = 1 / (10 - score)
    return np.log(weight / np.nansum(weight))


def _by_length(words: list[bytes], most: int = 2**20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and bytes (one row a word, with its leading space) of words of equal length."""
    sizes = np.array([len(w) for w in words])
    order = np.argsort(sizes, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        size = int(sizes[group[0]]) + 1
        for rows in np.array_split(group, len(group) * size // most + 1):
            yield rows, np.frombuffer(b"".join(b" " + words[i] for i in rows), np.uint8).reshape(len(rows), size)


def forward(data: np.ndarray, step: np.ndarray, weight: np.ndarray, arcs: list | None = None) -> np.ndarray:
    """Log probability of each row's prefixes, summed over all segmentations in log space.

    The last row of the result belongs to the whole words.  ``arcs`` gets the
    lattice: (start, end, rows, states) of the pieces that match.
    """
    n, size = data.shape
    total = np.full((size + 1, n), -np.inf)
    total[0] = 0
    for i in range(size):
        rows, state = np.arange(n), np.zeros(n, np.int32)
        for j in range(i, size):
            state = step[state, data[rows, j]]
            alive = state > 0
            rows, state = rows[alive], state[alive]
            if not len(rows):
                break
            piece = ~np.isnan(weight[state])
            hit, at = rows[piece], state[piece]
            total[j + 1, hit] = np.logaddexp(total[j + 1, hit], total[i, hit] + weight[at])
            if arcs is not None:
                arcs.append((i, j + 1, hit, at))
    return total


def _pieces_from(data: np.ndarray, first: int, last: int, step: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and state of all pieces of one word that start from ``first`` up to ``last``, by start."""
    at, state, found = np.arange(first, last), np.zeros(last - first, np.int32), []
    for size in range(1, len(data) + 1):
        inside = at + size <= len(data)
        at = at[inside]
        state = step[state[inside], data[at + size - 1]]
        at, state = at[state > 0], state[state > 0]
        if not len(at):
            break
        piece = ~np.isnan(weight[state])
        found.append((at[piece], at[piece] + size, state[piece]))
    starts, ends, states = (np.concatenate(c) for c in zip(*found))
    order = np.argsort(starts, kind="stable")
    return starts[order], ends[order], states[order]


def long_word(data: np.ndarray, step: np.ndarray, weight: np.ndarray, found: np.ndarray | None = None, block: int = 2**16) -> float:
    """Log probability of one word, summed like :func:`forward`, in time and memory that grow with its length only.

    The lattice is built block by block.  ``found`` gets the expected number of
    each piece added.
    """
    blocks = [(i, min(i + block, len(data))) for i in range(0, len(data), block)]

    def add(sums: list[float], to: int, value: float) -> None:
        high, low = (sums[to], value) if sums[to] > value else (value, sums[to])
        sums[to] = high + math.log1p(math.exp(low - high))

    before = [0.0] + [-math.inf] * len(data)
    for span in blocks:
        starts, ends, states = _pieces_from(data, *span, step, weight)
        for i, j, w in zip(starts.tolist(), ends.tolist(), weight[states].tolist()):
            add(before, j, before[i] + w)
    if found is not None:
        known, after = np.array(before), [-math.inf] * len(data) + [0.0]
        for span in reversed(blocks):
            starts, ends, states = _pieces_from(data, *span, step, weight)
            for i, j, w in zip(starts[::-1].tolist(), ends[::-1].tolist(), weight[states[::-1]].tolist()):
                add(after, i, w + after[j])
            share = np.exp(known[starts] + weight[states] + np.array([after[j] for j in ends.tolist()]) - before[-1])
            found += np.bincount(states, share, len(found))
    return before[-1]


def word_probabilities(words: list[bytes], step: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The log probability of each word over all its segmentations."""
    result = np.empty(len(words))
    for rows, data in _by_length(words):
        result[rows] = forward(data, step, weight)[-1] if data.shape[1] <= LONG_WORD else [long_word(d, step, weight) for d in data]
    return result


def expected_pieces(words: list[bytes], step: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """How often each piece occurs in the words, over all segmentations by their probability."""
    found = np.zeros(len(weight))
    for _, data in _by_length(words):
        if data.shape[1] > LONG_WORD:
            for word in data:
                long_word(word, step, weight, found)
            continue
        arcs: list = []
        before = forward(data, step, weight, arcs)
        after = np.full(before.shape, -np.inf)
        after[-1] = 0
        for i, j, hit, at in reversed(arcs):
            after[i, hit] = np.logaddexp(after[i, hit], weight[at] + after[j, hit])
            # after[j] is complete here, as all pieces that start later have been seen
            share = np.exp(before[i, hit] + weight[at] + after[j, hit] - before[-1, hit])
            found += np.bincount(at, share, len(found))
    return found


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words with their counts in the learning texts, once per task (or per two million)."""
    held: list[tuple] = []
    ends = 0

    def merged() -> pa.RecordBatch:
        keys, words, counts = np.concatenate([h[0] for h in held]), pa.concat_arrays([h[1] for h in held]), np.concatenate([h[2] for h in held])
        keys, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
        total = np.bincount(inverse, counts, len(keys)).astype(np.int64)
        return pa.record_batch([pa.array(keys), words.take(pa.array(first)), pa.array(total)], ["key", "word", "count"])

    for batch in text_batches(batches):
        learn = batch.column(1).to_pylist()
        ends += sum(map(bool, learn))
        texts = [(t, bool(use)) for t, use in zip(map(joined_words, batch.column(0).to_pylist()), learn) if t]
        if not texts:
            continue
        joined = b" ".join(t for t, _ in texts)
        keys, (starts, stops) = span_hashes(joined, 1).view(np.int64), word_edges(joined)
        use = np.repeat([u for _, u in texts], [t.count(b" ") + 1 for t, _ in texts])
        keys, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
        words = pa.array([joined[a:b] for a, b in zip(starts[first].tolist(), stops[first].tolist())], pa.binary())
        held.append((keys, words, np.bincount(inverse, use, len(keys))))
        if sum(len(h[0]) for h in held) > 2_000_000:
            yield merged()
            held = []
    held.append((np.array([_END_KEY]), pa.array([_END], pa.binary()), np.array([ends])))
    yield merged()


def fit_pieces(words: DataFrame, vocabulary: str, rounds: int = 3) -> np.ndarray:
    """Log probabilities of the pieces, learned from all counted words by expectation maximisation.

    Every distinct word weighs the same, since the pieces serve to build new
    words.  Returns one number per state of the trie, and at state 0 that of the
    end of a text.
    """
    weight = first_weights(vocabulary)
    seen = words.where((F.col("key") != _END_KEY) & (F.col("count") > 0)).select("word")
    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch], weight: np.ndarray = weight) -> Iterator[pa.RecordBatch]:
            step = load_trie(vocabulary)[0]
            found = np.zeros(len(weight))
            for batch in text_batches(batches, 50_000):
                found += expected_pieces(batch.column(0).to_pylist(), step, weight)
            held = np.flatnonzero(found)
            yield pa.record_batch([pa.array(held.astype(np.int64)), pa.array(found[held])], ["state", "found"])

        # one row per piece of the vocabulary at most
        total = np.where(np.isnan(weight), np.nan, 0.01)
        for row in seen.mapInArrow(expect, "state long, found double").groupBy("state").agg(F.sum("found").alias("found")).collect():
            total[row.state] += row.found
        total[0] = 1
        weight = np.log(total / np.nansum(total))
    return weight


def score_texts(docs: DataFrame, learn: Column, vocabulary: str, known_words: int = 2**21) -> DataFrame:
    """Scores every whole text with a subword model and with word counts.

    Both learn from the documents where ``learn`` is true.  The text is its
    lower-cased words (runs outside ``[\\x20\\x09-\\x0D]``) and then an end.  The
    subword model gives the pieces of an existing vocabulary file probabilities,
    and a text the sum over all ways to build it from them.  A word that was
    learned is one more piece of its lattice: its count less a discount, and the
    discounts together are the chance of building a word from smaller pieces.
    As no piece crosses a word, each distinct word is computed once.  The scores
    of the most frequent ``known_words`` words are sent to all tasks; the other
    words are joined by a shuffle.

    Null counts as the empty text.  Repeated rows and null ids are scored like
    any other.  Only ``doc_id`` and ``text`` are read, and what ``learn`` uses.
    Returns doc_id, n_tokens, n_known (tokens with a count), train_tokens,
    base_score (log10 of the word counts' probability, each raised by one) and
    score (log10 of the subword model's).
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    words = stored(texts.select("text", "learn").mapInArrow(_count_words, _WORDS).groupBy("key", "word").agg(F.sum("count").alias("count")))
    weight = fit_pieces(words, vocabulary)
    n, distinct, once, twice = words.agg(F.sum("count"), *(F.count(F.when(c, 1)) for c in (F.col("count") > 0, F.col("count") == 1, F.col("count") == 2))).first()
    n = n or 0
    discount = once / (once + 2 * twice) if once else 0.5
    new_words = discount * distinct / n if n else 1.0

    def word_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = load_trie(vocabulary)[0]
        for batch in text_batches(batches, 50_000):
            content = batch.column(1).to_pylist()
            pieces = word_probabilities(content, step, weight)
            pieces[batch.column(0).to_numpy() == _END_KEY] = weight[0]
            with np.errstate(divide="ignore"):
                whole = np.log(np.maximum(0, batch.column(2).to_numpy() - discount) / max(n, 1))
            score = np.logaddexp(whole, np.log(new_words) + pieces) / np.log(10)
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(score)], ["key", "count", "score"])

    table = stored(words.mapInArrow(word_scores, "key long, count long, score double"))
    least, room = 0, known_words
    for row in table.groupBy("count").agg(F.count("*").alias("words")).orderBy(F.desc("count")).toLocalIterator():
        room -= row.words
        if room < 0:
            least = row["count"] + 1
            break
    top = table.where((F.col("count") >= least) | (F.col("key") == _END_KEY)).toArrow().sort_by("key")
    sent = docs.sparkSession.sparkContext.broadcast(
        (top["key"].to_numpy(), np.log10(top["count"].to_numpy() + 1).astype(np.float64), top["score"].to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, scores = sent.value
        row = TaskContext.get().partitionId() << 40
        for batch in text_batches(batches):
            out = []
            for text in batch.column(1).to_pylist():
                tokens = np.append(span_hashes(joined_words(text), 1).view(np.int64), _END_KEY)
                at = np.minimum(np.searchsorted(keys, tokens), len(keys) - 1)
                hit = keys[at] == tokens
                found = at[hit]
                out.append((row, len(tokens), int((counts[found] > 0).sum()), float(counts[found].sum()), float(scores[found].sum()), tokens[~hit]))
                row += 1
            types = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64())]
            yield pa.record_batch([batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*out), types))],
                                  ["doc_id", "row", "n_tokens", "known", "base", "score", "rare"])

    first = stored(texts.select("doc_id", "text").mapInArrow(
        score, "doc_id long, row long, n_tokens long, known long, base double, score double, rare array<long>"))
    rare = (first.select("row", F.explode("rare").alias("key")).join(table, "key").groupBy("row")
            .agg(F.count(F.when(F.col("count") > 0, 1)).alias("more_known"), F.sum(F.log10(F.col("count") + 1)).alias("more_base"),
                 F.sum("score").alias("more_score")))
    zero = F.lit(0)
    return (first.drop("rare").join(rare, "row", "left")
            .select("doc_id", "n_tokens", (F.col("known") + F.coalesce("more_known", zero)).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
                    (F.col("base") + F.coalesce("more_base", zero) - F.col("n_tokens") * float(np.log10(n + distinct + 1))).alias("base_score"),
                    (F.col("score") + F.coalesce("more_score", zero)).alias("score")))
