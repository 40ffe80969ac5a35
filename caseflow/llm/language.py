"""Language identification in two steps: the family first, then the language within it."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.shared import checkpointed
from caseflow.llm.words import text_batches

#: Families of closely related languages; any other language is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "turkic": ["az", "kk", "ky", "tr", "tt", "uz"],
    "indic": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
}
_FAMILY = {lang: family for family, langs in FAMILIES.items() for lang in langs}
_BITS = 13
_LETTER = re.compile(r"[^\W\d_]")


def family_of(lang: str) -> str:
    return _FAMILY.get(lang, lang)


def _grams(text: str) -> np.ndarray:
    """Hashed byte pairs and triples of the lower-cased text."""
    data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    pairs = data[:-1] << np.uint32(8) | data[1:]
    triples = pairs[:-1] << np.uint32(8) | data[2:]
    hashed = np.concatenate([pairs * np.uint32(0x9E3779B1), triples * np.uint32(0x85EBCA6B)])
    return hashed >> np.uint32(32 - _BITS)


def text_vector(text: str) -> np.ndarray:
    """Square roots of the n-gram shares: a vector of length 1 for any non-trivial text."""
    counts = np.bincount(_grams(text), minlength=1 << _BITS)
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def fit_svm(x: np.ndarray, y: np.ndarray, strength: float = 1e-3, steps: int = 200) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss), the intercept last.

    ``y`` holds 1 and -1; both classes weigh the same.  Accelerated gradient descent.
    """
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    w = v = np.zeros(x.shape[1], np.float32)
    rate = 1 / (2 * 2 + strength)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ v))
        new = v - rate * (strength * v - 2 * x.T @ (weight * y * slack))
        w, v = new, new + step / (step + 3) * (new - w)
    return w


def _tasks(langs: list[str]) -> list[tuple[str, str, str, str, float]]:
    """(level, positive, negative, language that takes part, share of its rows) for each machine to fit.

    The languages of a family share the rows that a single one has, so a machine
    never gets more than twice these, however many languages there are.
    """
    families = sorted({family_of(x) for x in langs})
    pairs = [("family", a, b) for a, b in combinations(families, 2)]
    pairs += [("language", a, b) for a, b in combinations(sorted(langs), 2) if family_of(a) == family_of(b)]
    sizes = Counter(map(family_of, langs))
    return [(level, a, b, x, 1 / sizes[family_of(x)] if level == "family" else 1.0)
            for level, a, b in pairs for x in langs if (family_of(x) if level == "family" else x) in (a, b)]


def fit_languages(labelled: DataFrame, per_language: int = 1500) -> dict[tuple[str, str, str], np.ndarray]:
    """One machine per pair of families and per pair of languages in a family.

    Each is fitted in a task of its own on at most about ``per_language`` rows
    of every language, chosen by a hash of doc_id.  Rows without text or
    language are left out.
    """
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    spark = labelled.sparkSession
    share = spark.createDataFrame([(k, min(1.0, per_language / n)) for k, n in sizes.items()], "lang string, share double")
    chance = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    sample = checkpointed(rows.join(F.broadcast(share), "lang").where(chance < F.col("share"))
                          .select("text", "lang", (F.pmod(F.xxhash64("doc_id", F.lit("family")), F.lit(1_000_000)) / 1_000_000).alias("draw")))
    tasks = _tasks(sorted(sizes))
    if not tasks:
        return {}
    jobs = spark.createDataFrame(tasks, "level string, a string, b string, lang string, part double")

    def fit(table: pa.Table) -> pa.Table:
        level, a, b = (table[c][0].as_py() for c in ("level", "a", "b"))
        x = np.stack([text_vector(t) for t in table["text"].to_pylist()])
        side = [family_of(v) if level == "family" else v for v in table["lang"].to_pylist()]
        w = fit_svm(x, np.where(np.array(side) == a, 1, -1).astype(np.float32))
        return pa.table({"level": [level], "a": [a], "b": [b], "w": pa.array([w], pa.list_(pa.float32()))})

    fitted = (sample.join(F.broadcast(jobs), "lang").where("draw < part").drop("draw", "part").groupBy("level", "a", "b")
              .applyInArrow(fit, "level string, a string, b string, w array<float>"))
    return {(r.level, r.a, r.b): np.array(r.w, np.float32) for r in fitted.collect()}


def _winner(names: list[str], level: str, margins: dict) -> tuple[str, float]:
    """The name that wins most against the others, and its mean chance to win."""
    if len(names) == 1:
        return names[0], 1.0
    chance = {}
    for name in names:
        sides = [margins[level, name, o] if name < o else -margins[level, o, name] for o in names if o != name]
        chance[name] = (sum(m > 0 for m in sides), float(np.mean([1 / (1 + np.exp(-4 * m)) for m in sides])))
    best = max(names, key=lambda n: chance[n])
    return best, chance[best][1]


def identify_languages(docs: DataFrame, learn: Column, per_language: int = 1500) -> DataFrame:
    """Predicts the language of every whole text.

    Learns from text and lang of the rows where ``learn`` is true.  First
    machines that separate families vote, then those that separate the languages
    of the winning family.  A prediction depends on the text alone.  ``und``
    with score 0 means that the text is null or has no letter, or that there was
    nothing to learn from.  Repeated rows and null ids are kept as they are.
    Only ``doc_id``, ``text`` and ``lang`` are read.

    Returns doc_id, lang_pred and score (0 to 1).
    """
    labelled = docs.where(learn)
    models = fit_languages(labelled, per_language)
    langs = sorted(r.lang for r in labelled.where("text is not null and lang is not null").select("lang").distinct().collect())
    families = {f: [x for x in langs if family_of(x) == f] for f in sorted({family_of(x) for x in langs})}
    weights = np.stack(list(models.values())) if models else np.zeros((0, (1 << _BITS) + 1), np.float32)

    def predict(text: str | None) -> tuple[str, float]:
        if not text or not langs or not _LETTER.search(text):
            return "und", 0.0
        margins = dict(zip(models, weights[:, :-1] @ text_vector(text) + weights[:, -1]))
        family, sure = _winner(list(families), "family", margins)
        lang, also = _winner(families[family], "language", margins)
        return lang, sure * also

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            found = [predict(t) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array([f[0] for f in found], pa.string()),
                                   pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, lang_pred string, score double")
