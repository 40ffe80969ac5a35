"""Quality classification of documents with hierarchical empirical Bayes over their sites."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.shared import checkpointed, join_groups, split_by_ids, stored
from caseflow.llm.words import joined_words, span_hashes, text_batches, word_edges

#: Shares of characters by kind, then figures on the words of a text.
SHAPES = ("symbols", "stops", "capitals", "digits", "word_length", "short_words", "repeats", "distinct", "length")

#: Buckets into which all runs of three bytes are hashed.
TRIGRAMS = 1024

_CLASSES = {name: np.isin(np.arange(256), np.frombuffer(chars, np.uint8)) for name, chars in {
    "symbols": b"#$%&*+<=>@[\\]^_`{|}~", "stops": b".,;:!?", "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789",
}.items()}


def text_features(text: str | None) -> np.ndarray:
    """The numbers in ``SHAPES`` and square roots of the trigrams' shares for one whole text; all zero without words."""
    joined = joined_words(text)
    if not joined:
        return np.zeros(len(SHAPES) + TRIGRAMS, np.float32)
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
    starts, ends = word_edges(joined)
    sizes, words = ends - starts, span_hashes(joined, 1)
    shapes = [np.sqrt(counts[held].sum() / len(words)) for held in _CLASSES.values()]
    shapes += [np.log(sizes.mean()), (sizes <= 3).mean(), (words[1:] == words[:-1]).sum() / len(words),
               len(np.unique(words)) / len(words) ** 0.8, np.log1p(len(words))]
    data = np.frombuffer(b" " + joined + b" ", np.uint8).astype(np.uint32)
    grams = (data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]) * np.uint32(0x9E3779B1) >> np.uint32(22)
    return np.concatenate([shapes, np.sqrt(np.bincount(grams, minlength=TRIGRAMS) / len(grams))]).astype(np.float32)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        found = [text_features(t) for t in batch.column(1).to_pylist()]
        yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.float32()))], ["label", "features"])


def fit_evidence(docs: DataFrame, labels: DataFrame, most_labels: int) -> np.ndarray | None:
    """Weights of the text features and the intercept, by logistic regression; None without labels of both classes."""
    usable = labels.where("doc_id is not null and quality is not null").select("doc_id", F.col("quality").cast("double").alias("label"))
    share = min(1.0, most_labels / max(1, usable.count()))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("labels")), F.lit(1_000_000)) / 1_000_000
    chosen = checkpointed(usable.where(chance < share))
    texts = split_by_ids(docs.select("doc_id", "text"), chosen.select("doc_id").distinct(), "doc_id")[0]
    sample = stored(texts.join(chosen, "doc_id").select("label", "text").mapInArrow(_features, "label double, features array<float>"))
    if sample.select("label").distinct().count() < 2:
        return None
    model = LogisticRegression(regParam=1e-3, maxIter=50).fit(sample.select("label", array_to_vector("features").alias("features")))
    return np.append(model.coefficients.toArray(), model.intercept)


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def _strength(sites: DataFrame, parent: Column) -> float:
    """How many documents the prior of a site weighs, by the method of moments.

    The less the means of sites differ beyond chance, the more.
    """
    mean = F.col("good") / F.col("n")
    spread = F.sum(F.col("n") * (mean - parent) ** 2)
    noise = F.sum(parent * (1 - parent))
    row = sites.agg(spread.alias("spread"), noise.alias("noise"), F.sum("n").alias("n"), F.sum(F.col("n") * parent * (1 - parent)).alias("var")).first()
    if not row.n or not row.var:
        return 1.0
    between = (row.spread - row.noise) / row.var
    return min(1e6, max(1.0, 1 / between - 1)) if between > 0 else 1e6


def classify_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang",
                     most_labels: int = 50_000, threshold: float = 0.5) -> DataFrame:
    """Decides for every document whether its text is good enough to train on.

    A logistic regression on the trigrams and the shape of the whole text gives
    each document's own evidence.  It is fitted on the rows of ``labels`` (doc_id, quality 0 or 1),
    or on a sample by hash of about ``most_labels`` of them.  The mean evidence
    of a host is shrunk toward the mean of all documents, and that of a path in
    the host toward the host's, the more so the fewer documents there are.  The
    document's log odds then move by those of its path against the whole corpus.

    A null host or path is a site of its own.  A text without words is
    rejected.  Without labels of both classes every text with words is accepted.
    Repeated rows and null ids are kept as they are; repeated labels count each
    time, incomplete ones don't.  Only ``doc_id``, ``text``, ``host`` and
    ``path`` are read.  Returns doc_id, host, path, evidence, site_quality,
    quality and accepted.
    """
    weights = fit_evidence(docs, labels, most_labels)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            found = []
            for text in batch.column(3).to_pylist():
                x = text_features(text)
                found.append(-10.0 if not x.any() else 10.0 if weights is None else float(x @ weights[:-1] + weights[-1]))
            yield pa.record_batch([*batch.columns[:3], pa.array(found, pa.float64())], ["doc_id", "host", "path", "evidence"])

    scored = checkpointed(docs.select("doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                                      F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"), "text")
                          .mapInArrow(weigh, "doc_id long, host string, path string, evidence double"))

    good = F.sum(1 / (1 + F.exp(-F.col("evidence")))).alias("good")
    paths = checkpointed(scored.groupBy("host", "path").agg(good, F.count("*").alias("n")))
    hosts = checkpointed(paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n")))
    total = hosts.agg(F.sum("good") / F.sum("n")).first()[0] or 0.5
    prior = _strength(hosts, F.lit(total))
    by_host = hosts.select("host", ((F.col("good") + prior * total) / (F.col("n") + prior)).alias("host_quality"), F.col("n").alias("host_docs"))
    inner = checkpointed(join_groups(paths, checkpointed(by_host), ["host"]))
    prior = _strength(inner, F.col("host_quality"))
    sites = checkpointed(inner.select("host", "path", "n", ((F.col("good") + prior * F.col("host_quality")) / (F.col("n") + prior)).alias("site_quality")))

    odds = F.col("evidence") + _logit(F.col("site_quality")) - _logit(F.lit(total))
    return (join_groups(scored, sites, ["host", "path"]).withColumn("quality", 1 / (1 + F.exp(-odds)))
            .select("doc_id", "host", "path", "evidence", "site_quality", "quality", (F.col("quality") >= threshold).alias("accepted")))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, without those that the classifier rejects.

    Rows without a doc_id stay.
    """
    rejected = classify_quality(docs, labels).where("not accepted and doc_id is not null").select("doc_id").distinct()
    return split_by_ids(docs, rejected, "doc_id")[1]
