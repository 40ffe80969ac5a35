"""The corpus jobs over a folder of tables, as functions of (spark, sf_dir)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.dedup import exact_duplicates
from caseflow.llm.fingerprints import edited_fingerprints
from caseflow.llm.language import identify_languages
from caseflow.llm.lattice import score_texts
from caseflow.llm.mixing import mix_documents
from caseflow.llm.neardup import near_duplicates
from caseflow.llm.packing import pack_documents
from caseflow.llm.periodic import collapse_periodic_runs
from caseflow.llm.quality import classify_quality
from caseflow.llm.tokencount import token_counts
from caseflow.llm.urlfilter import judge_urls
from caseflow.llm.warc import read_archives, write_archives
from caseflow.llm.whitening import whiten
from caseflow.session import work_root

#: Sites whose pages are wanted or unwanted; a rule also holds for subdomains.
SITES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A fixed fold of each document; fold 2 is held out."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document from its text and its site; decides what is worth training on."""
    return classify_quality(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens, with a checksum of each piece's ids."""
    packed = pack_documents(_table(spark, sf_dir, "documents"), vocabulary("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all pages to WARC archives and returns what a reader finds in them."""
    folder = f"{work_root(spark)}/archives/{uuid.uuid4().hex}"
    write_archives(_table(spark, sf_dir, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies of every document, and which one stays."""
    return near_duplicates(_table(spark, sf_dir, "documents"))


def text_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of all documents, learned without the held-out seventh of them."""
    docs = _table(spark, sf_dir, "documents")
    scores = score_texts(docs, _fold(7) != 2, vocabulary("piece_bpe_32k.model"))
    return scores.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how well they survive a large edit."""
    return edited_fingerprints(_table(spark, sf_dir, "documents"))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sampling probability of every document under the target mix, and whether it is drawn."""
    mixed = mix_documents(_table(spark, sf_dir, "documents"))
    return mixed.select("row.doc_id", "source", "lang", "topic", "tokens", "probability", "sampled")


def exact_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The copy that stays for every document whose text occurs more than once."""
    return exact_duplicates(_table(spark, sf_dir, "documents"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, to plan training budgets."""
    return token_counts(_table(spark, sf_dir, "documents"), vocabulary("piece_bpe_32k.model"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document as its text shows it, learned without the held-out quarter of them."""
    found = identify_languages(_table(spark, sf_dir, "documents"), _fold(4) != 2)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages may be used, judged by their URLs alone before any is parsed."""
    return judge_urls(_table(spark, sf_dir, "pages"), SITES)


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of every text: their number, the strongest one, and checksums of all runs and of the text without repeats."""
    lines = F.transform("runs", lambda r: F.concat(r.start.cast("string"), F.lit(","), r.length.cast("string"), F.lit(","), r.period.cast("string"), F.lit("\n")))
    return collapse_periodic_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.start", "strongest.length", "strongest.period",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embeddings on their 16 main components with equal variance, and each one's squared distance from the mean.

    ``deviation`` is null where a long can't hold it; ``deviation_wide`` still does.
    """
    white = whiten(_table(spark, sf_dir, "embeddings"))
    return white.select("vec_id", "component", "n", F.expr("try_cast(deviation as bigint)").alias("deviation"), "whitened", "explained",
                        "identity_error", F.col("deviation").alias("deviation_wide"))
