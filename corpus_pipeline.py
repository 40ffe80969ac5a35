"""The corpus pipeline: raw documents in, packed training sequences out.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written
and read again as the next stage's ``docs``.  All but the last keep the columns
of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from caseflow.llm.dedup import drop_exact_duplicates
from caseflow.llm.mixing import mix_documents
from caseflow.llm.neardup import drop_near_duplicates
from caseflow.llm.packing import pack_documents
from caseflow.llm.quality import drop_low_quality
from caseflow.llm.queries import vocabulary
from caseflow.session import work_root


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that aren't worth training on."""
    return drop_low_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves one document of each text."""
    return drop_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves one document of each group of near copies, linked from a similarity of 0.8 up."""
    return drop_near_duplicates(docs, percent=80)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Samples documents so that sources, languages and lengths meet their target shares."""
    return mix_documents(docs).where("sampled").select("row.*")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences of 2048 tokens."""
    return pack_documents(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality", quality),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("mixture", mixture),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages on the documents in ``sf_dir``; the tables between them lie in the shared work folder."""
    folder = f"{work_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
