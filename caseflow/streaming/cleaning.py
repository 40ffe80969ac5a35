"""Continuous cleaning of the audit log as files of rows arrive.

Cleaning is per row, so the stream needs no state: each micro-batch is
cleaned and appended by Spark's file sink, whose commit log and the
checkpoint make every row land exactly once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from caseflow.config import DEFAULT_CONFIG, CaseflowConfig
from caseflow.operators.cleaning import clean_event_log
from caseflow.sources import INCIDENT_LOG_SCHEMA

STREAM_CLEAN_COLUMNS = (
    "number", "sys_mod_count", "incident_state", "assignment_group", "sys_updated_at", "opened_at",
    "resolved_at", "closed_at", "category", "made_sla", "loaded_at", "has_vendor",
)


def read_log_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The raw audit log as a stream of Parquet files, with the explicit schema."""
    reader = spark.readStream.schema(INCIDENT_LOG_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def start_clean_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                       cfg: CaseflowConfig = DEFAULT_CONFIG, available_now: bool = True,
                       columns=STREAM_CLEAN_COLUMNS, files_per_batch: int | None = None) -> StreamingQuery:
    """Start appending cleaned rows of ``source_dir`` to ``out_dir``.

    With ``available_now`` the query processes what has arrived, in several
    micro-batches, and stops; started again on the same checkpoint it
    resumes after the last committed batch.
    """
    cleaned = clean_event_log(read_log_stream(spark, source_dir, files_per_batch), cfg).select(*columns)
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(out_dir)
