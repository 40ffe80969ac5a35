"""Continuous scoring of intake requests into decision cards.

Retried requests are exact copies under the same request id and may arrive
in a later micro-batch, so the stream drops duplicates by request id with
Spark's stateful de-duplication before scoring; the state lives in the
checkpoint and survives restarts.  As every id is kept, executors hold the
state on disk (RocksDB) within a fixed amount of memory.  Each micro-batch is scored with models
and rules fixed before the stream starts and written to its own batch
folder, replaced on a retry, so a replayed batch leaves no duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from caseflow.config import DEFAULT_CONFIG, CaseflowConfig
from caseflow.operators.decisions import score_tickets
from caseflow.sources import INTAKE_SCHEMA, path_exists


_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state on disk; a stream copies the session's settings when it starts.

    Every batch opens and saves each part of the state, however few requests it has.  So a new
    stream gets no more parts than there are cores; one that goes on keeps those of its checkpoint.
    """
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    settings = _ON_DISK | {"spark.sql.shuffle.partitions": str(parts)}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def start_scoring_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                         breach_model, routing_model, rules: DataFrame,
                         cfg: CaseflowConfig = DEFAULT_CONFIG, available_now: bool = True,
                         files_per_batch: int | None = None, bytes_per_batch: int = 1 << 28) -> StreamingQuery:
    """Start writing one decision card per new request id found in ``source_dir``.

    A micro-batch takes seconds however few requests it has, so each takes about
    ``bytes_per_batch`` of the files that have arrived, or ``files_per_batch`` of them if given.
    """
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": bytes_per_batch}
    reader = spark.readStream.schema(INTAKE_SCHEMA).options(**limit)
    requests = reader.parquet(source_dir).dropDuplicates(["request_id"])
    rules = rules.persist()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read for the cards and for their explanations
        try:
            cards = score_tickets(batch, breach_model, routing_model, rules, cfg)
            cards.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = (requests.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with _state_on_disk(spark):
        return writer.start()


def read_cards(spark: SparkSession, out_dir: str) -> DataFrame:
    """All decision cards written by the scoring stream."""
    if not path_exists(spark, out_dir):
        raise FileNotFoundError(out_dir)
    return spark.read.parquet(out_dir).drop("batch_id")
