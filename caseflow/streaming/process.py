"""Process metrics and the transition graph, kept current while audit rows stream in.

A ticket's metrics depend on its whole trace in update order, and rows can
arrive days late, between events that were already counted.  So each
micro-batch:

1. cleans its rows and appends the columns that traces need to an *event store*, partitioned by
   batch id and by a hash bucket of the ticket (the batch folder is
   overwritten on a retry, so a replayed batch never duplicates rows);
2. re-orders the full trace of only the tickets touched by the batch (a
   semi-join on the bucket lets dynamic partition pruning skip the rest of
   the store) and recomputes their metrics and their transition counts;
3. appends the new per-ticket versions, tagged with the batch id; and
4. updates the transition totals by adding the touched tickets' new counts
   and subtracting their previous ones.  Durations are summed as integer
   microseconds, so the running totals are exact.

So that a batch never has to open the folders of all earlier ones, runs of
``merge_width`` batches are merged into one folder, as many of these into a
larger one, and so on.  A merged folder counts once it is complete; until then,
and after a crash, the folders it was made from are read.

The metrics table is the latest version of each ticket; the transition
table is the latest totals, ranked.  Both equal the batch jobs over the
rows read so far.  The same versions hold each ticket's silences, so a late
row splits, shortens or withdraws the alerts on stalled tickets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from caseflow.config import DEFAULT_CONFIG, CaseflowConfig
from caseflow.functions import hours_between
from caseflow.operators.cleaning import clean_event_log
from caseflow.operators.process import METRIC_COLUMNS, case_process_metrics
from caseflow.operators.traces import ordered_steps, step_features
from caseflow.sources import finish_version, folder_state, path_exists, write_table
from caseflow.streaming.cleaning import read_log_stream

BUCKETS = 64

EDGE_TOTAL_SCHEMA = T.StructType([
    T.StructField("incident_state", T.StringType()),
    T.StructField("next_state", T.StringType()),
    T.StructField("frequency", T.LongType()),
    T.StructField("timed_pairs", T.LongType()),
    T.StructField("micros", T.LongType()),
])


def _bucket(col: str) -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(BUCKETS)).cast("int")


class ProcessStreamState:
    """Folders of the event store, metric versions, edge versions and edge totals."""

    def __init__(self, spark: SparkSession, state_dir: str, cfg: CaseflowConfig = DEFAULT_CONFIG, merge_width: int = 16):
        self.spark, self.dir, self.cfg, self.merge_width = spark, state_dir.rstrip("/"), cfg, merge_width

    def folder(self, name: str) -> str:
        return f"{self.dir}/{name}"

    def _names(self, name: str) -> set[str]:
        path = self.folder(name)
        return {entry for entry, _, _ in folder_state(self.spark, path)} if path_exists(self.spark, path) else set()

    def _batches(self, name: str, start: int = 0, end: int | None = None) -> list[int]:
        found = sorted(int(entry.partition("=")[2]) for entry in self._names(name) if entry.startswith("batch_id="))
        return [batch for batch in found if batch >= start and (end is None or batch < end)]

    def folders(self, name: str, start: int = 0, end: int | None = None) -> tuple[list[str], list[str]]:
        """The merged folders, largest first, and the single batches left that hold the batches from ``start`` up to ``end``."""
        batches = self._batches(name, start, end)
        done = [tuple(map(int, entry.removesuffix(".complete").split("-"))) for entry in self._names("merged") if entry.endswith(".complete")]
        merged = []
        for low, high in sorted(done, key=lambda span: span[0] - span[1]):
            if low >= start and (end is None or high <= end) and any(low <= batch < high for batch in batches):
                merged.append(f"{self.folder('merged')}/{low}-{high}/{name}")
                batches = [batch for batch in batches if not low <= batch < high]
        return merged, [f"{self.folder(name)}/batch_id={batch}" for batch in batches]

    def _read(self, name: str, before: int | None = None, start: int = 0) -> DataFrame | None:
        merged, single = self.folders(name, start, before)
        parts = [self.spark.read.parquet(path) for path in merged]
        if single:
            parts.append(self.spark.read.option("basePath", self.folder(name)).parquet(*single))
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts) if parts else None

    def _merge(self, end: int) -> None:
        """Merges the batches before ``end`` wherever a run of them is full; only each ticket's latest version is kept."""
        width = self.merge_width
        while end and end % width == 0:
            start, case = end - width, self.cfg.case_col
            path = f"{self.folder('merged')}/{start}-{end}"
            metrics = self._read("metric_versions", end, start)
            if metrics is not None and f"{start}-{end}.complete" not in self._names("merged"):
                newest = metrics.groupBy(case).agg(F.max("batch_id").alias("batch_id"))
                for name in ("metric_versions", "edge_versions", "silence_versions"):
                    write_table(self._read(name, end, start).join(newest, [case, "batch_id"], "left_semi"), f"{path}/{name}")
                events = self._read("events", end, start)
                (events.repartition("bucket", F.pmod(F.xxhash64(*events.columns), F.lit(4)))
                 .write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/events"))
                finish_version(self.spark, path)
            width *= self.merge_width

    def _write(self, df: DataFrame, name: str, batch_id: int, partition_by=None) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(f"{self.folder(name)}/batch_id={batch_id}")

    # ---- per-batch update ---------------------------------------------
    def apply_batch(self, raw: DataFrame, batch_id: int) -> None:
        cfg, case = self.cfg, self.cfg.case_col
        cleaned = clean_event_log(raw, cfg).select(
            case, cfg.order_col, cfg.event_time_col, cfg.state_col, cfg.group_col, cfg.resolver_col, _bucket(case).alias("bucket"))
        if cleaned.isEmpty():  # only corrupt rows: nothing changes
            return
        self._merge(batch_id)
        self._write(cleaned, "events", batch_id, "bucket")

        touched = (self.spark.read.parquet(f"{self.folder('events')}/batch_id={batch_id}")
                   .select(case, "bucket").distinct().persist())
        buckets = [row.bucket for row in touched.select("bucket").distinct().collect()]
        events = self._read("events", batch_id + 1).filter(F.col("bucket").isin(buckets))
        trace = events.join(touched, ["bucket", case], "left_semi").drop("batch_id", "bucket")
        feats = step_features(ordered_steps(trace, cfg), cfg).persist()
        try:
            metrics = case_process_metrics(feats, cfg)
            self._write(metrics, "metric_versions", batch_id)
            new_edges = self._ticket_edges(feats)
            self._write(new_edges, "edge_versions", batch_id)
            self._write(self._silences(feats), "silence_versions", batch_id)
        finally:
            feats.unpersist()

        old_edges = self._latest("edge_versions", touched.select(case), before=batch_id)
        totals = self._totals(batch_id)
        parts = [self.spark.read.parquet(f"{self.folder('edge_versions')}/batch_id={batch_id}")
                 .drop(case).withColumn("_sign", F.lit(1))]
        if old_edges is not None:
            parts.append(old_edges.drop(case, "batch_id").withColumn("_sign", F.lit(-1)))
        if totals is not None:
            parts.append(totals.withColumn("_sign", F.lit(1)))
        merged = parts[0]
        for p in parts[1:]:
            merged = merged.unionByName(p)
        sign = F.col("_sign")
        new_totals = (merged.groupBy("incident_state", "next_state")
                      .agg(F.sum(sign * F.col("frequency")).alias("frequency"),
                           F.sum(sign * F.col("timed_pairs")).alias("timed_pairs"),
                           F.sum(sign * F.col("micros")).alias("micros"))
                      .filter(F.col("frequency") > 0))
        self._write(new_totals, "edge_totals", batch_id)
        touched.unpersist()

    def _totals(self, before: int | None = None) -> DataFrame | None:
        """The transition totals after the last batch."""
        batches = self._batches("edge_totals", end=before)
        return self.spark.read.parquet(f"{self.folder('edge_totals')}/batch_id={batches[-1]}") if batches else None

    def _ticket_edges(self, feats: DataFrame) -> DataFrame:
        state = self.cfg.state_col
        micros = F.round(F.col("step_duration_hrs") * F.lit(3.6e9)).cast("long")
        return (feats.filter(F.col(state).isNotNull() & F.col("next_state").isNotNull())
                .groupBy(self.cfg.case_col, state, "next_state")
                .agg(F.count(F.lit(1)).alias("frequency"),
                     F.count(micros).alias("timed_pairs"),
                     F.coalesce(F.sum(micros), F.lit(0)).cast("long").alias("micros")))

    def _silences(self, feats: DataFrame) -> DataFrame:
        """Waits after an event of an unfinished ticket that are too long or haven't ended."""
        cfg = self.cfg
        state, since = F.col(cfg.state_col), F.col(cfg.event_time_col)
        finished = F.coalesce(state.isin(*cfg.finished_states), F.lit(False))
        return (feats.filter(since.isNotNull() & ~finished)
                .filter(F.col("next_time").isNull() | (F.col("step_duration_hrs") > cfg.stalled_hours))
                .select(cfg.case_col, since.alias("idle_since"), F.col("next_time").alias("idle_until"), state, cfg.group_col))

    def _latest(self, name: str, tickets: DataFrame | None = None, before: int | None = None) -> DataFrame | None:
        """Rows of each ticket's most recent version, which may have none.

        Only the metrics have a row for every ticket in every version, so they name the latest one.
        """
        versions, metrics = self._read(name, before), self._read("metric_versions", before)
        if versions is None or metrics is None:
            return None
        case = self.cfg.case_col
        if tickets is not None:
            metrics = metrics.join(tickets, case, "left_semi")
        newest = metrics.groupBy(case).agg(F.max("batch_id").alias("batch_id"))
        return versions.join(newest, [case, "batch_id"], "inner")

    # ---- results ------------------------------------------------------
    def metrics(self) -> DataFrame:
        """Current per-ticket process metrics."""
        latest = self._latest("metric_versions")
        if latest is None:
            raise FileNotFoundError(self.folder("metric_versions"))
        return latest.select(*METRIC_COLUMNS)

    def stalled_tickets(self) -> DataFrame:
        """Silences of unfinished tickets above the limit; one that lasts is measured up to the newest event of all tickets."""
        cfg = self.cfg
        silences = self._latest("silence_versions")
        if silences is None:
            raise FileNotFoundError(self.folder("silence_versions"))
        now = self._read("events").agg(F.max(cfg.event_time_col)).scalar()
        return (silences.withColumn("_end", F.coalesce(F.col("idle_until"), now))
                .withColumn("idle_hours", hours_between(F.col("idle_since"), F.col("_end")))
                .filter(F.col("idle_hours") > cfg.stalled_hours)
                .select(cfg.case_col, "idle_since", "idle_until", "idle_hours", cfg.state_col, cfg.group_col))

    def transitions(self) -> DataFrame:
        """Current directly-follows graph, ranked as in the batch job."""
        current = self._totals() or self.spark.createDataFrame([], EDGE_TOTAL_SCHEMA)
        avg = F.when(F.col("timed_pairs") > 0,
                     F.col("micros").cast("double") / F.col("timed_pairs") / F.lit(3.6e9))
        ranked = current.select("incident_state", "next_state", "frequency", avg.alias("avg_duration_hrs"))
        order = Window.orderBy(F.col("frequency").desc(), "incident_state", "next_state")
        return ranked.withColumn("rank", F.row_number().over(order))


def start_process_stream(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str,
                         cfg: CaseflowConfig = DEFAULT_CONFIG, available_now: bool = True,
                         files_per_batch: int | None = None) -> StreamingQuery:
    """Start maintaining metrics and transitions from the audit-log files in ``source_dir``."""
    state = ProcessStreamState(spark, state_dir, cfg)
    writer = (read_log_stream(spark, source_dir, files_per_batch).writeStream
              .foreachBatch(lambda df, batch_id: state.apply_batch(df, batch_id))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
