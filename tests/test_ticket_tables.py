"""Ticket tables that join without a shuffle, pages of the queue that read only their rows, stream state on disk."""

import glob

from pyspark.sql import functions as F

from caseflow.operators import decisions
from caseflow.operators.features import feature_store, with_split
from caseflow.operators.profiles import complete_feature_store
from caseflow.plans.run import CaseflowRun
from caseflow.sources import INTAKE_SCHEMA, read_bucketed, write_bucketed
from caseflow.streaming import scoring


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_ticket_tables_join_without_a_shuffle(spark, sf001, tmp_path):
    run = CaseflowRun(spark, sf001, out_dir=str(tmp_path))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        store = feature_store(run.cases(), run.metrics())
        flags = run.feature_store().select("number", F.lit(0).alias("is_pathological"), F.lit(1).alias("workload_cluster"))
        for joined in (store, with_split(run.feature_store(), run.split()), complete_feature_store(run.feature_store(), flags, flags)):
            assert "Join" in _plan(joined) and "Exchange" not in _plan(joined)
            assert joined.count() == run.cases().count() > 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_another_catalog_finds_the_buckets(spark, tmp_path):
    for name, rows in (("it's full", 100), ("empty", 0)):
        path = f"{tmp_path}/{name}"
        write_bucketed(spark.range(rows).select(F.col("id").cast("string").alias("number"), F.array("id").alias("a b")), path, "number", 4)
        before = read_bucketed(spark, path)
        for table in spark.catalog.listTables():
            if table.name.startswith("caseflow_"):
                spark.sql(f"DROP TABLE {table.name}")
        after = read_bucketed(spark, path)
        assert after.dtypes == before.dtypes == [("number", "string"), ("a b", "array<bigint>")] and after.count() == rows
        assert "Exchange" not in _plan(after.groupBy("number").count())


def test_deep_pages_read_only_their_rows(spark, tmp_path):
    run = CaseflowRun(spark, "none", out_dir=str(tmp_path))
    rows = spark.range(1000).select((F.col("id") + 1).alias("queue_rank"), F.format_string("INC%05d", F.col("id") * 7 % 1000).alias("Ticket_ID"),
                                    *[F.lit("LOW RISK").alias(c) for c in decisions.QUEUE_COLUMNS[2:]])
    queue = run.rebuild("dispatch_queue", rows)
    for limit, offset in ((50, 0), (7, 990), (50, 980), (10, 1000), (0, 5)):
        want, got = decisions.queue_page(queue, limit, offset), run.queue_page(limit, offset)
        assert got.columns == want.columns and sorted(got.collect()) == sorted(want.collect())
    plan = _plan(run.queue_page(50, 900))
    assert "GreaterThanOrEqual(position,901)" in plan and "LessThanOrEqual(position,950)" in plan
    run.rebuild("dispatch_queue", queue.limit(3))
    assert run.queue_page().first()["total_matches"] == 3


def test_scoring_stream_keeps_ids_on_disk(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scoring, "score_tickets", lambda batch, *_: batch.select("request_id"))

    def deliver(name, ids):
        columns = [F.col("id").alias("request_id")] + [F.lit(None).cast(f.dataType).alias(f.name) for f in INTAKE_SCHEMA[1:]]
        spark.createDataFrame([(i,) for i in ids], "id long").select(*columns).write.parquet(f"{tmp_path}/in/{name}")
        scoring.start_scoring_stream(spark, f"{tmp_path}/in/*", f"{tmp_path}/out", f"{tmp_path}/state", None, None, spark.range(1)).awaitTermination()

    deliver("first", [1, 2, 2, 3])
    deliver("late retries", [3, 1, 4])
    assert sorted(r.request_id for r in scoring.read_cards(spark, f"{tmp_path}/out").collect()) == [1, 2, 3, 4]
    assert glob.glob(f"{tmp_path}/state/state/0/0/*.changelog")
    assert "RocksDB" not in (spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) or "")
