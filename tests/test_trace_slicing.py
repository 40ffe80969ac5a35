"""Sliced ordering of hot tickets equals a plain per-ticket window."""

from __future__ import annotations

from dataclasses import replace

from caseflow.config import DEFAULT_CONFIG
from caseflow.operators.cleaning import clean_event_log
from caseflow.operators.process import case_process_metrics
from caseflow.operators.traces import _hot_tickets, ordered_steps, step_features
from caseflow.plans import reference_sql as R
from caseflow.sources import read_incident_log, table_path
from tests.helpers import assert_same, duck


def _features(spark, data_dir, cfg):
    events = clean_event_log(read_incident_log(spark, table_path(data_dir, "incident_log")), cfg)
    return step_features(ordered_steps(events, cfg), cfg)


def test_small_slices_match_reference(spark, odd):
    cfg = replace(DEFAULT_CONFIG, max_rows_per_trace_slice=40)
    feats = _features(spark, odd, cfg)
    cols, rows = duck(odd, R.TRACE_STEP_FEATURES_SQL)
    assert_same(feats, cols, rows)


def test_slices_are_used_for_hot_tickets(spark, odd):
    cfg = replace(DEFAULT_CONFIG, max_rows_per_trace_slice=40)
    events = clean_event_log(read_incident_log(spark, table_path(odd, "incident_log")), cfg)
    plan = ordered_steps(events, cfg)
    # The hot ticket's steps are numbered 1..n without gaps across slices.
    hot = plan.groupBy("number").agg({"step": "max", "*": "count"}).collect()
    assert all(r["max(step)"] == r["count(1)"] for r in hot)
    assert max(r["count(1)"] for r in hot) > 40


def test_sliced_metrics_match_reference(spark, odd):
    cfg = replace(DEFAULT_CONFIG, max_rows_per_trace_slice=25)
    metrics = case_process_metrics(_features(spark, odd, cfg), cfg)
    cols, rows = duck(odd, R.CASE_PROCESS_METRICS_SQL)
    assert_same(metrics, cols, rows)


def test_collapsed_ping_pong(spark):
    from caseflow.operators.traces import collapsed_ping_pong

    # Made-up traces for the test: A,B,B,A returns once; A,null,A and A,A,B never return.
    rows = [
        ("T1", 1, "2016-03-01 09:00:00", "A"), ("T1", 2, "2016-03-01 10:00:00", "B"),
        ("T1", 3, "2016-03-01 11:00:00", "B"), ("T1", 4, "2016-03-01 12:00:00", "A"),
        ("T2", 1, "2016-03-01 09:00:00", "A"), ("T2", 2, "2016-03-01 10:00:00", None),
        ("T2", 3, "2016-03-01 11:00:00", "A"),
        ("T3", 1, "2016-03-01 09:00:00", "A"), ("T3", 2, "2016-03-01 10:00:00", "A"),
        ("T3", 3, "2016-03-01 11:00:00", "B"),
    ]
    df = spark.createDataFrame(rows, "number string, sys_mod_count long, t string, assignment_group string")
    df = df.selectExpr("number", "sys_mod_count", "CAST(t AS TIMESTAMP_NTZ) AS sys_updated_at",
                       "'Active' AS incident_state", "assignment_group", "NULL AS assigned_to")
    got = {r["number"]: r["ping_pong_count"] for r in collapsed_ping_pong(df).collect()}
    assert got == {"T1": 1, "T2": 0, "T3": 0}


def test_bursty_tickets_are_cut_evenly(spark):
    # Made-up updates for the test: 2,000 within two minutes, one a century later and one without a time.
    df = spark.range(2000).selectExpr(
        "'T1' AS number", "id AS sys_mod_count",
        "CAST(IF(id < 1000, '2024-03-01 09:00:00', '2024-03-01 09:01:00') AS TIMESTAMP_NTZ) AS sys_updated_at")
    far = spark.sql("SELECT 'T1' AS number, 2000L AS sys_mod_count, TIMESTAMP_NTZ'2124-01-01 00:00:00' AS sys_updated_at "
                    "UNION ALL SELECT 'T1', -1L, NULL")
    events = df.unionByName(far).selectExpr("*", "'Active' AS incident_state", "CAST(sys_mod_count AS STRING) AS assignment_group",
                                            "NULL AS assigned_to")
    cfg = replace(DEFAULT_CONFIG, max_rows_per_trace_slice=100)
    cuts = _hot_tickets(events, cfg).first()["_cuts"]
    assert 15 <= len(cuts) <= 40
    steps = ordered_steps(events, cfg).orderBy("step").collect()
    order = [*range(2001), -1]
    assert [(r["step"], r["sys_mod_count"]) for r in steps] == list(enumerate(order, 1))
    assert [r["next_group"] for r in steps] == [*map(str, order[1:]), None]
    assert [r["prev2_group"] for r in steps] == [None, None, *map(str, order[:-2])]
