"""CSV exports by column name, strict times, stable artifacts, process variants and team trends."""

import csv
import dataclasses
import datetime

import pytest
from pyspark.sql import functions as F

from caseflow.config import DEFAULT_CONFIG
from caseflow.functions.expressions import format_fixed, parse_day_first
from caseflow.operators import features
from caseflow.operators.profiles import group_sla_trend, trace_variants
from caseflow.plans.run import run_folder
from caseflow.sources import INCIDENT_LOG_SCHEMA, read_incident_log
from caseflow.streaming.process import ProcessStreamState


def test_csv_files_with_different_column_orders(spark, tmp_path):
    # Made-up rows: quotes, a line break, outer spaces, a backslash and an empty cell.
    names = INCIDENT_LOG_SCHEMA.fieldNames()
    notes = ['said "no", twice\nand left', "  padded \\ ", ""]
    for i, note in enumerate(notes):
        row = dict.fromkeys(names, "?") | {"number": f"INC{i}", "sys_mod_count": i, "work_notes": note, "loaded_at": "2024-07-01T10:00:00.123456"}
        order = names if i % 2 else names[::-1]
        with open(tmp_path / f"{i}.csv", "w", newline="") as f:
            writer = csv.DictWriter(f, order)
            writer.writeheader()
            writer.writerow(row)
    log = read_incident_log(spark, str(tmp_path), "csv")
    assert log.schema == INCIDENT_LOG_SCHEMA
    rows = log.orderBy("number").collect()
    assert [(r.number, r.sys_mod_count, r.work_notes) for r in rows] == [("INC0", 0, notes[0]), ("INC1", 1, notes[1]), ("INC2", 2, None)]
    assert {r.loaded_at for r in rows} == {datetime.datetime(2024, 7, 1, 10, 0, 0, 123456)} and rows[0].vendor == "?"
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "x.csv").write_text("a,b\n1,2\n")
    with pytest.raises(ValueError):
        read_incident_log(spark, str(tmp_path / "bad"), "csv")


def test_times_and_fixed_text(spark):
    df = spark.createDataFrame([("1/3/2016 9:05",), ("1/3/2016 9:05\n",), ("1/3/0000 9:05",)], "t string")
    assert [r[0] for r in df.select(parse_day_first(F.col("t"))).collect()] == [datetime.datetime(2016, 3, 1, 9, 5), None, None]
    assert spark.range(1).select(format_fixed(F.lit(None).cast("double"), 1)).first()[0] is None


def test_run_folder_follows_config_and_tables(spark, tmp_path):
    (tmp_path / "t.parquet").write_text("a")
    first = run_folder(spark, str(tmp_path))
    assert run_folder(spark, str(tmp_path)) == first
    assert run_folder(spark, str(tmp_path), dataclasses.replace(DEFAULT_CONFIG, train_ratio=0.5)) != first
    (tmp_path / "t.parquet").write_text("another table")
    assert run_folder(spark, str(tmp_path)) != first


def test_stream_batch_with_corrupt_rows_only(spark, sf001, tmp_path):
    log = read_incident_log(spark, f"{sf001}/incident_log.parquet").limit(200)
    state = ProcessStreamState(spark, str(tmp_path / "state"))
    state.apply_batch(log.withColumn("incident_state", F.lit("-100")), 0)
    state.apply_batch(log, 1)
    before = state.metrics().count()
    state.apply_batch(log.withColumn("incident_state", F.lit("-100")), 2)
    assert state.metrics().count() == before > 0


def test_late_rows_correct_transitions_and_alerts(spark, tmp_path):
    # Made-up updates: number, update counter, state, day and hour in July 2024.
    def batch(*rows):
        cells = [{"number": n, "sys_mod_count": k, "incident_state": s, "sys_updated_at": f"{day}/7/2024 {hour}:00"} for n, k, s, day, hour in rows]
        return spark.createDataFrame([tuple(c.get(f) for f in INCIDENT_LOG_SCHEMA.fieldNames()) for c in cells], INCIDENT_LOG_SCHEMA)

    def now():
        edges = {(r.incident_state, r.next_state): r.frequency for r in state.transitions().collect()}
        return edges, {(r.number, r.idle_since.day, r.idle_hours) for r in state.stalled_tickets().collect()}

    state = ProcessStreamState(spark, str(tmp_path / "state"))
    state.apply_batch(batch(("A", 0, "New", 1, 0), ("A", 2, "Active", 3, 0), ("B", 0, "New", 3, 0), ("B", 1, "Active", 3, 1), ("B", 2, "Closed", 3, 2)), 0)
    assert now() == ({("New", "Active"): 2, ("Active", "Closed"): 1}, {("A", 1, 48.0)})
    state.apply_batch(batch(("A", 1, None, 2, 0), ("C", 0, "Closed", 5, 0)), 1)  # A has no pair of known states left
    assert now() == ({("New", "Active"): 1, ("Active", "Closed"): 1}, {("A", 3, 48.0)})
    state.apply_batch(batch(("A", 3, "Resolved", 3, 1)), 2)
    assert now() == ({("New", "Active"): 1, ("Active", "Closed"): 1, ("Active", "Resolved"): 1}, set())


def test_drift_of_empty_tables(spark):
    some = spark.createDataFrame([("a",), (None,)], "category string")
    got = [features.intake_drift(a, b, ["category"]).first()[1:] for a, b in ((some, some.limit(0)), (some.limit(0), some), (some, some))]
    assert got == [(None, 0, None), (None, 2, None), (0.0, 0, 0.0)]


def test_trace_variants(spark):
    steps = spark.createDataFrame([("a", 1, "New"), ("a", 2, "Closed"), ("b", 2, "Closed"), ("b", 1, "New"), ("c", 1, "New"), ("c", 2, None)],
                                  "number string, step long, incident_state string")
    cases = spark.createDataFrame([("a", 2.0), ("b", 4.0), ("c", None), ("d", 1.0)], "number string, resolution_time_hrs double")
    got = [tuple(r) for r in trace_variants(steps, cases).orderBy("variant_rank").collect()]
    assert got == [(1, ["New", "Closed"], 2, 3.0), (2, [], 1, 1.0), (3, ["New"], 1, None)]


def test_group_sla_trend(spark):
    day = datetime.datetime
    rows = [("A", day(2024, 7, 3), 1, 0), ("A", day(2024, 7, 1), 0, 1), ("A", day(2024, 7, 22), 1, 0), ("A", None, 0, 0), ("B", day(2024, 7, 7), 1, 1)]
    store = spark.createDataFrame(rows, "final_resolving_group string, opened_at timestamp_ntz, is_breached int, is_ping_pong int")
    got = {(r.final_resolving_group, r.week_start): tuple(r)[2:] for r in group_sla_trend(store).collect()}
    monday = datetime.date(2024, 7, 1)
    assert got == {("A", monday): (2, 0.5, 0.5, None), ("A", datetime.date(2024, 7, 22)): (1, 1.0, 0.0, 0.5),
                   ("A", None): (1, 0.0, 0.0, None), ("B", monday): (1, 1.0, 1.0, None)}
