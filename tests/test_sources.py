"""Readers and writers: the raw log as CSV text, round trips, and missing tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from caseflow.operators.cleaning import clean_event_log
from caseflow.sources import INCIDENT_LOG_SCHEMA, read_incident_log, read_table, write_table
from caseflow.sources.tables import _TEXT_LOG_COLS


def test_csv_log_keeps_text(spark):
    # A made-up two-row audit log for the test, with a missing marker and a blank cell.
    header = ["number", "sys_mod_count", *_TEXT_LOG_COLS[1:], "loaded_at"]
    row1 = {c: "?" for c in header}
    row1.update(number="INC1", sys_mod_count="0", incident_state="New", opened_at="1/3/2016 9:00",
                sys_updated_at="1/3/2016 9:00", made_sla=" true ", loaded_at="2016-03-01 09:01:00")
    row2 = dict(row1, sys_mod_count="1", incident_state="-100", category="")
    folder = tempfile.mkdtemp(prefix="caseflow-csv-")
    path = os.path.join(folder, "log.csv")
    with open(path, "w") as f:
        f.write(",".join(header) + "\n")
        for r in (row1, row2):
            f.write(",".join(r[c] for c in header) + "\n")
    raw = read_incident_log(spark, path, fmt="csv")
    assert raw.schema == INCIDENT_LOG_SCHEMA
    rows = raw.orderBy("sys_mod_count").collect()
    assert rows[0]["vendor"] == "?" and rows[0]["made_sla"] == " true "
    cleaned = clean_event_log(raw).collect()
    assert len(cleaned) == 1
    assert cleaned[0]["vendor"] is None and cleaned[0]["has_vendor"] == 0


def test_round_trip_and_missing(spark):
    folder = tempfile.mkdtemp(prefix="caseflow-rt-")
    df = spark.createDataFrame([("a", 1), ("b", None)], "k string, v long")
    write_table(df, os.path.join(folder, "t"))
    back = read_table(spark, os.path.join(folder, "t"), df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    empty = read_table(spark, os.path.join(folder, "missing"), df.schema)
    assert empty.count() == 0 and empty.schema == df.schema
    write_table(df.filter(F.lit(False)), os.path.join(folder, "empty"))
    assert read_table(spark, os.path.join(folder, "empty"), df.schema).columns == ["k", "v"]


def test_catalog_document_json(spark):
    from caseflow.operators.catalog import build_catalog, catalog_document

    # Made-up case rows for the test.
    cases = spark.createDataFrame(
        [("Category 10", "Sub 2", "Location 1"), ("Category 2", "Sub 10", "Location 1"),
         ("Category 2", "Sub 9", "Unknown"), ("Unknown", "Sub 1", "Location 0")],
        "category string, subcategory string, location string")
    doc = catalog_document(build_catalog(cases))
    folder = tempfile.mkdtemp(prefix="caseflow-json-")
    write_table(doc, os.path.join(folder, "catalog"), fmt="json")
    back = spark.read.json(os.path.join(folder, "catalog")).first()
    assert back["categories"] == ["Category 2", "Category 10"]
    assert back["locations"] == ["Location 0", "Location 1"]
    assert back["cat_subcat_map"]["Category 2"] == ["Sub 9", "Sub 10"]
    assert back["cat_subcat_map"]["Category 10"] == ["Sub 2"]


def test_traces_round_trip_and_restart(spark, sf001):
    from caseflow.operators.process import case_process_metrics
    from caseflow.operators.traces import event_traces, ordered_steps, step_features
    from caseflow.sources import TRACE_SCHEMA, read_traces, table_path

    events = clean_event_log(read_incident_log(spark, table_path(sf001, "incident_log")))
    traces = event_traces(events)
    folder = tempfile.mkdtemp(prefix="caseflow-traces-")
    for fmt in ("parquet", "csv"):
        path = os.path.join(folder, fmt)
        write_table(traces, path, fmt=fmt)
        back = read_traces(spark, path, fmt=fmt)
        assert back.schema == TRACE_SCHEMA
        assert sorted(back.collect()) == sorted(traces.collect())
    restarted = case_process_metrics(step_features(ordered_steps(read_traces(spark, os.path.join(folder, "parquet")))))
    direct = case_process_metrics(step_features(ordered_steps(events)))
    assert sorted(restarted.collect()) == sorted(direct.collect())
