"""History at intake, savings by direct dispatch, profiles, brief cards and the catalog document, checked by hand."""

import datetime

from pyspark.sql import functions as F

from caseflow.operators import catalog, decisions, profiles
from caseflow.operators.rules import RULE_SCHEMA
from caseflow.sources import CATALOG_SCHEMA, read_catalog_document, write_table


def _at(hour):
    return datetime.datetime(2024, 7, 1) + datetime.timedelta(hours=hour)


def test_history_counts_only_what_was_known(spark):
    # Made-up tickets: B and C open in the same minute; A ends when D opens; E has no opening time.
    rows = [("A", "c1", "x", _at(0), 1, 5.0), ("B", "c1", "x", _at(1), 0, 1.0), ("C", "c1", "y", _at(1), 1, None),
            ("D", "c1", "x", _at(5), 0, 0.0), ("E", "c1", "x", None, 1, None), ("F", "c1", "x", _at(6), 0, 2.0)]
    cases = spark.createDataFrame(rows, "number string, caller_id string, category string, opened_at timestamp_ntz, is_breached int, resolution_time_hrs double")
    got = {r[0]: tuple(r[2:]) for r in profiles.intake_history_features(cases).collect()}
    assert got == {"A": (0, 0, None, 0, 0, None), "B": (1, 0, None, 1, 0, None), "C": (1, 0, None, 0, 0, None),
                   "D": (3, 1, 0.0, 2, 1, 0.0), "E": (None,) * 6, "F": (4, 3, 1 / 3, 3, 3, 1 / 3)}


def test_direct_dispatch_savings(spark):
    routed = spark.createDataFrame([("T1", _at(0), "B", "B"), ("T2", _at(9), "A", "B"), ("T3", _at(0), "Unknown", "B")],
                                   "number string, opened_at timestamp_ntz, final_resolving_group string, recommended_group string")
    steps = spark.createDataFrame([("T1", 1, "A", _at(1), 1), ("T1", 2, "C", _at(2), 1), ("T1", 3, "B", _at(4), 1), ("T1", 4, "B", _at(5), 0),
                                   ("T2", 1, "A", _at(1), 0), ("T3", 1, None, _at(1), 0)],
                                  "number string, step long, assignment_group string, sys_updated_at timestamp_ntz, is_handoff int")
    got = {r[0]: tuple(r[2:]) for r in profiles.direct_dispatch_savings(routed, steps).collect()}
    assert got == {"T1": (2, 4.0, "B", True, 2, 4.0), "T2": (0, 0.0, "B", False, 0, 0.0), "T3": (None, None, "B", False, 0, 0.0)}


def test_workload_profile(spark):
    store = spark.createDataFrame([(0, 0, 1, 2.0, 1, 1.0), (0, 1, 0, None, 3, 0.0), (1, 1, 1, 6.0, 5, 8.0)],
                                  "is_pathological int, workload_cluster int, is_breached int, resolution_time_hrs double, total_handoffs long, total_wait_hours double")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in profiles.workload_profile(store).collect()}
    assert got == {("is_pathological", 0): (2, 0.5, 2.0, 2.0, 0.5), ("is_pathological", 1): (1, 1.0, 6.0, 5.0, 8.0),
                   ("workload_cluster", 0): (1, 1.0, 2.0, 1.0, 1.0), ("workload_cluster", 1): (2, 0.5, 6.0, 4.0, 4.0)}


def test_brief_cards(spark):
    scored = spark.createDataFrame([("INC1", "Category 4", "1 - Critical", 0.7, "Group 2"), ("INC2", "Other", "4 - Low", 0.9, "Group 3"),
                                    ("INC3", "Other", "4 - Low", 0.1, "Group 3")],
                                   "number string, category string, priority string, predicted_breach_risk double, recommended_group string")
    values = {"rank": 1, "Antecedent": "Cat: Category 4", "Confidence": 0.625, "Lift": 1.5}
    rules = spark.range(1).select(*[F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in RULE_SCHEMA])
    got = {r.Ticket_ID: r for r in decisions.brief_cards(scored, rules).collect()}
    assert got["INC1"].Explainable_Reason == "Matches Rule: IF {Cat: Category 4} => SLA Breach (62% confidence, 1.5x lift)"
    assert got["INC1"].Badge == "[CRITICAL ALERT]" and got["INC1"].Recommended_Action.endswith("Dispatch Directly to Group 2")
    assert got["INC2"].Explainable_Reason == "Historical risk pattern: Other with 4 - Low priority triggers delays."
    assert got["INC3"].Explainable_Reason == "Standard low-complexity ticket characteristics." and got["INC3"].Risk_Tier == "LOW RISK"


def test_catalog_document_round_trip(spark, tmp_path):
    rows = [(1, "category", "Category 10", ["b 10", "b 9", None]), (2, "category", "Category 2", None), (3, "category", "Category 10", ["A 1", "b 9"]),
            (4, "category", "category 2 ", []), (5, "location", "Location 2", None), (6, "location", "Location 10", None), (7, "location", "Location 2", None)]
    table = spark.createDataFrame(rows, CATALOG_SCHEMA)
    write_table(catalog.catalog_document(catalog.merged_catalog(table)), f"{tmp_path}/doc", "json")
    got = {(r.kind, r.position): (r.name, r.subcategories) for r in catalog.catalog_entries(read_catalog_document(spark, f"{tmp_path}/doc")).collect()}
    default = ["Default Subcategory"]
    assert got == {("category", 1): ("Category 2", default), ("category", 2): ("category 2 ", default), ("category", 3): ("Category 10", ["A 1", "b 9", "b 10"]),
                   ("location", 1): ("Location 10", None), ("location", 2): ("Location 2", None)}
