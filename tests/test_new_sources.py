"""Traces from exports without an update counter, requests with text fields only, and rules checked on newer tickets."""

import csv
from dataclasses import replace

from pyspark.sql import functions as F

from caseflow.config import DEFAULT_CONFIG
from caseflow.operators.decisions import score_text_only
from caseflow.operators.features import with_split
from caseflow.operators.rules import breach_transactions, mine_breach_rules, validate_breach_rules
from caseflow.plans.queries import export_traces
from caseflow.plans.run import CaseflowRun
from caseflow.sources import INCIDENT_LOG_SCHEMA


def test_updates_of_one_minute_keep_the_order_of_the_files(spark, tmp_path):
    # Made-up exports: 40 updates of one minute over several files, one earlier, one without a time, one without a number.
    names = [n for n in INCIDENT_LOG_SCHEMA.fieldNames() if n not in ("sys_mod_count", "loaded_at")]
    updates = [("INC1", "1/3/2024 10:05", f"Team {i * 7 % 40}") for i in range(40)]
    updates[3:3] = [("INC1", "?", "last"), ("", "1/3/2024 10:05", "nobody")]
    updates.append(("INC1", "1/3/2024 9:00", "first"))
    expected = ["first", *[f"Team {i * 7 % 40}" for i in range(40)], "last"]
    for files in (1, 4):
        folder = tmp_path / f"in-{files}"
        folder.mkdir()
        for k in range(files):
            with open(folder / f"part-{k}.csv", "w", newline="") as f:
                writer = csv.DictWriter(f, names if k % 2 else names[::-1])
                writer.writeheader()
                for number, time, team in updates[k * len(updates) // files:(k + 1) * len(updates) // files]:
                    writer.writerow(dict.fromkeys(names, "?") | {
                        "number": number, "sys_updated_at": time, "assignment_group": team, "incident_state": "Active", "work_notes": "two\nlines"})
        traces = export_traces(spark, str(folder), str(folder))
        assert [r.assignment_group for r in traces.orderBy("step").collect()] == expected


def test_requests_with_text_fields_only(spark, sf001):
    cfg = replace(DEFAULT_CONFIG, breach_rounds=2, routing_rounds=2)
    run = CaseflowRun(spark, sf001, cfg)
    requests = run.intake_requests().select("request_id", *cfg.category_cols)
    unknown = spark.createDataFrame([(-1, *[None] * 7), (-2, *["never seen"] * 7), (-2, *["never seen"] * 7)], requests.schema)
    cards = {r.request_id: r for r in score_text_only(requests.unionByName(unknown), *run.models(), run.rules(), cfg).collect()}
    assert len(cards) == requests.select("request_id").distinct().count() + 2
    assert (cards[-1].Breach_Probability, cards[-1].Recommended_Group) == (cards[-2].Breach_Probability, cards[-2].Recommended_Group)


def test_rules_on_newer_tickets(spark, sf01):
    run = CaseflowRun(spark, sf01)
    loose = replace(DEFAULT_CONFIG, rule_min_confidence=0.4, rule_min_lift=1.0, rule_min_count=10)
    store = with_split(run.feature_store(), run.split())
    train, test = store.where("split = 'train'"), store.where("split = 'test'")
    got = validate_breach_rules(train, test, loose).collect()
    mined = {r.Antecedent: r for r in mine_breach_rules(breach_transactions(train, loose), loose).collect()}
    assert {r.Antecedent for r in got} == set(mined) != set()
    tickets = breach_transactions(test, loose, named=train).collect()
    share = sum("Breach" in t.Target for t in tickets) / len(tickets)
    for r in got:
        items = r.Antecedent.split(" AND ")
        hits = [t for t in tickets if set(items) <= set(t)]
        bad = sum("Breach" in t.Target for t in hits)
        assert (r.rank, r.train_lift, r.test_matches, r.test_breached) == (mined[r.Antecedent].rank, mined[r.Antecedent].Lift, len(hits), bad)
        assert r.test_confidence == (bad / len(hits) if hits else None)
        assert r.holds == bool(hits and bad / len(hits) >= 0.4 and bad / len(hits) / share > 1.0)
    flipped = test.withColumn("is_breached", 1 - F.col("is_breached"))
    assert {r.Antecedent for r in validate_breach_rules(train, flipped, loose).collect()} == set(mined)
