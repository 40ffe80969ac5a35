"""Approximate quantiles and distinct counts stay within their stated error."""

from __future__ import annotations

import math
from collections import defaultdict

from caseflow.plans import queries as Q
from caseflow.plans import reference_sql as R
from tests.helpers import duck


def _check_quantiles(groups, got, qs):
    for key, values in groups.items():
        values = sorted(values)
        n = len(values)
        row = got[key]
        assert row["n"] == n
        previous = -math.inf
        for name, q in qs:
            v = row[name]
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{key} {name}: {v} is not a value of the group"
            assert min(abs(r - exact) for r in ranks) <= 0.01 * n + 1e-9
            assert v >= previous
            previous = v


def test_dwell_quantiles(spark, sf001):
    _, rows = duck(sf001, f"WITH {R.TRACE_STEPS_CTE} SELECT incident_state, next_state, step_duration_hrs "
                          "FROM feats2 WHERE incident_state IS NOT NULL AND next_state IS NOT NULL "
                          "AND step_duration_hrs IS NOT NULL")
    groups = defaultdict(list)
    for a, b, h in rows:
        groups[(a, b)].append(h)
    got = {(r["incident_state"], r["next_state"]): {"n": r["pairs"], "p50": r["p50"], "p90": r["p90"], "p99": r["p99"]}
           for r in Q.approx_dwell_quantiles(spark, sf001).collect()}
    assert set(got) == set(groups)
    _check_quantiles(groups, got, [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)])


def test_resolution_quantiles(spark, sf001):
    _, rows = duck(sf001, f"WITH {R.CASE_TABLE_CTE} SELECT priority, resolution_time_hrs FROM cases "
                          "WHERE resolution_time_hrs IS NOT NULL")
    groups = defaultdict(list)
    for p, h in rows:
        groups[p].append(h)
    got = {r["priority"]: {"n": r["tickets"], "p50": r["p50"], "p90": r["p90"]}
           for r in Q.approx_resolution_quantiles(spark, sf001).collect()}
    assert set(got) == set(groups)
    _check_quantiles(groups, got, [("p50", 0.5), ("p90", 0.9)])


def test_distinct_callers(spark, sf01):
    _, rows = duck(sf01, f"WITH {R.CASE_TABLE_CTE} SELECT final_resolving_group, count(*), "
                         "count(DISTINCT caller_id) FROM cases GROUP BY 1")
    exact = {g: (n, d) for g, n, d in rows}
    for r in Q.approx_distinct_callers_by_group(spark, sf01).collect():
        n, d = exact[r["final_resolving_group"]]
        assert r["tickets"] == n
        assert r["distinct_callers"] <= n
        assert abs(r["distinct_callers"] - d) <= 0.05 * d
