"""Cleaning, traces, cases, metrics and transitions against the DuckDB reference SQL."""

from __future__ import annotations

import pytest

from caseflow.plans import queries as Q
from caseflow.plans import reference_sql as R
from tests.helpers import assert_same, duck

CASES = [
    ("clean_event_log", Q.clean_event_log, R.CLEANED_EVENTS_SQL),
    ("log_profile", Q.log_profile, R.LOG_PROFILE_SQL),
    ("duplicate_audit_rows", Q.duplicate_audit_rows, R.DUPLICATE_AUDIT_ROWS_SQL),
    ("late_event_report", Q.late_event_report, R.LATE_EVENT_REPORT_SQL),
    ("event_traces", Q.event_traces, R.EVENT_TRACES_SQL),
    ("trace_step_features", Q.trace_step_features, R.TRACE_STEP_FEATURES_SQL),
    ("case_process_metrics", Q.case_process_metrics, R.CASE_PROCESS_METRICS_SQL),
    ("directly_follows", Q.directly_follows, R.DIRECTLY_FOLLOWS_SQL),
    ("case_table", Q.case_table, R.CASE_TABLE_SQL),
    ("case_feature_store", Q.case_feature_store, R.CASE_FEATURE_STORE_SQL),
    ("process_summary", Q.process_summary, R.PROCESS_SUMMARY_SQL),
    ("label_distribution", Q.label_distribution, R.LABEL_DISTRIBUTION_SQL),
    ("group_handoff_edges", Q.group_handoff_edges, R.GROUP_HANDOFF_EDGES_SQL),
    ("group_dwell_profile", Q.group_dwell_profile, R.GROUP_DWELL_PROFILE_SQL),
    ("top_transitions", Q.top_transitions, R.TOP_TRANSITIONS_SQL),
    ("worst_bottleneck", Q.worst_bottleneck, R.WORST_BOTTLENECK_SQL),
    ("ping_pong_by_group", Q.ping_pong_by_group, R.PING_PONG_BY_GROUP_SQL),
    ("resolution_time_by_priority", Q.resolution_time_by_priority, R.RESOLUTION_TIME_BY_PRIORITY_SQL),
    ("monthly_case_volume", Q.monthly_case_volume, R.MONTHLY_CASE_VOLUME_SQL),
    ("caller_workload", Q.caller_workload, R.CALLER_WORKLOAD_SQL),
    ("breach_rate_by_open_hour", Q.breach_rate_by_open_hour, R.BREACH_RATE_BY_OPEN_HOUR_SQL),
    ("breach_rate_by_category_priority", Q.breach_rate_by_category_priority, R.BREACH_RATE_BY_CATEGORY_PRIORITY_SQL),
    ("open_backlog_daily", Q.open_backlog_daily, R.OPEN_BACKLOG_DAILY_SQL),
    ("breach_transactions", Q.breach_transactions, R.BREACH_TRANSACTIONS_SQL),
    ("breach_base_rate", Q.breach_base_rate, R.BREACH_BASE_RATE_SQL),
    ("antecedent_breach_counts", Q.antecedent_breach_counts, R.ANTECEDENT_BREACH_COUNTS_SQL),
    ("mine_breach_rules", Q.mine_breach_rules, R.MINE_BREACH_RULES_SQL),
    ("list_rules", Q.list_rules, R.LIST_RULES_SQL),
    ("rule_matches", Q.rule_matches, R.RULE_MATCHES_SQL),
    ("temporal_split", Q.temporal_split, R.TEMPORAL_SPLIT_SQL),
    ("split_summary", Q.split_summary, R.SPLIT_SUMMARY_SQL),
    ("intake_category_codes", Q.intake_category_codes, R.INTAKE_CATEGORY_CODES_SQL),
    ("intake_feature_matrix", Q.intake_feature_matrix, R.INTAKE_FEATURE_MATRIX_SQL),
    ("routing_training_rows", Q.routing_training_rows, R.ROUTING_TRAINING_ROWS_SQL),
    ("routing_label_codes", Q.routing_label_codes, R.ROUTING_LABEL_CODES_SQL),
    ("intake_drift_report", Q.intake_drift_report, R.INTAKE_DRIFT_SQL),
    ("intake_catalog_check", Q.intake_catalog_check, R.INTAKE_CATALOG_CHECK_SQL),
]

# Traces order exact copies arbitrarily; compare them without the step column.
_UNORDERED = {"event_traces": ["number", "sys_mod_count", "sys_updated_at", "incident_state",
                               "assignment_group", "assigned_to"]}


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    cols, rows = duck(data_dir, sql)
    assert_same(job(spark, data_dir), cols, rows, columns=_UNORDERED.get(name))
