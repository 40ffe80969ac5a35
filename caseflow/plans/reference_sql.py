"""Reference SQL (DuckDB dialect) for the deterministic jobs, used to test them.

Each constant computes one job's result directly from the raw tables,
registered as views under their table names (``incident_log``,
``intake_requests``, ``service_catalog``), with a plain per-ticket window in
place of the sliced one.  The shared parts are common table expressions.
"""

from __future__ import annotations

from caseflow.config import DEFAULT_CONFIG

_TIME = r"""CASE WHEN regexp_full_match({c}, '\d{{1,2}}/\d{{1,2}}/\d{{4}} \d{{1,2}}:\d{{1,2}}')
    THEN try_strptime({c}, '%d/%m/%Y %H:%M') END"""

_TEXT = [
    "number", "incident_state", "assignment_group", "assigned_to", "caller_id",
    "category", "subcategory", "contact_type", "location", "impact", "urgency", "priority",
    "cmdb_ci", "problem_id", "rfc", "vendor", "caused_by", "made_sla", "close_code", "work_notes",
]
_TIMES = ["opened_at", "sys_updated_at", "resolved_at", "closed_at"]
_SPARSE = ["cmdb_ci", "problem_id", "rfc", "vendor", "caused_by"]
_KEY = "(sys_updated_at IS NULL, coalesce(sys_updated_at, TIMESTAMP '1970-01-01'), sys_mod_count)"


def _nul(c: str) -> str:
    return f"CASE WHEN {c} = '?' THEN NULL ELSE {c} END"


CLEANED_EVENTS_CTE = (
    "cleaned AS (SELECT "
    + "number, sys_mod_count, "
    + ", ".join(f"{_nul(c)} AS {c}" for c in _TEXT[1:5])
    + ", "
    + ", ".join(_TIME.format(c=_nul(c)) + f" AS {c}" for c in _TIMES)
    + ", "
    + ", ".join(f"{_nul(c)} AS {c}" for c in _TEXT[5:])
    + ", loaded_at, "
    + ", ".join(f"CAST({_nul(c)} IS NOT NULL AS INTEGER) AS has_{c}" for c in _SPARSE)
    + " FROM incident_log WHERE incident_state IS NULL OR incident_state <> '-100')"
)

CLEANED_EVENTS_SQL = f"WITH {CLEANED_EVENTS_CTE} SELECT * FROM cleaned"

TRACE_STEPS_CTE = CLEANED_EVENTS_CTE + """,
steps AS (
  SELECT number, sys_mod_count, sys_updated_at, incident_state, assignment_group, assigned_to,
    row_number() OVER w AS step,
    lead(incident_state) OVER w AS next_state,
    lead(assignment_group) OVER w AS next_group,
    lead(sys_updated_at) OVER w AS next_time,
    lag(assignment_group, 1) OVER w AS prev_group,
    lag(assignment_group, 2) OVER w AS prev2_group
  FROM cleaned
  WINDOW w AS (PARTITION BY number ORDER BY sys_updated_at ASC NULLS LAST, sys_mod_count ASC)
),
feats AS (
  SELECT *,
    CASE WHEN next_time IS NULL OR sys_updated_at IS NULL THEN NULL
         ELSE greatest(epoch_us(next_time) - epoch_us(sys_updated_at), 0) / 3.6e9 END AS step_duration_hrs,
    CAST(next_group IS NOT NULL AND assignment_group IS DISTINCT FROM next_group AS INTEGER) AS is_handoff,
    CAST(assignment_group IS NOT NULL AND assignment_group IS NOT DISTINCT FROM prev2_group
         AND assignment_group IS DISTINCT FROM prev_group AS INTEGER) AS is_ping_pong_step
  FROM steps
),
feats2 AS (
  SELECT *,
    CASE WHEN step_duration_hrs IS NULL THEN NULL
         WHEN incident_state IN ('Awaiting User Info', 'Awaiting Vendor', 'Awaiting Problem', 'Awaiting Evidence')
         THEN step_duration_hrs ELSE 0.0 END AS waiting_dwell_hrs,
    CASE WHEN incident_state = 'Active' THEN coalesce(step_duration_hrs, 0.0) ELSE 0.0 END AS active_dwell_hrs
  FROM feats
)"""

EVENT_TRACES_SQL = f"""WITH {TRACE_STEPS_CTE}
SELECT number, step, sys_mod_count, sys_updated_at, incident_state, assignment_group, assigned_to FROM feats2"""

TRACE_STEP_FEATURES_SQL = f"""WITH {TRACE_STEPS_CTE}
SELECT number, step, incident_state, assignment_group, next_state, next_group, step_duration_hrs,
  is_handoff, is_ping_pong_step, waiting_dwell_hrs, active_dwell_hrs FROM feats2"""

PROCESS_METRICS_CTE = TRACE_STEPS_CTE + """,
metrics AS (
  SELECT number,
    count(incident_state) AS total_events,
    count(DISTINCT assignment_group) AS unique_groups,
    CAST(sum(is_handoff) AS BIGINT) AS total_handoffs,
    CAST(sum(is_ping_pong_step) AS BIGINT) AS ping_pong_count,
    coalesce(sum(waiting_dwell_hrs), 0.0) AS total_wait_hours,
    coalesce(sum(active_dwell_hrs), 0.0) AS total_active_hours,
    CAST(sum(is_ping_pong_step) > 0 AS INTEGER) AS is_ping_pong
  FROM feats2 GROUP BY number
)"""

CASE_PROCESS_METRICS_SQL = f"WITH {PROCESS_METRICS_CTE} SELECT * FROM metrics"

DIRECTLY_FOLLOWS_SQL = f"""WITH {TRACE_STEPS_CTE},
edges AS (
  SELECT incident_state, next_state, count(*) AS frequency, avg(step_duration_hrs) AS avg_duration_hrs
  FROM feats2 WHERE incident_state IS NOT NULL AND next_state IS NOT NULL
  GROUP BY incident_state, next_state
)
SELECT *, CAST(row_number() OVER (ORDER BY frequency DESC, incident_state, next_state) AS INTEGER) AS rank
FROM edges"""


def _first(c: str) -> str:
    return f"arg_min({c}, {_KEY}) FILTER (WHERE {c} IS NOT NULL)"


def _last(c: str) -> str:
    return f"arg_max({c}, {_KEY}) FILTER (WHERE {c} IS NOT NULL)"


_CATS = ["category", "subcategory", "contact_type", "location", "impact", "urgency", "priority", "caller_id"]

CASE_TABLE_CTE = CLEANED_EVENTS_CTE + """,
case_agg AS (
  SELECT number, """ + _first("opened_at") + " AS opened_at, " + ", ".join(
    f"coalesce({_first(c)}, 'Unknown') AS {c}" for c in _CATS) + ", " + ", ".join(
    f"arg_min(has_{c}, {_KEY}) AS has_{c}" for c in _SPARSE
) + ", " + _last("made_sla") + " AS last_label, " + _last("resolved_at") + " AS last_resolved, " + _last(
    "closed_at") + " AS last_closed, coalesce(" + _last("assignment_group") + """, 'Unknown') AS final_resolving_group
  FROM cleaned GROUP BY number
),
cases AS (
  SELECT number, opened_at,
    CAST(hour(opened_at) AS INTEGER) AS open_hour,
    CAST(isodow(opened_at) - 1 AS INTEGER) AS open_dayofweek,
    category, subcategory, contact_type, location, impact, urgency, priority, caller_id,
    has_cmdb_ci, has_problem_id, has_rfc, has_vendor, has_caused_by,
    coalesce(lower(trim(last_label)) = 'true', false) AS made_sla,
    CASE WHEN coalesce(lower(trim(last_label)) = 'true', false) THEN 0 ELSE 1 END AS is_breached,
    CASE WHEN opened_at IS NULL OR coalesce(last_resolved, last_closed) IS NULL THEN NULL
         ELSE greatest(epoch_us(coalesce(last_resolved, last_closed)) - epoch_us(opened_at), 0) / 3.6e9
    END AS resolution_time_hrs,
    final_resolving_group
  FROM case_agg
)"""

CASE_TABLE_SQL = f"WITH {CASE_TABLE_CTE} SELECT * FROM cases"

FEATURE_STORE_CTE = CASE_TABLE_CTE + "," + PROCESS_METRICS_CTE[len(CLEANED_EVENTS_CTE) + 1:] + """,
store AS (
  SELECT c.*, m.total_events, m.unique_groups, m.total_handoffs, m.ping_pong_count,
    m.total_wait_hours, m.total_active_hours, m.is_ping_pong
  FROM cases c JOIN metrics m USING (number)
)"""

CASE_FEATURE_STORE_SQL = f"WITH {FEATURE_STORE_CTE} SELECT * FROM store"

LOG_PROFILE_SQL = """SELECT count(*) AS raw_rows, count(DISTINCT number) AS raw_tickets,
  count(*) FILTER (WHERE incident_state = '-100') AS corrupt_rows,
  count(*) - count(*) FILTER (WHERE incident_state = '-100') AS kept_events,
  count(DISTINCT number) FILTER (WHERE incident_state IS NULL OR incident_state <> '-100') AS kept_tickets
FROM incident_log"""

DUPLICATE_AUDIT_ROWS_SQL = """SELECT number, sys_mod_count, count(*) AS copies, max(incident_state) AS incident_state
FROM incident_log GROUP BY number, sys_mod_count HAVING count(*) > 1"""

LATE_EVENT_REPORT_SQL = "WITH t AS (SELECT CAST(loaded_at AS DATE) AS load_date, (epoch_us(loaded_at) - epoch_us(" + \
    _TIME.format(c="sys_updated_at") + """)) / 3.6e9 AS lateness FROM incident_log)
SELECT load_date, count(*) AS rows, count(*) FILTER (WHERE lateness IS NULL) AS unparsed_rows,
  count(*) FILTER (WHERE lateness > 24) AS late_rows, max(lateness) AS max_lateness_hours
FROM t GROUP BY load_date"""

PROCESS_SUMMARY_SQL = f"""WITH {PROCESS_METRICS_CTE}
SELECT count(*) AS tickets, CAST(sum(is_ping_pong) AS BIGINT) AS ping_pong_tickets,
  sum(is_ping_pong) / count(*) AS ping_pong_rate, avg(total_wait_hours) AS avg_wait_hours FROM metrics"""

LABEL_DISTRIBUTION_SQL = f"""WITH {CASE_TABLE_CTE}
SELECT is_breached, count(*) AS tickets, count(*) / (SELECT count(*) FROM cases) AS share
FROM cases GROUP BY is_breached"""

GROUP_HANDOFF_EDGES_SQL = f"""WITH {TRACE_STEPS_CTE}
SELECT assignment_group AS from_group, next_group AS to_group, count(*) AS handoffs,
  count(DISTINCT number) AS tickets, avg(step_duration_hrs) AS avg_hours
FROM feats2 WHERE is_handoff = 1 GROUP BY ALL"""

GROUP_DWELL_PROFILE_SQL = f"""WITH {TRACE_STEPS_CTE}
SELECT assignment_group, count(*) AS events, count(DISTINCT number) AS tickets,
  coalesce(sum(waiting_dwell_hrs), 0.0) AS wait_hours, coalesce(sum(active_dwell_hrs), 0.0) AS active_hours,
  CAST(sum(is_handoff) AS BIGINT) AS handoffs_out, CAST(sum(is_ping_pong_step) AS BIGINT) AS ping_pong_returns
FROM feats2 WHERE assignment_group IS NOT NULL GROUP BY assignment_group"""

TOP_TRANSITIONS_SQL = f"""SELECT rank, incident_state, next_state, frequency, avg_duration_hrs
FROM ({DIRECTLY_FOLLOWS_SQL}) WHERE rank <= 25"""

WORST_BOTTLENECK_SQL = f"""SELECT incident_state, next_state, avg_duration_hrs,
  incident_state || ' -> ' || next_state || ' (' || printf('%.1f', round_even(avg_duration_hrs, 1)) || ' hrs)' AS label
FROM ({DIRECTLY_FOLLOWS_SQL})
ORDER BY avg_duration_hrs DESC NULLS LAST, incident_state, next_state LIMIT 1"""

PING_PONG_BY_GROUP_SQL = f"""WITH {FEATURE_STORE_CTE}
SELECT final_resolving_group, count(*) AS tickets, CAST(sum(is_ping_pong) AS BIGINT) AS ping_pong_tickets,
  avg(is_ping_pong) AS ping_pong_rate, avg(is_breached) AS breach_rate, avg(total_handoffs) AS avg_handoffs
FROM store GROUP BY ALL"""

RESOLUTION_TIME_BY_PRIORITY_SQL = f"""WITH {FEATURE_STORE_CTE}
SELECT priority, count(*) AS tickets, count(resolution_time_hrs) AS resolved_tickets,
  avg(resolution_time_hrs) AS avg_resolution_hrs, max(resolution_time_hrs) AS max_resolution_hrs,
  avg(is_breached) AS breach_rate
FROM store GROUP BY ALL"""

MONTHLY_CASE_VOLUME_SQL = f"""WITH {FEATURE_STORE_CTE}
SELECT strftime(opened_at, '%Y-%m') AS month, count(*) AS tickets, CAST(sum(is_breached) AS BIGINT) AS breached,
  avg(is_breached) AS breach_rate, avg(resolution_time_hrs) AS avg_resolution_hrs, avg(is_ping_pong) AS ping_pong_rate
FROM store GROUP BY ALL"""

CALLER_WORKLOAD_SQL = f"""WITH {FEATURE_STORE_CTE}
SELECT caller_id, count(*) AS tickets, count(*) / (SELECT count(*) FROM store) AS share,
  CAST(sum(is_breached) AS BIGINT) AS breached, avg(total_events) AS avg_events, max(total_events) AS max_events
FROM store GROUP BY ALL"""

BREACH_RATE_BY_OPEN_HOUR_SQL = f"""WITH {CASE_TABLE_CTE}
SELECT open_dayofweek, open_hour, count(*) AS tickets, CAST(sum(is_breached) AS BIGINT) AS breached,
  avg(is_breached) AS breach_rate FROM cases GROUP BY ALL"""

BREACH_RATE_BY_CATEGORY_PRIORITY_SQL = f"""WITH {CASE_TABLE_CTE}
SELECT category, priority, count(*) AS tickets, CAST(sum(is_breached) AS BIGINT) AS breached,
  avg(is_breached) AS breach_rate, avg(resolution_time_hrs) AS avg_resolution_hrs FROM cases GROUP BY ALL"""

OPEN_BACKLOG_DAILY_SQL = f"""WITH {CASE_TABLE_CTE},
t AS (SELECT opened_at, opened_at + to_microseconds(CAST(round(resolution_time_hrs * 3.6e9) AS BIGINT)) AS ended
      FROM cases WHERE opened_at IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(CAST(opened_at AS DATE)), max(CAST(opened_at AS DATE)),
                 INTERVAL 1 DAY)) AS DATE) AS day FROM t)
SELECT day,
  (SELECT count(*) FROM t WHERE CAST(opened_at AS DATE) = day) AS opened,
  (SELECT count(*) FROM t WHERE CAST(ended AS DATE) = day) AS finished,
  (SELECT count(*) FROM t WHERE opened_at < day + INTERVAL 1 DAY
     AND (ended IS NULL OR ended >= day + INTERVAL 1 DAY)) AS open_at_end
FROM days"""

TRANSACTIONS_CTE = FEATURE_STORE_CTE + """,
topcat AS (SELECT category FROM store GROUP BY category ORDER BY count(*) DESC, category LIMIT 8),
tx AS (
  SELECT number,
    CASE WHEN category IN (SELECT category FROM topcat) THEN 'Cat: ' || category ELSE 'Cat: Other' END AS Category,
    'Priority: ' || priority AS Priority,
    CASE WHEN total_handoffs <= 1 THEN 'Handoffs: 0-1' WHEN total_handoffs <= 3 THEN 'Handoffs: 2-3'
         WHEN total_handoffs <= 100 THEN 'Handoffs: 4+' ELSE 'nan' END AS Handoffs,
    CASE WHEN total_wait_hours <= 2 THEN 'Wait: Low (<2h)' WHEN total_wait_hours <= 24 THEN 'Wait: Med (2-24h)'
         WHEN total_wait_hours <= 10000 THEN 'Wait: High (>24h)' ELSE 'nan' END AS WaitTime,
    CASE WHEN is_ping_pong = 1 THEN 'PingPong: Yes' ELSE 'PingPong: No' END AS PingPong,
    CASE WHEN is_breached = 1 THEN 'Outcome: SLA Breached' ELSE 'Outcome: SLA Met' END AS Target
  FROM store
)"""

BREACH_TRANSACTIONS_SQL = f"WITH {TRANSACTIONS_CTE} SELECT * FROM tx"

BREACH_BASE_RATE_SQL = f"""WITH {TRANSACTIONS_CTE}
SELECT count(*) AS tickets, count(*) FILTER (WHERE Target = 'Outcome: SLA Breached') AS breached,
  count(*) FILTER (WHERE Target = 'Outcome: SLA Breached') / count(*) AS base_rate FROM tx"""

_ITEMS = ["Category", "Priority", "Handoffs", "WaitTime", "PingPong"]
_PAIRS = [(a,) for a in _ITEMS] + [
    (_ITEMS[i], _ITEMS[j]) for i in range(len(_ITEMS)) for j in range(i + 1, len(_ITEMS))]

_JOIN_ITEMS = " || ' AND ' || "

ANTECEDENTS_CTE = TRANSACTIONS_CTE + ",\nante AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{','.join(p)}' AS item_columns, {_JOIN_ITEMS.join(p)} AS antecedent, count(*) AS n, "
    f"count(*) FILTER (WHERE Target = 'Outcome: SLA Breached') AS b FROM tx GROUP BY {', '.join(p)}"
    for p in _PAIRS) + "\n)"

ANTECEDENT_BREACH_COUNTS_SQL = f"WITH {ANTECEDENTS_CTE} SELECT * FROM ante WHERE n >= 50"

RULES_CTE = ANTECEDENTS_CTE + """,
base AS (SELECT count(*) AS total, count(*) FILTER (WHERE Target = 'Outcome: SLA Breached') / count(*) AS rate FROM tx),
kept AS (
  SELECT antecedent, b, b / total AS s, b / n AS c, CASE WHEN rate = 0 THEN 0.0 ELSE (b / n) / rate END AS l
  FROM ante, base WHERE n >= 50
),
rules AS (
  SELECT antecedent AS Antecedent, 'Outcome: SLA Breached' AS Consequent, round_even(s, 4) AS Support,
    round_even(c, 4) AS Confidence, round_even(l, 2) AS Lift, b AS Frequency
  FROM kept WHERE c >= 0.6 AND l > 1.25 AND s >= 0.01
),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY Confidence DESC, Lift DESC, Antecedent) AS INTEGER) AS rank, *
  FROM rules
)"""

MINE_BREACH_RULES_SQL = f"WITH {RULES_CTE} SELECT * FROM ranked"

LIST_RULES_SQL = f"WITH {RULES_CTE} SELECT * FROM ranked WHERE rank <= 5"

RULE_MATCHES_SQL = f"""WITH {RULES_CTE},
cats AS (SELECT DISTINCT category FROM store),
m AS (SELECT category, arg_min({{'r': rank, 'a': Antecedent, 'c': Confidence, 'l': Lift}}, rank) AS best
      FROM cats JOIN ranked ON contains(Antecedent, category) GROUP BY category)
SELECT category, best.r AS rule_rank, best.a AS Antecedent, best.c AS Confidence, best.l AS Lift
FROM cats LEFT JOIN m USING (category)"""

SPLIT_CTE = FEATURE_STORE_CTE + """,
split AS (
  SELECT number, opened_at, row_number() OVER (ORDER BY opened_at ASC NULLS LAST, number) AS split_rank,
    CASE WHEN row_number() OVER (ORDER BY opened_at ASC NULLS LAST, number) <= floor(0.8 * count(*) OVER ())
         THEN 'train' ELSE 'test' END AS split
  FROM store
)"""

TEMPORAL_SPLIT_SQL = f"WITH {SPLIT_CTE} SELECT * FROM split"

SPLIT_SUMMARY_SQL = f"""WITH {SPLIT_CTE}
SELECT split, count(*) AS tickets, strftime(min(opened_at), '%Y-%m-%d') AS first_date,
  strftime(max(opened_at), '%Y-%m-%d') AS last_date FROM split GROUP BY split"""

_FEATS = ["category", "subcategory", "contact_type", "location", "impact", "urgency", "priority"]

CODES_CTE = SPLIT_CTE + """,
train AS (SELECT c.* FROM cases c JOIN split s USING (number) WHERE s.split = 'train'),
codes AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, value, CAST(row_number() OVER (ORDER BY value COLLATE \"binary\") - 1 AS INTEGER) "
    f"AS code FROM (SELECT DISTINCT {f} AS value FROM train)" for f in _FEATS) + ")"

INTAKE_CATEGORY_CODES_SQL = f"WITH {CODES_CTE} SELECT * FROM codes"

INTAKE_FEATURE_MATRIX_SQL = f"""WITH {CODES_CTE}
SELECT c.number, s.split, c.open_hour, c.open_dayofweek, """ + ", ".join(
    f"coalesce((SELECT code FROM codes WHERE feature = '{f}' AND value = c.{f}), -1) AS {f}_code" for f in _FEATS
) + """, c.has_cmdb_ci, c.has_problem_id, c.has_rfc, c.has_vendor, c.has_caused_by
FROM cases c JOIN split s USING (number)"""

ROUTING_CTE = SPLIT_CTE + """,
labeled AS (SELECT c.number, s.split, c.final_resolving_group FROM cases c JOIN split s USING (number)),
teams AS (SELECT final_resolving_group, count(*) AS train_tickets FROM labeled WHERE split = 'train'
          GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 12)"""

ROUTING_TRAINING_ROWS_SQL = f"""WITH {ROUTING_CTE}
SELECT * FROM labeled WHERE final_resolving_group IN (SELECT final_resolving_group FROM teams)"""

ROUTING_LABEL_CODES_SQL = f"""WITH {ROUTING_CTE}
SELECT final_resolving_group,
  CAST(row_number() OVER (ORDER BY final_resolving_group COLLATE "binary") - 1 AS INTEGER) AS class_index,
  train_tickets FROM teams"""

INTAKE_CATALOG_CHECK_SQL = """WITH req AS (SELECT DISTINCT request_id, category, subcategory, location FROM intake_requests),
cats AS (SELECT name, flatten(list(coalesce(subcategories, []))) AS subs FROM service_catalog
         WHERE kind = 'category' GROUP BY name),
locs AS (SELECT DISTINCT name FROM service_catalog WHERE kind = 'location')
SELECT r.request_id,
  CASE WHEN r.category IS NULL THEN NULL ELSE c.name IS NOT NULL END AS category_known,
  CASE WHEN r.category IS NULL OR r.subcategory IS NULL THEN NULL
       ELSE c.name IS NOT NULL AND coalesce(list_contains(c.subs, r.subcategory), false) END AS subcategory_known,
  CASE WHEN r.location IS NULL THEN NULL ELSE l.name IS NOT NULL END AS location_known
FROM req r LEFT JOIN cats c ON c.name = r.category LEFT JOIN locs l ON l.name = r.location"""

INTAKE_DRIFT_SQL = f"""WITH {CODES_CTE},
req AS (SELECT DISTINCT ON (request_id) """ + ", ".join(
    f"coalesce({c}, {v!r}) AS {c}" for c, v in DEFAULT_CONFIG.intake_defaults.items()) + """ FROM intake_requests),
pairs AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS value, {a} AS a, {1 - a} AS b FROM {t}"
    for c in DEFAULT_CONFIG.intake_defaults for t, a in (("train", 1), ("req", 0))) + """),
shares AS (SELECT feature, value, sum(a) / (SELECT count(*) FROM train) AS a, sum(b) / (SELECT count(*) FROM req) AS b
  FROM pairs GROUP BY feature, value)
SELECT feature, sum(abs(a - b)) / 2 AS drift, count(*) FILTER (a = 0) AS unseen_values,
  coalesce(sum(b) FILTER (a = 0), 0) AS unseen_share FROM shares GROUP BY feature"""

STALLED_TICKETS_SQL = f"""WITH {TRACE_STEPS_CTE},
waits AS (SELECT *, (epoch_us(coalesce(next_time, (SELECT max(sys_updated_at) FROM cleaned))) - epoch_us(sys_updated_at)) / 3.6e9 AS idle_hours
  FROM steps WHERE sys_updated_at IS NOT NULL AND coalesce(incident_state, '') NOT IN ('Resolved', 'Closed'))
SELECT number, sys_updated_at AS idle_since, next_time AS idle_until, idle_hours, incident_state, assignment_group
FROM waits WHERE idle_hours > 24"""
