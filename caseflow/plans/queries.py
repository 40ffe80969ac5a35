"""Query jobs over a folder of tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

These are the entry points a data team schedules.  Each one composes the
operators on the saved artifacts of a :class:`CaseflowRun`, so a job that
needs traces or the feature store reuses what an earlier job of the same
application already wrote.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from caseflow.config import DEFAULT_CONFIG, CaseflowConfig
from caseflow.operators import anomaly, catalog, cleaning, decisions, features, process, profiles, rules
from caseflow.operators.cases import label_distribution as _label_distribution
from caseflow.operators.traces import TRACE_COLUMNS, ordered_steps
from caseflow.plans.batch import run_batch_job
from caseflow.plans.run import CaseflowRun
from caseflow.sources import READ_PLACE, read_catalog_document, read_log_export, write_table


def _run(spark: SparkSession, data_dir: str) -> CaseflowRun:
    return CaseflowRun(spark, data_dir)


# ---- cleaning -------------------------------------------------------------
def clean_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned audit events, written as the cleaned events table."""
    run = _run(spark, data_dir)
    return run.rebuild("cleaned_events", cleaning.clean_event_log(run.raw_log(), run.cfg))


def log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and ticket counts of the raw log before and after dropping corrupt rows."""
    run = _run(spark, data_dir)
    return cleaning.log_profile(run.raw_log(), run.cfg)


def duplicate_audit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit updates exported more than once."""
    run = _run(spark, data_dir)
    return cleaning.duplicate_audit_rows(run.raw_log(), run.cfg)


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day: rows, rows without an update time, late rows and worst lateness."""
    run = _run(spark, data_dir)
    return cleaning.late_event_report(run.raw_log(), run.cfg)


# ---- traces and process mining -------------------------------------------
def event_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered ticket traces, saved so mining can restart from them alone."""
    run = _run(spark, data_dir)
    return run.rebuild("traces", run.step_features().select(*TRACE_COLUMNS))


def trace_step_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-step next state/team, step hours and process indicators."""
    run = _run(spark, data_dir)
    return run.step_features().select(
        "number", "step", "incident_state", "assignment_group", "next_state", "next_group",
        "step_duration_hrs", "is_handoff", "is_ping_pong_step", "waiting_dwell_hrs", "active_dwell_hrs",
    )


def case_process_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-ticket process metrics; also writes the transition table."""
    run = _run(spark, data_dir)
    run.transitions()
    return run.metrics()


def directly_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked directly-follows graph of ticket states, written as the transition table."""
    run = _run(spark, data_dir)
    return run.rebuild("transitions", process.directly_follows(run.step_features(), run.cfg))


def process_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets, ping-pong tickets and rate, mean waiting hours."""
    return process.process_summary(_run(spark, data_dir).metrics())


def top_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 most frequent transitions."""
    return process.top_transitions(_run(spark, data_dir).transitions(), 25)


def worst_bottleneck(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slowest transition as a dashboard label."""
    return process.worst_bottleneck(_run(spark, data_dir).transitions())


def group_handoff_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team-to-team handoff graph."""
    run = _run(spark, data_dir)
    return process.group_handoff_edges(run.step_features(), run.cfg)


def group_dwell_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-team events, tickets, waiting and active hours, handoffs and returns."""
    run = _run(spark, data_dir)
    return process.group_dwell_profile(run.step_features(), run.cfg)


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate step-hour quantiles per state pair."""
    run = _run(spark, data_dir)
    return process.approx_dwell_quantiles(run.step_features(), run.cfg)


# ---- cases ----------------------------------------------------------------
def case_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ticket with intake attributes, label, resolution hours and final team."""
    return _run(spark, data_dir).cases()


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of breached versus met tickets."""
    return _label_distribution(_run(spark, data_dir).cases())


def case_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case attributes joined with process metrics."""
    return _run(spark, data_dir).feature_store()


# ---- profiles -------------------------------------------------------------
def ping_pong_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rework and breach rate per final resolving team."""
    return profiles.ping_pong_by_group(_run(spark, data_dir).feature_store())


def resolution_time_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolution time and breach rate per priority."""
    return profiles.resolution_time_by_priority(_run(spark, data_dir).feature_store())


def monthly_case_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets opened per month with breach, resolution and rework figures."""
    return profiles.monthly_case_volume(_run(spark, data_dir).feature_store())


def caller_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets, breaches and update counts per caller."""
    return profiles.caller_workload(_run(spark, data_dir).feature_store())


def breach_rate_by_open_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breach rate per weekday and hour of opening."""
    return profiles.breach_rate_by_open_hour(_run(spark, data_dir).cases())


def breach_rate_by_category_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breach rate per category and priority."""
    return profiles.breach_rate_by_category_priority(_run(spark, data_dir).cases())


def approx_resolution_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate resolution-hour quantiles per priority."""
    return profiles.approx_resolution_quantiles(_run(spark, data_dir).cases())


def approx_distinct_callers_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct callers per final team."""
    return profiles.approx_distinct_callers_by_group(_run(spark, data_dir).cases())


def open_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily opened, finished and open tickets."""
    return profiles.open_backlog_daily(_run(spark, data_dir).cases())


# ---- rules ----------------------------------------------------------------
def breach_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets as categorical items plus outcome."""
    return _run(spark, data_dir).transactions()


def breach_base_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets, breaches and the breach share."""
    return rules.breach_base_rate(_run(spark, data_dir).transactions())


def antecedent_breach_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches and breaches of every 1- and 2-item condition with enough tickets."""
    run = _run(spark, data_dir)
    return rules.antecedent_breach_counts(run.transactions(), min_count=run.cfg.rule_min_count)


def mine_breach_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked breach rules, written as the rule table."""
    run = _run(spark, data_dir)
    return run.rebuild("rules", rules.mine_breach_rules(run.transactions(), run.cfg))


def validate_breach_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether rules mined on older tickets still hold for newer ones, before dispatchers rely on them."""
    run = _run(spark, data_dir)
    store = features.with_split(run.feature_store(), run.split(), run.cfg)
    return rules.validate_breach_rules(store.where("split = 'train'"), store.where("split = 'test'"), run.cfg)


def list_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five top-ranked rules."""
    return rules.list_rules(_run(spark, data_dir).rules(), 5)


def rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-ranked rule per ticket category."""
    run = _run(spark, data_dir)
    return rules.rule_matches(run.cases(), run.rules())


# ---- split and model inputs -----------------------------------------------
def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oldest 80% of tickets train, newest 20% test."""
    return _run(spark, data_dir).split()


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and date range of each side of the split."""
    return features.split_summary(_run(spark, data_dir).split())


def intake_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal codes of the intake text features, fitted on training tickets."""
    run = _run(spark, data_dir)
    train = features.with_split(run.cases(), run.split(), run.cfg).filter("split = 'train'")
    return features.intake_category_codes(train)


def intake_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14 intake-time model inputs per ticket."""
    run = _run(spark, data_dir)
    cases, split = run.cases(), run.split()
    train = features.with_split(cases, split, run.cfg).filter("split = 'train'")
    return features.intake_feature_matrix(cases, split, features.intake_category_codes(train), run.cfg)


def routing_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets whose final team is one of the busiest training teams."""
    run = _run(spark, data_dir)
    return features.routing_training_rows(run.cases(), run.split(), run.cfg)


def routing_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class index of each routing team."""
    run = _run(spark, data_dir)
    return features.routing_label_codes(run.cases(), run.split(), run.cfg)


def intake_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far new intake requests differ from the training tickets, to tell when to retrain."""
    run = _run(spark, data_dir)
    train = features.with_split(run.cases(), run.split(), run.cfg).filter("split = 'train'")
    return features.intake_drift(train, decisions.intake_defaults(run.intake_requests(), run.cfg))


# ---- catalog --------------------------------------------------------------
def natural_category_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket categories in natural display order."""
    return catalog.natural_category_order(_run(spark, data_dir).cases())


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog of categories, subcategories and locations built from the tickets."""
    run = _run(spark, data_dir)
    return catalog.build_catalog(run.cases(), run.cfg)


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The maintained service catalog in display order."""
    return catalog.read_catalog(_run(spark, data_dir).service_catalog())


def intake_catalog_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intake request fields checked against the maintained catalog."""
    run = _run(spark, data_dir)
    return catalog.intake_catalog_check(run.intake_requests(), run.service_catalog())


# ---- models ---------------------------------------------------------------
def train_breach_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the breach model on training tickets; score the test tickets."""
    return _run(spark, data_dir).breach_scores().select(
        "number", "is_breached", "predicted_breach_risk", "predicted_breach_flag")


def train_routing_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the routing model; recommend a team for every test ticket."""
    return _run(spark, data_dir).routing_scores().select("number", "final_resolving_group", "recommended_group")


def running_breach_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breach risk of every test ticket after each of its updates, to see open tickets turn critical."""
    return _run(spark, data_dir).running_risk().select("number", "step", "sys_updated_at", "is_breached", "predicted_breach_risk")


def model_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sizes, breach-model quality and routing accuracy as metric rows, written as the report."""
    return _run(spark, data_dir).new_report()


def score_new_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision cards for intake requests from the saved models and rules."""
    run = _run(spark, data_dir)
    breach, routing = run.models()
    return decisions.score_tickets(run.intake_requests(), breach, routing, run.rules(), run.cfg)


def intake_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intake requests completed with the service defaults."""
    run = _run(spark, data_dir)
    return decisions.intake_defaults(run.intake_requests(), run.cfg)


# ---- outliers and segments ------------------------------------------------
def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of the five workload features."""
    return anomaly.standardize_features(_run(spark, data_dir).feature_store())


def isolation_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest outlier flags for every ticket; writes the outlier audit."""
    return _run(spark, data_dir).outlier_flags().select("number", "anomaly_score", "is_pathological")


def workload_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means workload segment of every ticket."""
    return _run(spark, data_dir).clusters()


def complete_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ticket with all features, its outlier flag and its workload cluster, saved for audits."""
    return _run(spark, data_dir).new_complete_store()


def workload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How outliers differ from other tickets, and the workload clusters from each other."""
    return profiles.workload_profile(_run(spark, data_dir).complete_store())


def model_dispatch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dispatcher queue of test tickets scored by the saved models, written as the queue table."""
    return _run(spark, data_dir).new_queue()


def model_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard headline figures from the saved model queue, rules, evaluation report and transitions.

    Queue and report are brought up to date first.
    """
    run = _run(spark, data_dir)
    run.new_queue()
    run.new_report()
    run.transitions()
    return run.saved_kpis()


def trace_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete state sequences of tickets, to see how the process really runs."""
    run = _run(spark, data_dir)
    return profiles.trace_variants(run.traces(), run.cases())


def group_sla_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly service level per team, to spot teams that slip."""
    return profiles.group_sla_trend(_run(spark, data_dir).feature_store())


def queue_brief_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short decision cards for every ticket in the dispatcher queue."""
    run = _run(spark, data_dir)
    return decisions.brief_cards(run.scored_tickets(), run.rules(), run.cfg)


def direct_dispatch_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handoffs and hours that sending test tickets straight to the recommended team would save."""
    run = _run(spark, data_dir)
    return profiles.direct_dispatch_savings(run.routing_scores(), run.step_features())


def intake_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caller and category history of every ticket as known at its opening."""
    return profiles.intake_history_features(_run(spark, data_dir).cases())


def catalog_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the maintained catalog as one nested document and returns its entries as loaded back."""
    run = _run(spark, data_dir)
    document = catalog.catalog_document(catalog.merged_catalog(run.service_catalog()))
    path = run.store("catalog_document", lambda new: write_table(document, new, "json"))
    return catalog.catalog_entries(read_catalog_document(spark, path))


def export_traces(spark: SparkSession, data_dir: str, exports: str) -> DataFrame:
    """Ordered ticket traces from CSV exports without an update counter: updates of one minute keep the order of the files.

    The traces are saved beside the other artifacts of ``data_dir``.
    """
    run = _run(spark, data_dir)
    cfg = replace(run.cfg, order_col=READ_PLACE)
    steps = ordered_steps(cleaning.clean_event_log(read_log_export(spark, exports), cfg), cfg)
    return run.rebuild("export_traces", steps.select(*[c for c in TRACE_COLUMNS if c != run.cfg.order_col]))


# ---- everything -----------------------------------------------------------
def full_batch_run(spark: SparkSession, data_dir: str, cfg: CaseflowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Builds and saves every artifact from the raw log, replacing earlier ones, and counts what was saved.

    ``cfg`` sets the split ratio, the outlier share and the seed, among others.
    """
    run_batch_job(spark, data_dir, cfg)
    run = CaseflowRun(spark, data_dir, cfg)
    tables = {"cleaned_traces": "traces", "process_bottlenecks": "transitions", "enriched_case_features": "complete_feature_store",
              "root_cause_rules": "rules", "live_dispatcher_queue": "dispatch_queue"}
    fitted = {"pathological_outliers": "outlier_audit", "model_evaluation_metrics": "evaluation_report"}
    counts = [(name, spark.read.parquet(run.path(saved)).count(), None) for name, saved in tables.items()]
    counts += [(name, None, spark.read.parquet(run.path(saved)).count()) for name, saved in fitted.items()]
    models = sum(run.path(name) is not None for name in ("breach_model", "routing_model"))
    return spark.createDataFrame(counts + [("trained_models", None, models)], "artifact string, rows bigint, fitted_rows bigint")
