"""One run of the batch job over a folder of tables, with its saved artifacts.

Each artifact (cleaned events, traces, step features, case table, metrics,
transitions, feature store, rules, split, models, queue) is built by the
operators, written once under the run folder and read back.  Writing cuts
the lineage, so a lost executor recomputes from the last saved table instead
of from the raw log, and later jobs of the same run reuse the table.

The run folder lives under the session's shared work folder and is keyed by
the input tables, the configuration and the library's code, so a later application finds what an
earlier one saved, models included.  Every write makes a new version of its
artifact, which counts only once it is complete: nobody reads a half-written
artifact, and a replaced one stays readable for the jobs that still use it.
"""

from __future__ import annotations

import hashlib
import threading
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable
from functools import cache
from importlib.resources import files

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.config import DEFAULT_CONFIG, CaseflowConfig
from caseflow.operators import anomaly, evaluation
from caseflow.operators.cases import case_table
from caseflow.operators.cleaning import clean_event_log
from caseflow.operators.decisions import dispatch_queue, kpi_summary, queue_by_tier, queue_page_at
from caseflow.operators.features import feature_store, routing_teams, routing_training_rows, temporal_split, with_split
from caseflow.operators.history import known_so_far
from caseflow.operators.models import (
    fit_breach_model,
    fit_routing_model,
    fit_running_risk_model,
    load_model,
    predict_breach,
    recommend_group,
    save_model,
)
from caseflow.operators.process import case_process_metrics, directly_follows, worst_bottleneck
from caseflow.operators.profiles import complete_feature_store
from caseflow.operators.rules import breach_transactions, mine_breach_rules
from caseflow.operators.segments import workload_clusters
from caseflow.operators.traces import TRACE_COLUMNS, ordered_steps, step_features
from caseflow.session import work_root
from caseflow.sources import (
    finish_version,
    folder_state,
    latest_version,
    new_version,
    bytes_below,
    read_bucketed,
    read_incident_log,
    read_intake_requests,
    read_service_catalog,
    read_table,
    read_traces,
    path_exists,
    table_path,
    write_bucketed,
    write_table,
)


# One lock per artifact path: concurrent jobs of one application build each artifact once.
_GUARD = threading.Lock()
_LOCKS: dict[str, threading.Lock] = defaultdict(threading.Lock)


TRANSITION_SCHEMA = "incident_state string, next_state string, frequency long, avg_duration_hrs double, rank int"

# Saved models, loaded once per application: loading a pipeline of boosted trees
# reads many small files, which costs more than scoring a batch with it.
_LOADED: dict[str, PipelineModel] = {}


def _lock(path: str) -> threading.Lock:
    with _GUARD:
        return _LOCKS[path]


@cache
def _code_state() -> str:
    """Changes with the code that builds the artifacts: another release of the library builds its own."""
    modules = [m for part in ("functions", "operators", "plans", "sources") for m in files("caseflow").joinpath(part).iterdir()]
    return hashlib.sha1(b"".join(m.read_bytes() for m in sorted(modules, key=str) if m.name.endswith(".py"))).hexdigest()


def run_folder(spark: SparkSession, data_dir: str, cfg: CaseflowConfig = DEFAULT_CONFIG) -> str:
    """The artifact folder for runs over ``data_dir``.

    Another configuration or release, or a table that was replaced, gives another folder.
    """
    tag = hashlib.sha1(repr((data_dir, cfg, folder_state(spark, data_dir), _code_state())).encode()).hexdigest()[:12]
    return f"{work_root(spark)}/caseflow-runs/{tag}"


class CaseflowRun:
    """Lazily built, saved artifacts of the batch job over one input folder.

    A ``fresh`` run builds everything anew and replaces what earlier runs saved.
    """

    def __init__(self, spark: SparkSession, data_dir: str, cfg: CaseflowConfig = DEFAULT_CONFIG,
                 out_dir: str | None = None, fresh: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.cfg = cfg
        self.out_dir = out_dir or run_folder(spark, data_dir, cfg)
        self._since = new_version("").strip("/") if fresh else ""

    # ---- storage -------------------------------------------------------
    def _folder(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def path(self, name: str) -> str | None:
        """Where the current version of an artifact lies; None if there is none yet."""
        return latest_version(self.spark, self._folder(name), self._since)

    def store(self, name: str, write: Callable[[str], None]) -> str:
        """Save a new version of an artifact: ``write`` gets its path, and the version counts when that has returned."""
        path = new_version(self._folder(name))
        write(path)
        finish_version(self.spark, path)
        return path

    def saved(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Build and write the artifact if there is none yet, then read it back."""
        with _lock(self._folder(name)):
            path = self.path(name) or self.store(name, lambda new: write_table(build(), new))
        return self.spark.read.parquet(path)

    def _buckets(self) -> int:
        log = table_path(self.data_dir, "incident_log")
        size = bytes_below(self.spark, log) if path_exists(self.spark, log) else 0
        return max(self.cfg.least_buckets, 1 << (size // self.cfg.bytes_per_bucket).bit_length())

    def saved_by_ticket(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Like :meth:`saved`, for tables with a row per ticket: they join on the ticket id without a shuffle."""
        with _lock(self._folder(name)):
            path = self.path(name) or self.store(name, lambda new: write_bucketed(build(), new, self.cfg.case_col, self._buckets()))
        return read_bucketed(self.spark, path)

    def rebuild(self, name: str, df: DataFrame) -> DataFrame:
        """Write the artifact, replacing any earlier one, and read it back."""
        return self.spark.read.parquet(self.store(name, lambda new: write_table(df, new)))

    def read_saved(self, name: str, schema: str) -> DataFrame:
        """An artifact as it was saved, or an empty table if none was."""
        return read_table(self.spark, self.path(name), schema)

    # ---- inputs --------------------------------------------------------
    def raw_log(self) -> DataFrame:
        return read_incident_log(self.spark, table_path(self.data_dir, "incident_log"))

    def intake_requests(self) -> DataFrame:
        return read_intake_requests(self.spark, table_path(self.data_dir, "intake_requests"))

    def service_catalog(self) -> DataFrame:
        return read_service_catalog(self.spark, table_path(self.data_dir, "service_catalog"))

    # ---- cleaning and traces ------------------------------------------
    def cleaned_events(self) -> DataFrame:
        return self.saved("cleaned_events", lambda: clean_event_log(self.raw_log(), self.cfg))

    def events(self) -> DataFrame:
        """Cleaned events: the saved table if there is one, else the raw log, cleaned while it is scanned."""
        if self.path("cleaned_events"):
            return self.cleaned_events()
        return clean_event_log(self.raw_log(), self.cfg)

    def traces(self) -> DataFrame:
        return self.saved("traces", lambda: self.step_features().select(*TRACE_COLUMNS))

    def step_features(self) -> DataFrame:
        """Ordered events with their step features, from saved traces alone if there are any."""
        def build() -> DataFrame:
            traces = self.path("traces")
            rows = read_traces(self.spark, traces) if traces else self.events()
            return step_features(ordered_steps(rows, self.cfg), self.cfg)

        return self.saved("step_features", build)

    # ---- cases and process metrics ------------------------------------
    def cases(self) -> DataFrame:
        return self.saved_by_ticket("case_table", lambda: case_table(self.events(), self.cfg))

    def metrics(self) -> DataFrame:
        return self.saved_by_ticket("process_metrics",
                                    lambda: case_process_metrics(self.step_features(), self.cfg))

    def transitions(self) -> DataFrame:
        return self.saved("transitions", lambda: directly_follows(self.step_features(), self.cfg))

    def feature_store(self) -> DataFrame:
        return self.saved_by_ticket("feature_store",
                                    lambda: feature_store(self.cases(), self.metrics(), self.cfg))

    # ---- rules and split ----------------------------------------------
    def transactions(self) -> DataFrame:
        return self.saved("transactions", lambda: breach_transactions(self.feature_store(), self.cfg))

    def rules(self) -> DataFrame:
        return self.saved("rules", lambda: mine_breach_rules(self.transactions(), self.cfg))

    def split(self) -> DataFrame:
        # The case table and the feature store hold the same tickets and opening
        # times, so the split needs only the case table and models can start early.
        return self.saved_by_ticket("split", lambda: temporal_split(self.cases(), self.cfg))

    # ---- models --------------------------------------------------------
    def model_inputs(self) -> DataFrame:
        """Case rows with their split side: the models' inputs and labels."""
        return with_split(self.cases(), self.split(), self.cfg)

    def _model(self, name: str, fit: Callable[[], PipelineModel]) -> PipelineModel:
        with _lock(self._folder(name)):
            path = self.path(name) or self.store(name, lambda new: save_model(fit(), new))
            if path not in _LOADED:
                _LOADED[path] = load_model(path)
        return _LOADED[path]

    def breach_model(self):
        train = self.model_inputs().filter("split = 'train'")
        return self._model("breach_model", lambda: fit_breach_model(train, self.cfg))

    def routing_model(self):
        rows = routing_training_rows(self.cases(), self.split(), self.cfg).filter("split = 'train'")
        train = self.model_inputs().join(rows.select(self.cfg.case_col), self.cfg.case_col, "left_semi")
        return self._model("routing_model", lambda: fit_routing_model(train, self.cfg))

    def models(self) -> tuple:
        """Both models; when neither is saved yet they are fitted concurrently."""
        self.model_inputs()
        with ThreadPoolExecutor(max_workers=2) as pool:
            breach = pool.submit(self.breach_model)
            routing = pool.submit(self.routing_model)
            return breach.result(), routing.result()

    def breach_scores(self) -> DataFrame:
        """Test tickets with breach risk and flag from the saved breach model."""
        test = self.model_inputs().filter("split = 'test'")
        return self.saved_by_ticket("breach_scores", lambda: predict_breach(self.breach_model(), test))

    def routing_scores(self) -> DataFrame:
        """Test tickets with the team recommended by the saved routing model."""
        test = self.model_inputs().filter("split = 'test'")
        return self.saved_by_ticket("routing_scores", lambda: recommend_group(self.routing_model(), test))

    def history(self) -> DataFrame:
        """Every step with what was known of its ticket by then, the ticket's label and its split side."""
        def build() -> DataFrame:
            case, steps = self.cfg.case_col, self.step_features()
            sizes = steps.groupBy(case).agg(F.max("step").alias("ticket_steps"))
            tickets = self.model_inputs().select(case, "is_breached", "split").join(sizes, case)
            return known_so_far(steps, self.events(), self.cfg).join(tickets, case)

        return self.saved("history", build)

    def running_risk(self) -> DataFrame:
        """Breach risk of test tickets after each of their steps, from the saved model."""
        steps = self.history()
        model = self._model("running_risk_model", lambda: fit_running_risk_model(steps.where("split = 'train'"), self.cfg))
        return self.saved("running_risk", lambda: predict_breach(model, steps.where("split = 'test'")))

    # ---- outliers and segments ----------------------------------------
    def outlier_flags(self) -> DataFrame:
        """Every ticket's anomaly score and flag; also saves the audit list of flagged tickets."""
        def scores() -> DataFrame:
            z = anomaly.standardize_features(self.feature_store())
            return anomaly.isolation_scores(z, [c for c in z.columns if c.startswith("z_")], self.cfg)

        flags = self.saved_by_ticket("outlier_flags", lambda: anomaly.flag_outliers(self.saved("anomaly_scores", scores), "anomaly_score", self.cfg))
        self.saved("outlier_audit", lambda: anomaly.outlier_audit(self.feature_store(), flags))
        return flags

    def clusters(self) -> DataFrame:
        return self.saved_by_ticket("workload_clusters", lambda: workload_clusters(self.feature_store(), self.cfg))

    def new_complete_store(self) -> DataFrame:
        """Writes the feature store with outlier flags and clusters, replacing any earlier one."""
        return self.rebuild("complete_feature_store", complete_feature_store(self.feature_store(), self.outlier_flags(), self.clusters()))

    def complete_store(self) -> DataFrame:
        return self.spark.read.parquet(self.path("complete_feature_store")) if self.path("complete_feature_store") else self.new_complete_store()

    def scored_tickets(self) -> DataFrame:
        """Test tickets with breach risk and recommended team."""
        self.models()
        return self.breach_scores().join(self.routing_scores().select(self.cfg.case_col, "recommended_group"), self.cfg.case_col)

    # ---- results for dispatchers --------------------------------------
    def new_report(self) -> DataFrame:
        """Writes the evaluation report of both models, replacing any earlier one."""
        scored = self.scored_tickets()
        teams = routing_teams(self.cases(), self.split(), self.cfg)
        routed = scored.join(teams.select("final_resolving_group"), "final_resolving_group", "left_semi")
        return self.rebuild("evaluation_report", evaluation.evaluation_report(
            self.split(),
            evaluation.roc_auc(scored, "is_breached", "predicted_breach_risk"),
            evaluation.classification_report(scored, "is_breached", "predicted_breach_flag"),
            teams,
            evaluation.routing_accuracy(routed, "recommended_group", "final_resolving_group"),
        ))

    def new_queue(self) -> DataFrame:
        """Writes the dispatcher queue of test tickets, replacing any earlier one."""
        return self.rebuild("dispatch_queue", dispatch_queue(self.scored_tickets(), self.rules(), self.cfg))

    def queue_page(self, limit: int = 50, offset: int = 0, queue: str = "dispatch_queue") -> DataFrame:
        """One page of a saved queue, newest ticket ids first; however deep it lies, only its own rows are read.

        The first page of a queue also saves the rows of all its pages in their order.
        """
        path = self.path(queue)
        rows = self.saved(f"{queue}_pages/{path.rpartition('/')[2]}", lambda: (
            queue_by_tier(self.spark.read.parquet(path)).repartitionByRange("position").sortWithinPartitions("position")))
        return queue_page_at(rows, limit, offset)

    def saved_kpis(self, queue: str = "dispatch_queue", auc: DataFrame | None = None, routing: DataFrame | None = None) -> DataFrame:
        """Dashboard headline figures from saved tables alone; what was never saved counts as empty."""
        report = self.read_saved("evaluation_report", "metric string, value double")
        return kpi_summary(
            self.read_saved(queue, "Risk_Tier string"),
            self.read_saved("rules", "Antecedent string"),
            report.where("metric = 'roc_auc'").select(F.col("value").alias("auc")) if auc is None else auc,
            report.where("metric = 'routing_accuracy'").select(F.col("value").alias("accuracy")) if routing is None else routing,
            worst_bottleneck(self.read_saved("transitions", TRANSITION_SCHEMA)),
        )
