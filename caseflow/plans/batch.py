"""The end-to-end batch job: raw audit log to every saved artifact.

Phases run as concurrent Spark jobs where the data allows it.  After
cleaning, two branches start together: the model branch (case table, time
split, both models, test scores) and the process-mining branch (traces,
metrics, transitions, feature store, rules, outliers, segments).  Artifacts
both branches need are built once, under a per-artifact lock.  The queue and
the scoring of new tickets wait for both branches.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

from caseflow.config import DEFAULT_CONFIG, CaseflowConfig
from caseflow.operators import decisions
from caseflow.plans.run import CaseflowRun
from caseflow.sources import path_exists, table_path


def run_batch_job(spark: SparkSession, data_dir: str, cfg: CaseflowConfig = DEFAULT_CONFIG,
                  out_dir: str | None = None) -> dict[str, float]:
    """Build and save all artifacts of ``data_dir`` anew; returns seconds per phase.

    Later jobs, also of other applications, find the artifacts and load the models.
    """
    run = CaseflowRun(spark, data_dir, cfg, out_dir, fresh=True)
    times: dict[str, float] = {}

    def timed(name, fn):
        t = time.time()
        out = fn()
        times[name] = round(time.time() - t, 3)
        return out

    timed("clean", run.cleaned_events)

    def model_branch():
        timed("cases_and_split", lambda: (run.cases(), run.split(), run.model_inputs()))
        timed("models", run.models)
        timed("model_scores", lambda: (run.breach_scores(), run.routing_scores()))

    def mining_branch():
        timed("traces", lambda: (run.traces(), run.step_features()))
        timed("process_metrics", lambda: (run.metrics(), run.transitions(), run.feature_store()))
        timed("rules", lambda: (run.transactions(), run.rules()))

        timed("outliers", run.outlier_flags)
        timed("segments", run.clusters)
        timed("complete_store", run.complete_store)

    with ThreadPoolExecutor(max_workers=2) as pool:
        branches = [pool.submit(model_branch), pool.submit(mining_branch)]
        for b in branches:
            b.result()

    timed("report_and_queue", lambda: (run.new_report(), run.new_queue()))
    if path_exists(spark, table_path(data_dir, "intake_requests")):
        breach, routing = run.models()
        timed("score_new_tickets", lambda: run.rebuild(
            "decision_cards", decisions.score_tickets(run.intake_requests(), breach, routing, run.rules(), cfg)))
    return times
