"""Saved artifacts: mining restarts from traces alone, later applications load models, half-written versions don't count."""

from dataclasses import replace

import pytest

from caseflow.config import DEFAULT_CONFIG
from caseflow.operators.decisions import score_tickets
from caseflow.plans import queries as Q
from caseflow.plans import run as runs
from caseflow.plans.run import CaseflowRun
from caseflow.session import work_root

FEW_ROUNDS = replace(DEFAULT_CONFIG, breach_rounds=2, routing_rounds=2)


def test_mining_restarts_from_saved_traces(spark, odd, tmp_path):
    first = CaseflowRun(spark, odd, out_dir=f"{tmp_path}/first")
    second = CaseflowRun(spark, f"{tmp_path}/no-tables", out_dir=f"{tmp_path}/second")
    second.rebuild("traces", first.traces())
    for name in ("metrics", "transitions"):
        want, got = getattr(first, name)(), getattr(second, name)()
        assert want.count() == got.count() > 0 and want.exceptAll(got).isEmpty()
    assert first.path("cleaned_events") is None


def test_work_root_stays_the_same(spark):
    assert work_root(spark) == work_root(spark)


def test_half_written_versions_do_not_count(spark, tmp_path):
    run = CaseflowRun(spark, "none", out_dir=str(tmp_path))

    def fail(path):
        spark.range(3).write.parquet(path)
        raise OSError("lost the connection")

    with pytest.raises(OSError):
        run.store("numbers", fail)
    assert run.path("numbers") is None and run.read_saved("numbers", "id long").count() == 0
    old = run.saved("numbers", lambda: spark.range(5))
    with pytest.raises(OSError):
        run.store("numbers", fail)
    assert run.saved("numbers", lambda: spark.range(9)).count() == 5
    assert run.rebuild("numbers", old.limit(2)).count() == 2 == run.read_saved("numbers", "id long").count() and old.count() == 5
    assert CaseflowRun(spark, "none", out_dir=str(tmp_path), fresh=True).path("numbers") is None


def test_figures_of_a_run_that_saved_nothing(spark, tmp_path):
    assert tuple(CaseflowRun(spark, "none", out_dir=str(tmp_path)).saved_kpis().first()) == (0, 0, 0, 0, 0, None, None, None)


def test_full_run_and_later_application(spark, sf001, monkeypatch):
    counts = {r.artifact: (r.rows, r.fitted_rows) for r in Q.full_batch_run(spark, sf001, FEW_ROUNDS).collect()}
    first = CaseflowRun(spark, sf001, FEW_ROUNDS)
    tickets = first.cases().count()
    assert len(counts) == 8 and counts["trained_models"] == (None, 2)
    assert counts["enriched_case_features"] == (tickets, None) and counts["cleaned_traces"] == (first.events().count(), None)
    flagged = first.complete_store().where("is_pathological = 1").count()
    assert counts["pathological_outliers"] == (None, flagged) and 0 < flagged <= 0.03 * tickets + 1
    assert counts["live_dispatcher_queue"] == (first.split().where("split = 'test'").count(), None)

    # Another application starts without loaded models and must not fit any.
    monkeypatch.setattr(runs, "_LOADED", {})
    for name in ("fit_breach_model", "fit_routing_model"):
        monkeypatch.setattr(runs, name, lambda *_: pytest.fail("fitted again"))
    later = CaseflowRun(spark, sf001, FEW_ROUNDS)
    cards = score_tickets(later.intake_requests(), *later.models(), later.rules(), FEW_ROUNDS)
    assert cards.count() == later.intake_requests().select("request_id").distinct().count()
    monkeypatch.undo()
    before = first.path("rules")
    assert {r.artifact: (r.rows, r.fitted_rows) for r in Q.full_batch_run(spark, sf001, FEW_ROUNDS).collect()} == counts
    assert first.path("rules") > before


@pytest.mark.parametrize("job, name", [(Q.event_traces, "traces"), (Q.directly_follows, "transitions"), (Q.mine_breach_rules, "rules")])
def test_jobs_replace_earlier_tables(spark, sf001, job, name):
    run = CaseflowRun(spark, sf001)
    job(spark, sf001)
    before = run.path(name)
    job(spark, sf001)
    assert run.path(name) > before
