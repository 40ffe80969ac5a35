"""The state of the process stream stays right and small over many batches, with late rows, retries and lost merges."""

import pytest
from pyspark.sql import functions as F

from caseflow.operators.cleaning import clean_event_log
from caseflow.operators.process import METRIC_COLUMNS, case_process_metrics, directly_follows
from caseflow.operators.traces import ordered_steps, step_features
from caseflow.sources import read_incident_log
from caseflow.streaming import process
from caseflow.streaming.process import ProcessStreamState
from tests.helpers import canon


def test_merged_batches_equal_the_batch_jobs(spark, sf001, tmp_path, monkeypatch):
    log = read_incident_log(spark, f"{sf001}/incident_log.parquet").where("pmod(xxhash64(number), 8) = 0 or number = 'INC9990000001'").persist()
    state = ProcessStreamState(spark, str(tmp_path), merge_width=2)
    part = F.pmod(F.xxhash64("number", "sys_mod_count"), F.lit(9))  # parts hold rows of all times
    for batch in range(9):
        rows = log.where(part == batch)
        if batch == 4:
            # The merge of batches 0 to 3 is written but never completed, and the batch is delivered again.
            with monkeypatch.context() as patched:
                patched.setattr(process, "finish_version", lambda *_: (_ for _ in ()).throw(OSError("lost")))
                with pytest.raises(OSError):
                    state.apply_batch(rows, batch)
            assert not any("0-4" in path for path in state.folders("events")[0])
            state.apply_batch(rows, batch)
        state.apply_batch(rows, batch)
    merged, single = state.folders("events")
    assert [path.split("/")[-2] for path in merged] == ["0-8"] and len(single) == 1
    # Every batch rereads stored events, so they hold only what traces need.
    assert set(spark.read.parquet(*single).columns) == {"number", "sys_mod_count", "sys_updated_at", "incident_state", "assignment_group", "assigned_to", "bucket"}
    feats = step_features(ordered_steps(clean_event_log(log)))
    for got, want, columns in ((state.metrics(), case_process_metrics(feats), METRIC_COLUMNS),
                               (state.transitions(), directly_follows(feats), ["incident_state", "next_state", "frequency", "avg_duration_hrs", "rank"])):
        assert canon(map(tuple, got.select(*columns).collect())) == canon(map(tuple, want.select(*columns).collect()))
