import datetime as dt
import os

import pytest

from helpers import T0, sessions_df
from tallyrisk.config import STORE_CONF
from tallyrisk.plans import jobs, scoring
from tallyrisk.sources.schemas import PROFILE_STORE
from tallyrisk.sources.stores import Store


@pytest.fixture(scope="module")
def history(spark):
    rows = []
    for i in range(1, 121):
        rows.append({"record_id": i, "subscriber_id": f"S{i % 17:02d}", "record_opening_time": T0 + dt.timedelta(hours=i),
                     "cc_input_octets_bytes": 10_000_000 * (i % 9) + 32768, "cc_output_octets_bytes": 1_000_000 * (i % 4),
                     "cc_total_octets_bytes": 0 if i % 5 == 0 else None})
    rows.append(dict(rows[0]))  # a re-delivered copy of record 1
    return sessions_df(spark, rows)


@pytest.fixture(scope="module")
def model(spark, history):
    m, _ = scoring.train_serving_model(spark, history, trees=30)
    return m


def test_period_run_scores_stores_and_summarises(spark, history, model, scratch_dir):
    store = Store(spark, os.path.join(scratch_dir, "store"))
    current = spark.createDataFrame([("S01", None, None, 1.0, None, None, 3, "gold", None)], PROFILE_STORE)
    start, end = T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=40)
    run = scoring.score_period(spark, history, start, end, model, store, profile_store=current)
    scored = run.scored.collect()
    assert len(scored) == 17
    for r in scored:
        assert 0.0 <= r.ml_score <= 1.0 and r.fraud_score == r.ml_score
        assert r.is_fraud == (r.decision != "ALLOW") and r.model_version == "IsolationForest_v1"
    preds = run.predictions.collect()
    assert {p.period_start for p in preds} == {start} and len({p.created_at for p in preds}) == 1
    summary = run.summaries["period_summary"].first()
    assert summary.total_records == 17
    snap = {r.subscriber_id: r for r in spark.read.parquet(run.profile_store).collect()}
    s01 = [r for r in scored if r.subscriber_id == "S01"][0]
    assert snap["S01"].segment == "gold" and snap["S01"].Number_of_sessions == s01.Number_of_sessions == 4
    empty = scoring.score_period(spark, history, T0 - dt.timedelta(days=9), T0 - dt.timedelta(days=8), model, store)
    assert empty.scored.count() == 0
    s = empty.summaries["period_summary"].first()
    assert (s.total_records, s.fraud_percentage, s.normal_percentage) == (0, 0.0, 0.0)


def test_batch_pages_cut_sessions_before_profiling(spark, history, model, scratch_dir):
    store = Store(spark, os.path.join(scratch_dir, "batch"))
    run = scoring.score_batch(spark, history, model, store, subscriber="S03", skip=2, limit=3)
    rows = run.scored.collect()
    assert len(rows) == 1 and rows[0].Number_of_sessions == 3
    summary = run.summaries["batch_summary"].first()
    assert summary.total_records == 1 and summary.matched_count == 1
    whole = scoring.score_batch(spark, history, model, store)
    assert whole.scored.where("subscriber_id = 'S01'").first().Number_of_sessions == 8
    none = scoring.score_batch(spark, history.where("subscriber_id = 'nobody'"), model, store)
    assert none.scored.count() == 0


def test_jobs_use_a_stored_model_when_named(spark, history, model, scratch_dir):
    from tallyrisk.operators.detectors import isolation_forest as iforest
    from tallyrisk.plans import jobs
    path = os.path.join(scratch_dir, "model")
    iforest.save_model(spark, model, path)
    spark.conf.set(jobs.MODEL_CONF, path)
    try:
        loaded = jobs._model(spark, history)
    finally:
        spark.conf.unset(jobs.MODEL_CONF)
    assert loaded.cutoff == model.cutoff and len(loaded.nodes) == len(model.nodes)


def test_scoring_jobs_write_their_summaries(spark, data_dir):
    for job, tables in ((jobs.score_batch_job, ["batch_summary"]),
                        (jobs.score_period_job, ["period_summary", "rule_breakdown", "records"])):
        count = job(spark, f"{data_dir}/sf0.001").count()
        folder = os.path.join(spark.conf.get(STORE_CONF), job.__name__.removesuffix("_job"))
        newest = max((os.path.join(folder, run) for run in os.listdir(folder)), key=os.path.getmtime)
        written = {name: Store(spark, newest).read_runs(name) for name in tables}
        assert None not in written.values()
        assert written[tables[0]].first().total_records == count > 0
