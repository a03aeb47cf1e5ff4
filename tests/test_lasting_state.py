"""Runs that go on from what earlier runs left in the same store."""
import datetime as dt

import numpy as np
import pytest

from helpers import T0, sessions_df
from tallyrisk.operators.detectors import stored
from tallyrisk.plans import history_jobs, jobs, scoring
from tallyrisk.plans.models import current_model, publish_model
from tallyrisk.operators.profiles import serving_profiles
from tallyrisk.sources.schemas import PROFILE_STORE, PROFILES, RAW_SESSION_ROWS
from tallyrisk.sources.stores import Store

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def history(spark):
    return sessions_df(spark, [
        {"record_id": i, "subscriber_id": f"S{i % 13:02d}" if i % 4 else "BUSY", "record_opening_time": T0 + i % 10 * DAY,
         "load_date": None if i % 31 == 0 else T0 + (i % 10 + i % 3) * DAY, "cc_input_octets_bytes": 3_000_000 * (i % 11),
         "cc_output_octets_bytes": 700_000 * (i % 5)} for i in range(1, 301)])


@pytest.fixture(scope="module")
def model(spark, history):
    return scoring.train_serving_model(spark, history, trees=20)[0]


def lines(spark, rows):
    """Made-up export lines: (line id, subscriber, download bytes as text)."""
    names = [f.name for f in RAW_SESSION_ROWS.fields]
    made = [{"line_id": i, "source_file": "made-up.csv", "subscriber_id": s, "cc_input_octets_bytes": b} for i, s, b in rows]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in made], RAW_SESSION_ROWS)


def test_a_later_period_is_scored_without_fitting(spark, history, scratch_dir, monkeypatch):
    store = Store(spark, f"{scratch_dir}/store")
    with pytest.raises(LookupError):
        history_jobs.score_with_current_model(spark, history, (T0, T0 + 9 * DAY), store)
    history_jobs.train_current_model(spark, history, (T0, T0 + 4 * DAY), store)
    monkeypatch.setattr(scoring, "train_model_on_profiles", None)
    period = (T0 + 5 * DAY, T0 + 9 * DAY)
    runs = [sorted(map(tuple, history_jobs.score_with_current_model(spark, history, period, store).collect()))
            for _ in range(2)]
    assert runs[0] == runs[1] and len(runs[0]) == 14
    # One subscriber's later sessions change no other row.
    more = history.union(sessions_df(spark, [{"record_id": 999, "subscriber_id": "S01", "record_opening_time": period[1],
                                              "cc_input_octets_bytes": 10**12}]))
    after = history_jobs.score_with_current_model(spark, more, period, store).collect()
    assert {r.subscriber_id for r in after if tuple(r) not in runs[0]} == {"S01"}


def test_the_newest_model_is_current(spark, model, scratch_dir):
    store = Store(spark, f"{scratch_dir}/store")
    assert current_model(store) is None
    publish_model(store, model)
    publish_model(store, type(model)(model.scaler, model.nodes, model.sample_size, -0.123, model.lo, model.hi))
    assert current_model(store).cutoff == -0.123


def test_import_and_score_adds_lines_once(spark, history, model, scratch_dir):
    store = Store(spark, f"{scratch_dir}/store")
    stored = spark.createDataFrame([("S01", None, None, 1.0, None, None, 3, "gold", None)], PROFILE_STORE)
    raw = lines(spark, [(1, "S01", "1048576"), (1, "S01", "1048576"), (2, "S01", "n/a"), (3, " ", "5"), (4, "NEW", "2097152")])
    run = lambda raw: scoring.import_and_score(spark, raw, history, model, store, stored)
    got = {r.subscriber_id: r for r in run(raw).scored.collect()}
    before = {r.subscriber_id: r for r in serving_profiles(history).collect()}["S01"]
    assert {k: r.new_sessions for k, r in got.items()} == {"S01": 2, "NEW": 1}
    assert got["S01"].Number_of_sessions == before.Number_of_sessions + 2
    assert got["S01"].total_usage_mb == pytest.approx(before.total_usage_mb + 1) and got["NEW"].total_usage_mb == 2
    assert run(raw).scored.count() == 0
    later = run(lines(spark, [(4, "NEW", "2097152"), (5, "NEW", "1048576")])).scored.collect()
    assert [(r.subscriber_id, r.new_sessions, r.total_usage_mb) for r in later] == [("NEW", 1, 3.0)]
    assert store.read_committed("prediction_log").count() == 3
    profiles = {r.subscriber_id: r for r in store.read_current("profile_store").collect()}
    assert profiles["S01"].segment == "gold" and profiles["NEW"].Number_of_sessions == 2


def test_an_import_that_stops_halfway_leaves_nothing_visible(spark, history, model, scratch_dir, monkeypatch):
    store = Store(spark, f"{scratch_dir}/store")
    stored = spark.createDataFrame([], PROFILE_STORE)
    raw = lines(spark, [(1, "S01", "1048576")])
    with monkeypatch.context() as broken:
        broken.setattr(Store, "commit", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            scoring.import_and_score(spark, raw, history, model, store, stored)
    tables = ["imported_sessions", "import_quarantine", "prediction_log"]
    assert [store.read_committed(t) for t in tables] == [None] * 3 and store.read_current("profile_store") is None
    assert scoring.import_and_score(spark, raw, history, model, store, stored).scored.first().new_sessions == 1
    assert store.read_current("profile_store").count() == 1


def test_each_day_equals_a_profile_of_what_was_loaded_by_then(spark, history, model, scratch_dir):
    run = scoring.backfill_daily_scores(spark, history, model, Store(spark, f"{scratch_dir}/store"))
    got = run.scored.collect()
    names = ["total_download_mb", "total_upload_mb", "total_usage_mb", "avg_usage_mb", "max_usage_mb", "Number_of_sessions"]
    days = sorted({r.load_day for r in got})
    assert len(days) == 12
    for day in days:
        loaded = history.where(f"to_date(load_date) <= date'{day}'")
        rebuilt = {r.subscriber_id: r for r in serving_profiles(loaded).collect()}
        for r in (r for r in got if r.load_day == day):
            assert [r[n] for n in names] == [rebuilt[r.subscriber_id][n] for n in names]
    assert sum(r.new_sessions for r in got) == history.where("load_date is not null").count()
    times = {(r.subscriber_id, r.created_at.date()) for r in run.predictions.collect()}
    assert times == {(r.subscriber_id, r.load_day + DAY) for r in got}
    assert run.predictions.select("prediction_id").distinct().count() == len(got)


def test_scoring_no_sessions_gives_no_rows(spark, scratch_dir):
    nothing = sessions_df(spark, [{"subscriber_id": "", "record_opening_time": T0, "cc_input_octets_bytes": 5}])
    nothing.write.parquet(f"{scratch_dir}/usage_sessions.parquet")
    spark.createDataFrame([], PROFILE_STORE).write.parquet(f"{scratch_dir}/profile_store.parquet")
    store = Store(spark, f"{scratch_dir}/store")
    assert jobs.score_batch_job(spark, scratch_dir, store=store).count() == 0
    assert jobs.score_period_job(spark, scratch_dir, store=store).count() == 0
    assert current_model(store) is None


def test_stored_detectors_judge_rows_one_by_one(spark, scratch_dir):
    rng = np.random.default_rng(4)
    made = lambda n, scale, name: [(f"{name}{i:03d}", *(float(v) for v in np.abs(rng.normal(10, 2, 5)) * scale), 5 + i % 4)
                                   for i in range(n)]
    table = lambda rows: spark.createDataFrame(rows, PROFILES)
    fits = stored.fit_detectors(spark, table(made(300, 1, "T")), trees=30)
    stored.save_detectors(spark, fits, f"{scratch_dir}/fits")
    rows = made(40, 1, "S") + made(3, 40, "FAR") + [("PART", None, 1.0, 1.0, 1.0, 1.0, 3)]
    votes = lambda rows, fits: {r.subscriber_id: tuple(r) for r in stored.vote_with_fits(spark, table(rows), fits).collect()}
    again = stored.load_detectors(spark, f"{scratch_dir}/fits")
    got = votes(rows, again)
    assert len(got) == 43 and got == votes(rows, fits)
    assert all(got[f"FAR{i:03d}"][1:] == (1, 1, 1, 1, 4) for i in range(3))
    assert sum(r[-1] > 0 for r in got.values()) < 20
    assert votes(rows[:7] + rows[40:41], again) == {k: got[k] for k in [r[0] for r in rows[:7] + rows[40:41]]}
