import datetime as dt
import os

from helpers import T0, sessions_df
from pyspark.sql import functions as F

from tallyrisk.operators.detectors.isolation_forest import fit_isolation_model
from tallyrisk.operators.detectors.standardize import feature_columns, fit_scaler, transform
from tallyrisk.operators.profiles import serving_profiles
from tallyrisk.plans import scoring
from tallyrisk.sources.schemas import PROFILE_STORE
from tallyrisk.sources.stores import Store, upsert_profiles
from tallyrisk.sources.tables import read_sessions_stream
from tallyrisk.streaming.profiles import (
    current_profiles,
    final_profiles,
    final_scores,
    run_running_profiles,
    run_score_stream,
)


def small_model(spark, profiles):
    x = profiles.select("subscriber_id", F.array(*feature_columns(profiles)).alias("x"))
    scaler = fit_scaler(x)
    return fit_isolation_model(spark, transform(x, scaler).select("subscriber_id", "z"), scaler, trees=20)[0]


def rows(n, start=1, late=False):
    out = []
    for i in range(start, start + n):
        t = T0 - dt.timedelta(days=30) if late and i % 2 else T0 + dt.timedelta(minutes=i)
        out.append({"record_id": i, "subscriber_id": ["A", "B", "GW", "GW", ""][i % 5], "record_opening_time": t,
                    "cc_input_octets_bytes": 1000 * i + 32768, "cc_output_octets_bytes": 77 * i,
                    "cc_total_octets_bytes": None if i % 7 == 0 else 1100 * i})
    return out


def test_stream_profiles_equal_batch_for_any_split_and_restart(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    parts = [rows(40, 1), rows(25, 41, late=True), rows(30, 66)]
    store = Store(spark, os.path.join(scratch_dir, "store"))
    ckpt = os.path.join(scratch_dir, "ckpt")
    for i, part in enumerate(parts[:2]):
        sessions_df(spark, part).write.mode("append").parquet(src)
    stream = read_sessions_stream(spark, src, max_files_per_trigger=1)
    run_running_profiles(spark, stream, store, ckpt, {"availableNow": True})
    # restart from the checkpoint after more data arrived
    sessions_df(spark, parts[2]).write.mode("append").parquet(src)
    stream = read_sessions_stream(spark, src, max_files_per_trigger=1)
    run_running_profiles(spark, stream, store, ckpt, {"availableNow": True})
    got = sorted(tuple(r) for r in final_profiles(spark, store).collect())
    want = sorted(tuple(r) for r in serving_profiles(sessions_df(spark, parts[0] + parts[1] + parts[2])).collect())
    assert got == want


def test_incremental_scores_once_then_nothing(spark, scratch_dir):
    hist = rows(30)
    log = spark.createDataFrame([("5",), ("pending",), (None,), ("0123456789abcdef01234567",)], "document_id string")
    sessions = sessions_df(spark, hist)
    profiles = serving_profiles(sessions)
    model = small_model(spark, profiles)
    store = Store(spark, os.path.join(scratch_dir, "store"))
    first = scoring.score_incremental(spark, sessions, log, model, store)
    assert {r.subscriber_id for r in first.scored.collect()} == {"A", "B", "GW"}
    again = scoring.score_incremental(spark, sessions, log, model, store)
    assert again.scored.count() == 0
    new = sessions_df(spark, hist + [{"record_id": 100 + i, "subscriber_id": "NEW", "record_opening_time": T0,
                                       "cc_input_octets_bytes": 5} for i in range(3)])
    third = scoring.score_incremental(spark, new, log, model, store)
    out = third.scored.collect()
    assert [r.subscriber_id for r in out] == ["NEW"] and out[0].Number_of_sessions == 3
    assert store.read_committed("prediction_log").count() == 4


def test_stream_scores_equal_batch_scoring_of_lifetime_profiles(spark, scratch_dir):
    src = os.path.join(scratch_dir, "feed")
    parts = [rows(30, 1), rows(20, 31, late=True)]
    everything = sessions_df(spark, parts[0] + parts[1])
    profiles = serving_profiles(everything)
    model = small_model(spark, profiles)
    store = Store(spark, os.path.join(scratch_dir, "scores"))
    for part in parts:
        sessions_df(spark, part).write.mode("append").parquet(src)
    stream = read_sessions_stream(spark, src, max_files_per_trigger=1)
    run_score_stream(spark, stream, model, store, os.path.join(scratch_dir, "ck"), trigger={"availableNow": True})
    cols = ["subscriber_id", "Number_of_sessions", "total_usage_mb", "rule_score", "triggered_rules", "ml_score",
            "final_score", "decision", "is_fraud"]
    got = sorted(tuple(r) for r in final_scores(spark, store).select(*cols).collect())
    want = sorted(tuple(r) for r in scoring.score_profiles(spark, profiles, model).select(*cols).collect())
    assert got == want


def test_changed_profiles_reach_the_store_in_merges(spark, scratch_dir):
    src = os.path.join(scratch_dir, "feed")
    parts = [rows(12, 1), rows(9, 13), rows(1, 22), rows(7, 23, late=True)]
    given = spark.createDataFrame([("A", *[1.0] * 5, 1, "prepaid", None), ("OLD", *[2.0] * 5, 2, "iot", None)],
                                  PROFILE_STORE)
    model = small_model(spark, serving_profiles(sessions_df(spark, parts[0])))
    store = Store(spark, os.path.join(scratch_dir, "store"))

    def feed(new):
        for part in new:
            sessions_df(spark, part).coalesce(1).write.mode("append").parquet(src)
        run_score_stream(spark, read_sessions_stream(spark, src, max_files_per_trigger=1), model, store,
                         os.path.join(scratch_dir, "ck"), given, trigger={"availableNow": True}, merge_every=2)

    def check(seen):
        want = upsert_profiles(given, serving_profiles(sessions_df(spark, sum(seen, []))))
        for got in (current_profiles(store, given), current_profiles(store, given, before=len(seen) - 1)):
            assert sorted(map(repr, got.select(want.columns).collect())) == sorted(map(repr, want.collect()))

    feed(parts[:3])
    assert store.versions("profile_store") == ["v=000000000001"]
    check(parts[:3])
    feed(parts[3:])  # goes on from the checkpoint
    assert store.versions("profile_store") == ["v=000000000001", "v=000000000003"]
    check(parts)
