import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import T0, sessions_df
from tallyrisk.operators.lookups import page_sessions, prediction_history, recent_sessions
from tallyrisk.operators.ranking import rank_rows


def test_unlimited_rank_equals_window_rank(spark):
    rows = [(("HOT" if i % 3 else f"S{i % 7}"), i, i % 11) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, k long, t long")
    got = {(r.g, r.k): r.rank for r in rank_rows(df, ["g"], [("t", False), ("k", False)], None, buckets=8).collect()}
    w = Window.partitionBy("g").orderBy(F.desc("t"), F.desc("k"))
    want = {(r.g, r.k): r.rank for r in df.withColumn("rank", F.row_number().over(w)).collect()}
    assert got == want


def test_page_sessions_skip_limit_and_repeats(spark):
    rows = [{"record_id": i, "subscriber_id": "A" if i % 2 else "B", "record_opening_time": T0} for i in range(1, 21)]
    rows.append(dict(rows[0]))
    df = sessions_df(spark, rows)
    page = page_sessions(df, "A", skip=2, limit=3).collect()
    assert [(r.rank, r.record_id) for r in page] == [(1, 5), (2, 7), (3, 9)]
    assert page_sessions(df, "A", skip=50, limit=3).count() == 0
    allrows = page_sessions(df).collect()
    assert [r.record_id for r in sorted(allrows, key=lambda r: r.rank)] == list(range(1, 21))


def test_recent_sessions_by_id_not_time(spark):
    rows = [{"record_id": i, "subscriber_id": "A", "record_opening_time": T0 - dt.timedelta(days=i),
             "cc_input_octets_bytes": 32768} for i in range(1, 6)]
    out = recent_sessions(sessions_df(spark, rows), 2).collect()
    assert [(r.rank, r.record_id) for r in sorted(out, key=lambda r: r.rank)] == [(1, 5), (2, 4)]
    assert out[0].download_mb == 0.0312 and out[0].usage_mb == 0.0312
    assert len(recent_sessions(sessions_df(spark, rows), 0).collect()) == 5


def test_prediction_history_ties_by_id(spark):
    df = spark.createDataFrame([("A", 1, T0), ("A", 2, T0), ("A", 3, T0 - dt.timedelta(hours=1))],
                               "subscriber_id string, prediction_id long, created_at timestamp_ntz") \
        .withColumns({"decision": F.lit("ALLOW"), "final_score": F.lit(0.1),
                      "triggered_rules": F.array().cast("array<string>")})
    out = sorted(prediction_history(df, 2).collect(), key=lambda r: r.rank)
    assert [r.prediction_id for r in out] == [2, 1]


def test_first_distinct_widens_past_crowding_copies(spark):
    from tallyrisk.operators.lookups import first_distinct
    # Made-up rows: record 1 is delivered 60 times, crowding a naive top-k.
    rows = [{"record_id": 1, "subscriber_id": "A", "record_opening_time": T0} for _ in range(60)]
    rows += [{"record_id": i, "subscriber_id": "A", "record_opening_time": T0} for i in range(2, 40)]
    df = sessions_df(spark, rows)
    got = [r.record_id for r in first_distinct(df, "record_id", 5).collect()]
    assert got == [1, 2, 3, 4, 5]
    page = page_sessions(df, "A", skip=3, limit=4).collect()
    assert [(r.rank, r.record_id) for r in page] == [(1, 4), (2, 5), (3, 6), (4, 7)]


def test_unlimited_history_and_anomaly_ranking(spark):
    from tallyrisk.operators.lookups import rank_anomalies
    from tallyrisk.operators.summaries import value_counts
    base = [("A", i, T0 + dt.timedelta(hours=i % 3), -0.5 + (i % 4) * 0.1, None if i % 5 == 0 else 0.1 * (i % 7), i % 2)
            for i in range(1, 30)]
    df = spark.createDataFrame(base, "subscriber_id string, prediction_id long, created_at timestamp_ntz, "
                                     "raw_score double, ml_score double, label int") \
        .withColumns({"decision": F.lit("ALLOW"), "final_score": F.lit(0.1),
                      "triggered_rules": F.array().cast("array<string>")})
    hist = sorted(prediction_history(df, 0).collect(), key=lambda r: r.rank)
    assert [r.rank for r in hist] == list(range(1, 30))
    assert all((a.created_at, a.prediction_id) > (b.created_at, b.prediction_id) for a, b in zip(hist, hist[1:]))
    latest = T0 + dt.timedelta(hours=2)
    ranked = rank_anomalies(df, None, None).collect()
    want = sorted([r for r in base if r[2] == latest], key=lambda r: (r[3], -(r[4] if r[4] is not None else -1e9), r[1]))
    assert [r.prediction_id for r in sorted(ranked, key=lambda r: r.rank)] == [r[1] for r in want]
    counts = {r.value: r["count"] for r in value_counts(df, "label").collect()}
    assert counts == {"1": 15, "0": 14}
