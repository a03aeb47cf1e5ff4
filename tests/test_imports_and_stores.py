import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tallyrisk.functions.parsing import lenient_bigint, lenient_double, lenient_timestamp
from tallyrisk.operators.validation import RejectedRowsError, validate_profiles
from tallyrisk.sources.imports import MissingSubscriberColumn, coerce_sessions, import_sessions, normalize_headers
from tallyrisk.sources.schemas import PROFILE_STORE, RAW_SESSION_ROWS
from tallyrisk.sources.stores import Store, replace_profiles, upsert_profiles


def test_lenient_values(spark):
    texts = [" 2026-03-05 14:22:10 ", "2026-03-05T14:22:10.5Z", "2026-03-05T14:22:10+05:30", "2026-03-05",
             "05/03/2026 14:22", "n/a", "", None, "2026-02-30 10:00:00"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "s string")
           .select(lenient_timestamp(F.col("s"))).collect()]
    assert got == [dt.datetime(2026, 3, 5, 14, 22, 10), dt.datetime(2026, 3, 5, 14, 22, 10, 500000),
                   dt.datetime(2026, 3, 5, 14, 22, 10), dt.datetime(2026, 3, 5), None, None, None, None, None]
    nums = ["123", "123.0", "1.235e+06", " 42 ", "-5", "1,234", "unknown", "1.5", "99999999999999999999", None, "NaN"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in nums], "s string")
           .select(lenient_bigint(F.col("s"))).collect()]
    assert got == [123, 123, 1235000, 42, -5, None, None, None, None, None, None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in ["1.5", "NaN", "inf", "x"]], "s string")
           .select(lenient_double(F.col("s"))).collect()]
    assert got == [1.5, None, None, None]


def raw_rows(spark, rows):
    names = [f.name for f in RAW_SESSION_ROWS.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_SESSION_ROWS)


def test_import_quarantines_blank_ids_and_is_idempotent(spark, scratch_dir):
    rows = [{"line_id": 1, "source_file": "f", "subscriber_id": "SUB_1 ", "cc_input_octets_bytes": "10"},
            {"line_id": 1, "source_file": "f", "subscriber_id": "SUB_1 ", "cc_input_octets_bytes": "10"},
            {"line_id": 2, "source_file": "f", "subscriber_id": "  "},
            {"line_id": 3, "source_file": "f", "subscriber_id": None}]
    store = Store(spark, os.path.join(scratch_dir, "store"))
    accepted = import_sessions(spark, raw_rows(spark, rows), store, "r1").collect()
    assert [(r.line_id, r.subscriber_id) for r in accepted] == [(1, "SUB_1 ")]
    import_sessions(spark, raw_rows(spark, rows), store, "r2")
    assert store.read_committed("imported_sessions").count() == 1
    assert store.read_committed("import_quarantine").count() == 4
    other = [{"line_id": 7, "source_file": "g", "subscriber_id": "SUB_7"}]
    import_sessions(spark, raw_rows(spark, other), store, "r3", replace=True)
    assert [r.line_id for r in store.read_committed("imported_sessions").collect()] == [7]
    import_sessions(spark, raw_rows(spark, rows), store, "r4")
    assert sorted(r.line_id for r in store.read_committed("imported_sessions").collect()) == [1, 7]


def test_headers_and_missing_subscriber_column(spark):
    df = spark.createDataFrame([("a", "1")], ["  Customer ID ", "CC Input Octets Bytes"])
    assert normalize_headers(df).columns == ["subscriber_id", "cc_input_octets_bytes"]
    with pytest.raises(MissingSubscriberColumn):
        normalize_headers(spark.createDataFrame([("a",)], ["customer_id"]))


def store_df(spark, rows):
    names = [f.name for f in PROFILE_STORE.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], PROFILE_STORE)


def test_upsert_keeps_other_columns_and_is_idempotent(spark):
    cur = store_df(spark, [{"subscriber_id": "A", "total_usage_mb": 1.0, "segment": "gold"},
                           {"subscriber_id": "B", "total_usage_mb": 2.0, "segment": "x"}])
    upd = spark.createDataFrame([("A", None, 5.0), ("C", 1.0, 1.0), ("", 9.0, 9.0)],
                                "subscriber_id string, total_download_mb double, total_usage_mb double")
    upd = upd.select("*", *[F.lit(None).cast("double").alias(c) for c in
                            ["total_upload_mb", "avg_usage_mb", "max_usage_mb"]],
                     F.lit(None).cast("long").alias("Number_of_sessions"))
    once = upsert_profiles(cur, upd)
    twice = upsert_profiles(once, upd)
    a = {r.subscriber_id: r for r in once.collect()}
    assert set(a) == {"A", "B", "C"} and a["A"].segment == "gold" and a["A"].total_usage_mb == 5.0
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    rep = {r.subscriber_id: r for r in replace_profiles(cur, upd.where("subscriber_id = 'A'")).collect()}
    assert rep["A"].segment is None and rep["B"].segment == "x"


def test_snapshots_never_overwrite_the_one_read(spark, scratch_dir):
    store = Store(spark, os.path.join(scratch_dir, "snap"))
    first = store.write_snapshot("profile_store", store_df(spark, [{"subscriber_id": "A"}]), "one")
    cur = store.read_current("profile_store")
    second = store.write_snapshot("profile_store", cur.union(store_df(spark, [{"subscriber_id": "B"}])), "two")
    assert first != second and spark.read.parquet(first).count() == 1
    assert store.read_current("profile_store").count() == 2


def test_validation_reasons_and_strict(spark):
    df = store_df(spark, [{"subscriber_id": None, "total_usage_mb": -1.0}, {"subscriber_id": "ok"}])
    valid, rejected = validate_profiles(df)
    assert valid.count() == 1
    assert list(rejected.first().reasons) == ["subscriber_id missing", "total_usage_mb negative"]
    with pytest.raises(RejectedRowsError):
        validate_profiles(df, strict=True)


def test_coercion_fails_without_a_subscriber_column(spark):
    raw = spark.createDataFrame([(1, "f", "10")], "line_id long, source_file string, cc_input_octets_bytes string")
    with pytest.raises(MissingSubscriberColumn):
        coerce_sessions(raw)
