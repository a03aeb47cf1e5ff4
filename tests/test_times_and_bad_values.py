import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyrisk.functions.parsing import lenient_bigint, lenient_timestamp
from tallyrisk.functions.rounding import bytes_to_ticks4
from tallyrisk.operators.summaries import in_range, prediction_records, report_rows
from tallyrisk.sources.schemas import TABLES
from tallyrisk.sources.stores import stamp_predictions


@pytest.fixture(params=["UTC", "America/New_York", "Asia/Kolkata"])
def zoned(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def log(spark, **values):
    """One made-up logged prediction; fields not given are null."""
    schema = TABLES["prediction_log"]
    return spark.createDataFrame([tuple(values.get(f.name) for f in schema.fields)], schema)


def test_times_do_not_follow_the_session_zone(zoned):
    at = dt.datetime(2026, 3, 8, 2, 30)  # an hour that New York skips
    rows = log(zoned, prediction_id=1, subscriber_id="a", created_at=at)
    assert report_rows(rows).first().created_text == "2026-03-08 02:30:00"
    assert in_range(rows, at, at).count() == 1
    stamped = stamp_predictions(zoned.createDataFrame([("a",)], "subscriber_id string"), at, "run", (at, at))
    assert stamped.select(F.col("created_at").cast("string")).first()[0] == "2026-03-08 02:30:00"


def test_fraud_is_never_unknown(spark):
    row = prediction_records(log(spark, prediction_id=1, decision="ALLOW")).first()
    assert row.is_fraud is False


def test_texts_that_are_no_time_or_whole_number(spark):
    times = ["2026-03-05 14:22:60", "2026-03-05Z", "2026-03-05T14:22:10Z"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in times], "t string").select(
        lenient_timestamp(F.col("t")).cast("string")).collect()]
    assert got == [None, None, "2026-03-05 14:22:10"]
    numbers = ["5.0000000000000000001", "5.000", "1.235e+06", "1.5", "100e-2", "1e-30"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in numbers], "t string").select(
        lenient_bigint(F.col("t"))).collect()]
    assert got == [None, 5, 1235000, None, 1, None]


def test_counters_near_the_limit(spark):
    top = 2**63 - 1
    got = spark.createDataFrame([(top,), (-1_048_576,), (1_048_576,)], "b long").select(
        bytes_to_ticks4(F.col("b"))).collect()
    assert [r[0] for r in got] == [(top * 625 + 32768) // 65536, -10_000, 10_000]
