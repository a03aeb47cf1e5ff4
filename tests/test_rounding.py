import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyrisk.functions.rounding import bytes_to_ticks4, from_ticks4, r2, r4


def test_r4_matches_python_round_on_ties_and_near_ties(spark):
    values = [0.03125, 2.675, 0.00005, 1.00005, -0.00001, 0.12345, 0.5, 1e-9, 123456.78905, 0.44999999999999996]
    rnd = random.Random(7)
    values += [rnd.uniform(-10, 10000) for _ in range(3000)] + [k / 100000 for k in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for row in df.select("x", r4(F.col("x")).alias("a"), r2(F.col("x")).alias("b")).collect():
        assert row.a == round(row.x, 4), row.x
        assert row.b == round(row.x, 2), row.x


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-10**7, max_value=10**13), min_size=1, max_size=50))
def test_byte_rounding_is_exact(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "b long")
    for row in df.select("b", from_ticks4(bytes_to_ticks4(F.col("b"))).alias("mb")).collect():
        assert row.mb == round(row.b / 1048576, 4)


def test_32768_bytes_round_half_even(spark):
    df = spark.createDataFrame([(32768,)], "b long")
    assert df.select(from_ticks4(bytes_to_ticks4(F.col("b")))).first()[0] == 0.0312
