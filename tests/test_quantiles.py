import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyrisk.operators.quantiles import exact_quantiles, order_statistics


@pytest.mark.parametrize("n, accuracy", [(1, 10_000), (10, 10_000), (1_000, 10_000), (200_000, 10_000), (200_000, 100)])
def test_quantiles_equal_numpy_at_every_size(spark, n, accuracy):
    df = spark.range(n).select(
        (F.pmod(F.col("id") * 7919, F.lit(100003)).cast("double") / 7.0).alias("a"),
        F.when(F.col("id") % 3 == 0, F.lit(5.0)).otherwise((F.col("id") % 1000).cast("double")).alias("hot"),
        F.when(F.col("id") % 10 == 1, F.lit(None)).otherwise(F.col("id").cast("double") ** 2).alias("gaps"),
    ).repartition(7).persist()
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0]
    got = exact_quantiles(df, ["a", "hot", "gaps"], probs, accuracy)
    pdf = df.toPandas()
    df.unpersist()
    for c in ["a", "hot", "gaps"]:
        values = pdf[c].dropna().to_numpy()
        assert got[c]["count"] == len(values)
        assert [got[c][p] for p in probs] == pytest.approx(np.quantile(values, probs, method="linear"), rel=1e-9)


def test_columns_without_values_have_no_quantiles(spark):
    df = spark.createDataFrame([(None, 2.0), (None, 4.0)], "a double, b double")
    got = exact_quantiles(df, ["a", "b"], [0.5])
    assert got["a"] == {"count": 0, "min": None, "max": None, 0.5: None} and got["b"][0.5] == 3.0


def test_order_statistics_by_rank(spark):
    df = spark.range(50_000).select(((F.col("id") * 37) % 50_000).alias("x"))
    got = order_statistics(df, ["x"], {"x": [0, 9_999, 49_999]}, {"x": 50_000})
    assert got == {("x", 0): 0.0, ("x", 9_999): 9_999.0, ("x", 49_999): 49_999.0}
