import numpy as np
from pyspark.sql import functions as F

from tallyrisk.operators.profiling import session_usage_values
from tallyrisk.plans import jobs
from tallyrisk.sources.tables import read_table


def test_approx_distinct_within_five_percent(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    got = {r.ymd: r for r in jobs.approx_distinct_subscribers_job(spark, base).collect()}
    s = read_table(spark, base, "usage_sessions").where(F.col("ymd").isNotNull())
    exact = {r.ymd: r for r in s.groupBy("ymd").agg(F.count_distinct("subscriber_id").alias("d"),
                                                    F.count(F.lit(1)).alias("n")).collect()}
    assert set(got) == set(exact)
    for day, r in exact.items():
        assert got[day].sessions == r.n
        assert abs(got[day].subscribers - r.d) <= 0.05 * r.d


def test_approx_usage_quantiles_rank_error(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    values = np.sort(np.array([r.usage_mb for r in
                               session_usage_values(read_table(spark, base, "usage_sessions")).collect()]))
    n = len(values)
    for r in jobs.approx_usage_quantiles_job(spark, base).collect():
        assert r.value in set(values)
        rank = np.searchsorted(values, r.value, side="right")
        assert (r.p - 0.01) * n <= rank <= (r.p + 0.01) * n
