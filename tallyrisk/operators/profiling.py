"""Data profiling: overviews, missing values, duplicates, distributions and
correlations. Each is one or two aggregates over the table; results are
small tables built from the aggregate rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk.functions.usage import INPUT, OUTPUT, mb
from tallyrisk.operators.profiles import CONTENT_COLUMNS
from tallyrisk.operators.quantiles import exact_quantiles

QUANTILE_LEVELS = (0.5, 0.75, 0.9, 0.95, 0.99)


def describe_columns(spark: SparkSession, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per column."""
    cols = list(cols)
    agg = df.agg(
        *[F.avg(c).alias(f"mean{i}") for i, c in enumerate(cols)],
        *[F.stddev_samp(c).alias(f"sd{i}") for i, c in enumerate(cols)],
    ).first()
    qs = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    rows = []
    for i, c in enumerate(cols):
        q = qs[c]
        n = q["count"]
        rows.append((c, n, agg[f"mean{i}"] if n else None, agg[f"sd{i}"] if n > 1 else None,
                     None if n == 0 else float(q["min"]), q[0.25], q[0.5], q[0.75],
                     None if n == 0 else float(q["max"])))
    return spark.createDataFrame(rows, "feature string, count long, mean double, stddev double, min double, "
                                       "q25 double, q50 double, q75 double, max double")


def usage_quantiles(spark: SparkSession, df: DataFrame, col: str = "total_usage_mb",
                    probs: Sequence[float] = QUANTILE_LEVELS) -> DataFrame:
    """Exact linearly interpolated quantiles of ``col`` at ``probs``."""
    q = exact_quantiles(df, [col], list(probs))[col]
    return spark.createDataFrame([(float(p), q[p]) for p in probs], "p double, value double")


def histogram(spark: SparkSession, df: DataFrame, col: str = "total_usage_mb", bins: int = 50) -> DataFrame:
    """Equal-width bin counts; the last bin is closed. A constant column is
    widened to [v - 0.5, v + 0.5]. Empty bins are included."""
    b = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    lo, hi = b["lo"], b["hi"]
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, count long")
    lo, hi = float(lo), float(hi)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    idx = F.least(F.floor((F.col(col) - F.lit(lo)) / F.lit(w)).cast("int"), F.lit(bins - 1))
    counts = df.where(F.col(col).isNotNull()).groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    edges = spark.range(bins).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + F.col("id").cast("double") * F.lit(w)).alias("lower"),
        (F.lit(lo) + (F.col("id") + 1).cast("double") * F.lit(w)).alias("upper"),
    )
    return edges.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    ).orderBy("bin")


def box_stats(spark: SparkSession, df: DataFrame, col: str = "total_usage_mb") -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outlier count."""
    q = exact_quantiles(df, [col], [0.25, 0.5, 0.75])[col]
    schema = "q1 double, median double, q3 double, whisker_low double, whisker_high double, outliers long"
    if q["count"] == 0:
        return spark.createDataFrame([(None, None, None, None, None, 0)], schema)
    q1, med, q3 = q[0.25], q[0.5], q[0.75]
    iqr = q3 - q1
    lo_f, hi_f = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    x = F.col(col)
    r = df.agg(F.min(F.when(x >= F.lit(lo_f), x)).alias("wl"), F.max(F.when(x <= F.lit(hi_f), x)).alias("wh")).first()
    wl, wh = r["wl"], r["wh"]
    out = df.agg(F.count_if((x < F.lit(wl)) | (x > F.lit(wh))).alias("o")).first()["o"]
    return spark.createDataFrame([(q1, med, q3, wl, wh, int(out))], schema)


def feature_correlation(spark: SparkSession, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise complete rows;
    null with fewer than two rows or a constant column, never an error."""
    cols = list(cols)
    exprs = []
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
            exprs += [
                F.covar_samp(xa, xb).alias(f"c{i}_{j}"),
                F.stddev_samp(xa).alias(f"sa{i}_{j}"),
                F.stddev_samp(xb).alias(f"sb{i}_{j}"),
            ]
            pairs.append((i, j))
    row = df.agg(*exprs).first()
    vals = {}
    for i, j in pairs:
        c, sa, sb = row[f"c{i}_{j}"], row[f"sa{i}_{j}"], row[f"sb{i}_{j}"]
        v = None
        if c is not None and sa and sb:
            v = c / (sa * sb)
            if i == j:
                v = 1.0
        vals[(i, j)] = vals[(j, i)] = v
    rows = [(a, b, vals[(i, j)]) for i, a in enumerate(cols) for j, b in enumerate(cols)]
    return spark.createDataFrame(rows, "feature_a string, feature_b string, corr double")


def approx_quantiles(spark: SparkSession, df: DataFrame, col: str, probs: Sequence[float] = QUANTILE_LEVELS,
                     accuracy: int = 10000) -> DataFrame:
    """One-pass approximate quantiles (rank error at most n / accuracy); each
    returned value is one of the column's values."""
    vals = df.agg(F.percentile_approx(col, list(probs), accuracy).alias("q")).first()["q"]
    vals = vals or [None] * len(probs)
    return spark.createDataFrame([(float(p), v) for p, v in zip(probs, vals)], "p double, value double")


def session_usage_values(sessions: DataFrame) -> DataFrame:
    """Per-session notebook usage where both counters are non-null (repeats kept)."""
    both = F.col(INPUT).isNotNull() & F.col(OUTPUT).isNotNull()
    return sessions.where(both).select((mb(F.col(INPUT)) + mb(F.col(OUTPUT))).alias("usage_mb"))


def approx_iqr_limits(spark: SparkSession, profiles: DataFrame, features: Sequence[str], k: float = 1.5,
                      accuracy: int = 10000) -> DataFrame:
    """Interquartile fences from one bounded approximate-quantile pass per feature."""
    row = profiles.agg(*[F.percentile_approx(f, [0.25, 0.75], accuracy).alias(f"q{i}")
                         for i, f in enumerate(features)]).first()
    out = []
    for i, f in enumerate(features):
        q = row[f"q{i}"]
        if not q:
            out.append((f, None, None, None, None))
            continue
        q1, q3 = float(q[0]), float(q[1])
        out.append((f, q1, q3, q3 - q1, q3 + k * (q3 - q1)))
    return spark.createDataFrame(out, "feature string, q1 double, q3 double, iqr double, upper_limit double")


def approx_distinct_subscribers(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day of opening: estimated distinct subscribers (HyperLogLog++, relative
    standard deviation ``rsd``) and the exact session count."""
    return (
        sessions.where(F.col("ymd").isNotNull())
        .groupBy("ymd")
        .agg(F.approx_count_distinct("subscriber_id", rsd).cast("long").alias("subscribers"),
             F.count(F.lit(1)).alias("sessions"))
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Type and missing-value count of every column, one row per column."""
    types = dict(df.dtypes)
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(types[c]).alias("type"), F.col(c).cast("long").alias("nulls"))
        for c in df.columns
    ])))


def duplicate_count(df: DataFrame, cols: Sequence[str]) -> int:
    """Rows beyond the first of each group equal in ``cols`` (nulls equal)."""
    return df.groupBy(*cols).count().agg(F.sum(F.col("count") - 1)).first()[0] or 0


def session_quality_report(spark: SparkSession, sessions: DataFrame) -> DataFrame:
    """One data-quality report on sessions: size, subscribers, duplicates,
    reversed sessions and per-column missing values. Nothing is removed."""
    cols = sessions.columns
    opened, closed = F.col("record_opening_time"), F.col("record_closing_time")
    row = sessions.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("subscriber_id").alias("subscribers"),
        F.count("subscriber_id").alias("with_id"),
        F.count_if(closed > opened).alias("closes_after_open"),
        F.count_if(closed < opened).alias("closes_before_open"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in cols],
    ).first()
    content = [c for c in CONTENT_COLUMNS if c in cols]
    dups = sessions.groupBy(*content).count().agg(F.sum(F.col("count") - 1).alias("d")).first()["d"] or 0
    subs = row["subscribers"]
    metrics = [
        ("rows", float(row["rows"])),
        ("subscribers", float(subs)),
        ("sessions_per_subscriber", (row["with_id"] / subs) if subs else None),
        ("duplicate_rows", float(dups)),
        ("closes_after_open", float(row["closes_after_open"])),
        ("closes_before_open", float(row["closes_before_open"])),
    ] + [(f"null_{c}", float(row[f"null_{c}"])) for c in cols]
    return spark.createDataFrame(metrics, "metric string, value double")
