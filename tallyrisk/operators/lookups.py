"""History lookups, paging and top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrisk.functions.usage import INPUT, OUTPUT, lookup_usage, mb, from_ticks4
from tallyrisk.functions.rounding import bytes_to_ticks4
from tallyrisk.operators.ranking import number_rows, rank_rows


def first_distinct(df: DataFrame, key: str, count: int) -> DataFrame:
    """The rows of the ``count`` smallest distinct ``key`` values, one row per key.

    Fetched as a top-k (each task keeps its own smallest rows, no shuffle of
    the table); repeated keys can crowd the fetch, so it is widened until it
    holds ``count`` distinct keys or the whole input.
    """
    fetch = count + max(16, count // 10)
    while True:
        top = df.orderBy(key).limit(fetch).persist()
        raw = top.count()
        distinct = top.dropDuplicates([key])
        if raw < fetch or distinct.count() >= count:
            return distinct.orderBy(key).limit(count)
        top.unpersist()
        fetch *= 2


def page_sessions(sessions: DataFrame, subscriber: str | None = None, skip: int = 0,
                  limit: int | None = None) -> DataFrame:
    """One subscriber's sessions (null or empty: all) in record-id order, rows
    sharing a record id once, positions ``skip + 1`` to ``skip + limit``;
    ``rank`` is the 1-based position after skipping."""
    if skip < 0 or (limit is not None and limit < 1):
        raise ValueError("skip must be >= 0 and limit >= 1")
    df = sessions
    if subscriber:
        df = df.where(F.col("subscriber_id") == F.lit(subscriber))
    df = df.select("record_id", "subscriber_id", "record_opening_time",
                   "cc_total_octets_bytes", "cc_input_octets_bytes", "cc_output_octets_bytes")
    if limit is not None:
        top = first_distinct(df, "record_id", skip + limit)
        ranked = top.withColumn("_pos", F.row_number().over(Window.orderBy("record_id")))
    else:
        ranked = rank_rows(df.dropDuplicates(["record_id"]), [], [("record_id", True)], None, "_pos")
    out = ranked.where(F.col("_pos") > F.lit(skip)).withColumn("rank", (F.col("_pos") - F.lit(skip)).cast("long"))
    return out.select("rank", "record_id", "subscriber_id", "record_opening_time",
                      "cc_total_octets_bytes", "cc_input_octets_bytes", "cc_output_octets_bytes")


def recent_sessions(sessions: DataFrame, n: int = 10, ids: Sequence[str] | None = None) -> DataFrame:
    """Each subscriber's ``n`` sessions with the highest record id (0: all),
    rows sharing a record id once, with lookup-style usage in MB."""
    df = sessions.where(F.col("subscriber_id").isNotNull())
    if ids is not None:
        df = df.where(F.col("subscriber_id").isin(list(ids)))
    if n:
        # Copies of a record share its id and subscriber, so a dense rank over the
        # id counts them once; Spark limits the ranks per group before the shuffle,
        # and copies are dropped only from the small ranked result.
        w = Window.partitionBy("subscriber_id").orderBy(F.desc("record_id"))
        ranked = df.withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= F.lit(n)) \
            .dropDuplicates(["subscriber_id", "record_id"])
    else:
        ranked = rank_rows(df.dropDuplicates(["record_id"]), ["subscriber_id"], [("record_id", False)], None)
    zin = F.coalesce(F.col(INPUT), F.lit(0).cast("long"))
    zout = F.coalesce(F.col(OUTPUT), F.lit(0).cast("long"))
    return ranked.select(
        "subscriber_id",
        F.col("rank").cast("int"),
        "record_id",
        "record_opening_time",
        from_ticks4(bytes_to_ticks4(zin)).alias("download_mb"),
        from_ticks4(bytes_to_ticks4(zout)).alias("upload_mb"),
        lookup_usage().alias("usage_mb"),
    )


def prediction_history(log: DataFrame, n: int = 10, ids: Sequence[str] | None = None) -> DataFrame:
    """Each subscriber's ``n`` latest predictions (0: all), ties by higher id."""
    df = log.where(F.col("subscriber_id").isNotNull())
    if ids is not None:
        df = df.where(F.col("subscriber_id").isin(list(ids)))
    ranked = rank_rows(df, ["subscriber_id"], [("created_at", False), ("prediction_id", False)], n or None)
    return ranked.select("subscriber_id", F.col("rank").cast("int"), "prediction_id", "created_at",
                         "decision", "final_score", "triggered_rules")


def recent_predictions(log: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest predictions overall, ties by higher id."""
    top = log.orderBy(F.desc("created_at"), F.desc("prediction_id")).limit(n)
    w = Window.orderBy(F.desc("created_at"), F.desc("prediction_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "prediction_id", "subscriber_id",
                      "created_at", "decision", "final_score")


def top_subscribers(sessions: DataFrame, n: int = 10) -> DataFrame:
    """Subscribers with the largest total notebook usage (no duplicate removal);
    ties by subscriber id."""
    both = F.col(INPUT).isNotNull() & F.col(OUTPUT).isNotNull()
    totals = (
        sessions.where(F.col("subscriber_id").isNotNull())
        .groupBy("subscriber_id")
        .agg(F.sum(F.when(both, F.col(INPUT) + F.col(OUTPUT))).alias("b"))
        .select("subscriber_id", F.coalesce(mb(F.col("b")), F.lit(0.0)).alias("total_usage_mb"))
    )
    top = totals.orderBy(F.desc("total_usage_mb"), "subscriber_id").limit(n)
    w = Window.orderBy(F.desc("total_usage_mb"), "subscriber_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "subscriber_id", "total_usage_mb")


def rank_anomalies(log: DataFrame, run=None, n: int | None = 20) -> DataFrame:
    """One run's rows from strangest to least strange: raw score ascending, ml
    score descending (nulls last), then prediction id."""
    from tallyrisk.operators.summaries import latest_run
    rows = latest_run(log) if run is None else log.where(F.col("created_at") == F.lit(run))
    order = [F.col("raw_score").asc_nulls_last(), F.col("ml_score").desc_nulls_last(), F.col("prediction_id").asc()]
    top = rows.orderBy(*order)
    if n is not None:
        top = top.limit(n)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    else:
        ranked = rank_rows(rows, [], [("raw_score", True), ("ml_score", False), ("prediction_id", True)], None)
    return ranked.select(F.col("rank").cast("int"), "prediction_id", "subscriber_id", "raw_score", "ml_score",
                         "label")


def subscriber_lookup(sessions: DataFrame, log: DataFrame, ids: Sequence[str], n: int = 10) -> DataFrame:
    """Latest sessions by record id and latest predictions by time of the listed
    subscribers, side by side as one row per item."""
    s = recent_sessions(sessions, n, ids).select(
        "subscriber_id", F.lit("session").alias("source"), "rank", F.col("record_id").alias("item_id"),
        F.col("record_opening_time").alias("at"), "usage_mb",
        F.lit(None).cast("string").alias("decision"), F.lit(None).cast("double").alias("final_score"))
    p = prediction_history(log, n, ids).select(
        "subscriber_id", F.lit("prediction").alias("source"), "rank", F.col("prediction_id").alias("item_id"),
        F.col("created_at").alias("at"), F.lit(None).cast("double").alias("usage_mb"), "decision", "final_score")
    return s.unionByName(p)


#: Rows that one task compares with their predecessors.
STRETCH = 100_000


def decision_changes(log: DataFrame) -> DataFrame:
    """Every logged prediction whose decision differs from the same subscriber's one before it.

    Rows without a decision and those of missing subscribers don't count. All
    rows are put in order of subscriber and time and cut into stretches of equal
    length, each beginning with the last row of the one before. So a subscriber
    with very many predictions is spread over many tasks.
    """
    rows = log.where(F.col("decision").isNotNull() & (F.col("subscriber_id") != "UNKNOWN")).select(
        "prediction_id", "subscriber_id", "decision", "created_at")
    numbered = number_rows(rows, F.asc("subscriber_id"), F.asc("created_at"), F.asc("prediction_id"), into="_at")
    own = F.floor(F.col("_at") / STRETCH)
    stretches = F.when(F.col("_at") % STRETCH == STRETCH - 1, F.array(own, own + 1)).otherwise(F.array(own))
    before = F.lag(F.struct("subscriber_id", "decision", "created_at")).over(Window.partitionBy("_stretch").orderBy("_at"))
    return numbered.withColumn("_stretch", F.explode(stretches)).withColumn("_before", before).where(
        (F.col("_before.subscriber_id") == F.col("subscriber_id")) & (F.col("_before.decision") != F.col("decision"))).select(
        "prediction_id", "subscriber_id", F.col("_before.decision").alias("previous_decision"), "decision",
        F.col("_before.created_at").alias("previous_at"), F.col("created_at").alias("changed_at"))
