"""Summaries, display records and reports over predictions.

All are single aggregates (or projections) over the prediction log. Means
of 4-place scores are taken over whole numbers of 1e-4 (BIGINT sums), so
they do not depend on the order rows are added in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyrisk.functions.parsing import utc_time
from tallyrisk.functions.rounding import r2, r4, ticks4


def in_range(log: DataFrame, start=None, end=None, col: str = "created_at") -> DataFrame:
    """Rows whose ``col`` lies in [start, end], both inclusive; None leaves a side open."""
    if start is not None:
        log = log.where(F.col(col) >= utc_time(start))
    if end is not None:
        log = log.where(F.col(col) <= utc_time(end))
    return log


def mean4(col: Column) -> Column:
    """``r4`` of the mean of 4-place values, summed exactly; 0 when there are no rows."""
    total = F.sum(ticks4(col))
    n = F.count(F.lit(1))
    return F.coalesce(r4(F.try_divide(total.cast("double") / F.lit(10000.0), n.cast("double"))), F.lit(0.0))


def share(part: Column, total: Column) -> Column:
    """``r2(part / total * 100)``, 0 when ``total`` is 0."""
    return F.coalesce(r2(F.try_divide(part.cast("double"), total.cast("double")) * F.lit(100.0)), F.lit(0.0))


def batch_fraud() -> Column:
    """Fraud for batch summaries: ``is_fraud``, or ``label = 1`` where it is null."""
    return F.coalesce(F.col("is_fraud"), F.col("label") == F.lit(1), F.lit(False))


def batch_summary(preds: DataFrame) -> DataFrame:
    """Record, fraud and not-fraud counts and the rounded mean scores; no rows give zeros.

    The anomaly mean takes ``fraud_score``, or ``ml_score`` where that is 0
    or null, and 0 where both are null.
    """
    ml = F.when(F.coalesce(F.col("fraud_score"), F.lit(0.0)) == F.lit(0.0),
                F.coalesce(F.col("ml_score"), F.col("fraud_score"), F.lit(0.0))).otherwise(F.col("fraud_score"))
    agg = preds.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(batch_fraud()).alias("fraud_count"),
        mean4(F.col("rule_score")).alias("average_rule_score"),
        mean4(ml).alias("average_ml"),
        mean4(F.col("final_score")).alias("average_final_score"),
    )
    return agg.select(
        F.col("total_records").cast("long"),
        F.col("fraud_count").cast("long"),
        (F.col("total_records") - F.col("fraud_count")).cast("long").alias("normal_count"),
        (F.col("total_records") - F.col("fraud_count")).cast("long").alias("not_fraud_count"),
        "average_rule_score",
        F.col("average_ml").alias("average_fraud_score"),
        F.col("average_ml").alias("average_ml_score"),
        "average_final_score",
    )


def latest_run(log: DataFrame) -> DataFrame:
    """Rows of the newest run (the latest ``created_at``), as a scalar subquery."""
    return log.where(F.col("created_at") == log.select(F.max("created_at")).scalar())


def period_summary(log: DataFrame, run=None) -> DataFrame:
    """Subscribers of one run split by ``is_fraud`` (null is normal), with shares.

    ``run`` is a ``created_at`` value; by default the latest run. A run with
    no rows gives zeros.
    """
    rows = latest_run(log) if run is None else log.where(F.col("created_at") == utc_time(run))
    agg = rows.agg(
        F.min("period_start").alias("start_time"),
        F.max("period_end").alias("end_time"),
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.coalesce(F.col("is_fraud"), F.lit(False))).alias("fraud_count"),
    )
    normal = F.col("total_records") - F.col("fraud_count")
    return agg.select(
        F.col("start_time").cast("timestamp_ntz"),
        F.col("end_time").cast("timestamp_ntz"),
        F.col("total_records").cast("long"),
        F.col("fraud_count").cast("long"),
        normal.cast("long").alias("normal_count"),
        share(F.col("fraud_count"), F.col("total_records")).alias("fraud_percentage"),
        share(normal, F.col("total_records")).alias("normal_percentage"),
    )


def rule_breakdown(log: DataFrame, start=None, end=None, fraud: Column | None = None) -> DataFrame:
    """Per fired rule: firings, firings judged fraud and their share; most fired first.

    Each listed name is one firing; unfired rules are absent. ``fraud``
    defaults to ``is_fraud`` (null is not fraud).
    """
    fraud = F.coalesce(F.col("is_fraud"), F.lit(False)) if fraud is None else F.coalesce(fraud, F.lit(False))
    fired = in_range(log, start, end).select(F.explode("triggered_rules").alias("rule"), fraud.alias("_f"))
    agg = fired.groupBy("rule").agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("_f")).alias("fraud_count"))
    return agg.select(
        "rule",
        F.col("total").cast("long"),
        F.col("fraud_count").cast("long"),
        share(F.col("fraud_count"), F.col("total")).alias("fraud_percentage"),
    ).orderBy(F.desc("total"), "rule")


def stored_stats(log: DataFrame, start=None, end=None) -> dict[str, DataFrame]:
    """Statistics of stored predictions in a creation-time range, fraud judged by
    the anomaly model's own ``label``: summary, records newest first, rules."""
    rows = in_range(log, start, end)
    label_fraud = F.col("label") == F.lit(1)
    agg = rows.agg(F.count(F.lit(1)).alias("total_records"), F.count_if(label_fraud).alias("fraud_count"))
    normal = F.col("total_records") - F.col("fraud_count")
    summary = agg.select(
        F.col("total_records").cast("long"),
        F.col("fraud_count").cast("long"),
        normal.cast("long").alias("normal_count"),
        share(F.col("fraud_count"), F.col("total_records")).alias("fraud_percentage"),
        share(normal, F.col("total_records")).alias("normal_percentage"),
    )
    records = prediction_records(rows).orderBy(F.desc("created_at"), F.desc("prediction_id"))
    return {"summary": summary, "records": records, "rules": rule_breakdown(rows, fraud=label_fraud)}


def prediction_records(log: DataFrame) -> DataFrame:
    """Display records with defaults for missing fields."""
    decision = F.col("decision")
    is_fraud = F.coalesce(
        F.col("is_fraud"),
        F.coalesce(F.col("label") == F.lit(1), F.lit(False)) | F.coalesce(decision != F.lit("ALLOW"), F.lit(True)),
    )
    empty = F.array().cast(T.ArrayType(T.StringType()))
    return log.select(
        "prediction_id",
        F.coalesce(F.col("subscriber_id"), F.lit("UNKNOWN")).alias("subscriber_id"),
        is_fraud.alias("is_fraud"),
        F.coalesce(F.col("label"), F.lit(0)).cast("int").alias("label"),
        F.coalesce(decision, F.lit("ALLOW")).alias("decision"),
        F.coalesce(F.col("final_score"), F.lit(0.0)).alias("final_score"),
        F.coalesce(F.col("rule_score"), F.lit(0.0)).alias("rule_score"),
        F.coalesce(F.col("fraud_score"), F.lit(0.0)).alias("fraud_score"),
        F.coalesce(F.col("ml_score"), F.col("fraud_score"), F.lit(0.0)).alias("ml_score"),
        F.coalesce(F.col("raw_score"), F.lit(0.0)).alias("raw_score"),
        F.coalesce(F.col("triggered_rules"), empty).alias("triggered_rules"),
        F.col("created_at"),
    )


def score_text(col: Column) -> Column:
    """A score with exactly four decimals (halves to even); null shows 0.0000."""
    return F.format_string("%.4f", r4(F.coalesce(col, F.lit(0.0))))


def report_rows(log: DataFrame, start=None, end=None) -> DataFrame:
    """Report detail rows: FRAUD / NOT FRAUD, 4-place score texts, joined rules, time text."""
    rules = F.when(F.coalesce(F.size("triggered_rules"), F.lit(0)) > 0,
                   F.array_join("triggered_rules", ", ")).otherwise(F.lit("None"))
    return in_range(log, start, end).select(
        "prediction_id",
        "subscriber_id",
        F.when(F.coalesce(F.col("is_fraud"), F.lit(False)), F.lit("FRAUD")).otherwise(F.lit("NOT FRAUD")).alias("status"),
        "decision",
        score_text(F.col("rule_score")).alias("rule_score_text"),
        score_text(F.coalesce(F.col("ml_score"), F.col("fraud_score"))).alias("ml_score_text"),
        score_text(F.col("final_score")).alias("final_score_text"),
        rules.alias("rules_text"),
        F.substring(F.col("created_at").cast("string"), 1, 19).alias("created_text"),
    )


def metric_table(log: DataFrame, start=None, end=None) -> DataFrame:
    """Five report metrics (records, fraud, normal and both shares) as rows."""
    rows = in_range(log, start, end)
    agg = rows.agg(F.count(F.lit(1)).alias("t"),
                   F.count_if(F.coalesce(F.col("is_fraud"), F.lit(False))).alias("f"))
    n = F.col("t") - F.col("f")
    return agg.select(F.inline(F.array(
        F.struct(F.lit("Total Records").alias("metric"), F.col("t").cast("double").alias("value")),
        F.struct(F.lit("Fraud Count").alias("metric"), F.col("f").cast("double").alias("value")),
        F.struct(F.lit("Normal Count").alias("metric"), n.cast("double").alias("value")),
        F.struct(F.lit("Fraud Percentage").alias("metric"), share(F.col("f"), F.col("t")).alias("value")),
        F.struct(F.lit("Normal Percentage").alias("metric"), share(n, F.col("t")).alias("value")),
    )))


def value_counts(log: DataFrame, column: str = "decision") -> DataFrame:
    """Rows per distinct non-null value of ``column`` (as text), highest first."""
    return (
        log.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), "value")
    )


def top_rules(log: DataFrame, start=None, end=None, n: int = 10) -> DataFrame:
    """The ``n`` most fired rules with a display label (``_`` shown as a space)."""
    from pyspark.sql import Window
    top = rule_breakdown(log, start, end).orderBy(F.desc("total"), "rule").limit(n)
    w = Window.orderBy(F.desc("total"), "rule")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "rule",
        F.replace(F.col("rule"), F.lit("_"), F.lit(" ")).alias("label"),
        "total",
        "fraud_percentage",
    )


def status_label(code: Column, kind: str = "binary") -> Column:
    """Detector code to 'Normal' / 'Anomaly': binary 1 / 0, sign -1 / +1, or a
    cluster id where -1 is noise. A null code gives null."""
    if kind == "binary":
        return F.when(code == 1, F.lit("Anomaly")).when(code == 0, F.lit("Normal"))
    if kind in ("sign", "cluster"):
        return F.when(code == -1, F.lit("Anomaly")).when(code.isNotNull(), F.lit("Normal"))
    raise ValueError(f"unknown code kind: {kind}")


def detector_status(log: DataFrame) -> DataFrame:
    return log.select("prediction_id", status_label(F.col("label")).alias("status"))


def normalize_scores(log: DataFrame, bounds: tuple[float, float] | None = None) -> tuple[DataFrame, tuple]:
    """0-1 fraud score ``1 - (raw - lo) / (hi - lo)`` clipped to [0, 1]; a zero
    range counts as 1. Bounds are the min and max raw score unless given."""
    if bounds is None:
        row = log.agg(F.min("raw_score").alias("lo"), F.max("raw_score").alias("hi")).first()
        bounds = (row["lo"], row["hi"])
    lo, hi = bounds
    lo = 0.0 if lo is None else float(lo)
    hi = 0.0 if hi is None else float(hi)
    rng = (hi - lo) if hi != lo else 1.0
    score = F.lit(1.0) - (F.col("raw_score") - F.lit(lo)) / F.lit(rng)
    out = log.select("prediction_id", F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)).alias("fraud_score"))
    return out, (lo, hi)
