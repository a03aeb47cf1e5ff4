"""Scoring runs: the serving model, profile scoring and the period, batch,
incremental and stored-profile jobs built on them.

A scoring run is: pruned session scan -> one partial/final aggregate per
subscriber (the only shuffle) -> rule projection -> standardise -> Arrow
isolation scoring -> ensemble projection. The scored rows are written once
as the run's output and every summary reads that output, so nothing is
computed twice and the lineage is cut at the write.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk.config import cut_lineage, new_run_id
from tallyrisk.functions.parsing import utc_time
from tallyrisk.functions.rounding import r4
from tallyrisk.functions.usage import INPUT, OUTPUT, TOTAL
from tallyrisk.operators import summaries
from tallyrisk.operators.detectors import isolation_forest as iforest
from tallyrisk.operators.detectors.standardize import feature_columns, fit_scaler, transform
from tallyrisk.operators.ensemble import decision, final_raw, final_score
from tallyrisk.operators.profiles import profiles_from_partials, running_partials, serving_profiles, usable_key
from tallyrisk.operators.ranking import rank_rows
from tallyrisk.operators.rules import SHIPPED_RULES, RuleSet, profile_payload, score_rules
from tallyrisk.sources.imports import stage_import
from tallyrisk.sources.schemas import PROFILE_FEATURES
from tallyrisk.sources.stores import Store, stamp_predictions, upsert_profiles

SCORED_COLUMNS = (
    "rule_score", "triggered_rules", "ml_score", "fraud_score", "raw_score", "label",
    "final_score", "decision", "is_fraud", "model_version",
)


def train_serving_model(spark: SparkSession, sessions: DataFrame, trees: int = 200, max_samples: int = 256,
                        contamination: float = 0.01, seed: int = 42) -> tuple[iforest.IsolationModel, DataFrame]:
    """Fit the serving anomaly model on the serving profiles of ``sessions``.

    Returns the model (scaler, forest, cut-off, score bounds) and the scored
    training profiles (subscriber_id, z, raw_score), persisted.
    """
    return train_model_on_profiles(spark, serving_profiles(sessions), trees, max_samples, contamination, seed)


def train_model_on_profiles(spark: SparkSession, profiles: DataFrame, trees: int = 200, max_samples: int = 256,
                            contamination: float = 0.01, seed: int = 42) -> tuple[iforest.IsolationModel, DataFrame]:
    """Fit the serving anomaly model on profile rows (scoring fallbacks apply)."""
    feats = profiles.select("subscriber_id", F.array(*feature_columns(profiles)).alias("x"))
    feats = feats.persist()
    scaler = fit_scaler(feats)
    z = cut_lineage(transform(feats, scaler).select("subscriber_id", "z"))
    model, scored = iforest.fit_isolation_model(spark, z, scaler, trees=trees, max_samples=max_samples,
                                                contamination=contamination, seed=seed)
    return model, scored


def score_profiles(spark: SparkSession, profiles: DataFrame, model: iforest.IsolationModel,
                   rule_set: RuleSet = SHIPPED_RULES) -> DataFrame:
    """Score profile rows by rules and the anomaly model and decide.

    Keeps the input columns and adds rule_score, triggered_rules, ml_score,
    fraud_score (= ml_score), raw_score, label, final_score, decision,
    is_fraud and model_version; scores are rounded to 4 places, the decision
    is taken on the unrounded final score.
    """
    base_cols = profiles.columns
    df = profile_payload(profiles)
    df = score_rules(df, rule_set)
    df = df.withColumn("x", F.array(
        F.col("p_download"), F.col("p_upload"), F.col("p_total"), F.col("p_avg"), F.col("p_max"),
        F.col("p_sessions").cast("double"),
    ))
    df = transform(df, model.scaler)
    df = df.select(*base_cols, "rule_raw", "triggered_rules", "hard_block", "z")
    df = iforest.raw_scores(spark, df, model.forest())
    df = iforest.with_isolation_scores(df, model)
    fin = final_raw(F.col("rule_raw"), F.col("ml_raw"))
    dec = decision(fin, F.col("hard_block"))
    return df.select(
        *base_cols,
        r4(F.col("rule_raw")).alias("rule_score"),
        F.col("triggered_rules"),
        r4(F.col("ml_raw")).alias("ml_score"),
        r4(F.col("ml_raw")).alias("fraud_score"),
        r4(F.col("raw_score")).alias("raw_score"),
        F.col("label").cast("int").alias("label"),
        final_score(fin, F.col("hard_block")).alias("final_score"),
        dec.alias("decision"),
        (dec != F.lit("ALLOW")).alias("is_fraud"),
        F.lit(model.version).alias("model_version"),
    )


def prediction_rows(scored: DataFrame, document_id: str | None = None, *keep: str) -> DataFrame:
    """The prediction-log projection of scored rows, with the columns to ``keep``."""
    return scored.select(
        F.lit(document_id).cast("string").alias("document_id"), "subscriber_id", "is_fraud", "label",
        "rule_score", "fraud_score", "ml_score", "raw_score", "final_score", "decision",
        "triggered_rules", "model_version", *keep,
    )


@dataclass
class RunResult:
    """Outputs of one scoring run; ``scored`` is read back from its written copy."""
    run_id: str
    created_at: dt.datetime
    scored: DataFrame
    predictions: DataFrame
    profile_store: str | None = None
    summaries: dict[str, DataFrame] = field(default_factory=dict)


def _persist_run(spark: SparkSession, store: Store, run_id: str, scored: DataFrame) -> DataFrame:
    path = store.write_run("scored_runs", scored, run_id)
    return spark.read.parquet(path)


def _store_outputs(spark: SparkSession, store: Store, current_profiles: DataFrame | None, scored: DataFrame,
                   run_id: str, created_at: dt.datetime, period=None) -> tuple[DataFrame, str | None]:
    snapshot = None
    if current_profiles is not None:
        base = store.read_current("profile_store", current_profiles)
        new_store = upsert_profiles(base, scored.select("subscriber_id", *PROFILE_FEATURES))
        snapshot = store.write_snapshot("profile_store", new_store, run_id)
    preds = stamp_predictions(prediction_rows(scored), created_at, run_id, period)
    path = store.write_run("prediction_log", preds, run_id)
    return spark.read.parquet(path), snapshot


def score_period(spark: SparkSession, sessions: DataFrame, start: dt.datetime, end: dt.datetime,
                 model: iforest.IsolationModel, store: Store, profile_store: DataFrame | None = None,
                 rule_set: RuleSet = SHIPPED_RULES, created_at: dt.datetime | None = None,
                 period_profiles: DataFrame | None = None) -> RunResult:
    """Profile every subscriber from the sessions opening in [start, end] (both
    inclusive), score, store and summarise. ``period_profiles`` may carry
    those profiles already computed (for example together with the model's
    training profiles in one aggregate).

    Writes the run's scored rows, a new profile-store snapshot (field-level
    upsert) and the run's predictions stamped with one UTC time and the
    period bounds. Summaries: the period summary by ``is_fraud``, the rule
    breakdown and display records. An empty period gives zero summaries.
    """
    run_id = new_run_id()
    created_at = created_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if period_profiles is None:
        period = sessions.where(F.col("record_opening_time").between(utc_time(start), utc_time(end)))
        period_profiles = serving_profiles(period)
    scored = score_profiles(spark, period_profiles, model, rule_set)
    scored = _persist_run(spark, store, run_id, scored)
    preds, snapshot = _store_outputs(spark, store, profile_store, scored, run_id, created_at, (start, end))
    result = RunResult(run_id, created_at, scored, preds, snapshot)
    result.summaries = {
        "period_summary": summaries.period_summary(preds),
        "rule_breakdown": summaries.rule_breakdown(preds),
        "records": summaries.prediction_records(preds),
    }
    return result


def select_page(sessions: DataFrame, subscriber: str | None = None, skip: int = 0,
                limit: int | None = None) -> DataFrame:
    """Sessions of one subscriber (null or empty: all) by record id, one row per
    record id, cut by ``skip`` and ``limit`` before any profiling."""
    if skip < 0 or (limit is not None and limit < 1):
        raise ValueError("skip must be >= 0 and limit >= 1")
    df = sessions
    if subscriber:
        df = df.where(F.col("subscriber_id") == F.lit(subscriber))
    if limit is None:
        df = df.dropDuplicates(["record_id"])
        if skip == 0:
            return df
        return rank_rows(df, [], [("record_id", True)], None, "_at").where(F.col("_at") > F.lit(skip)).drop("_at")
    from tallyrisk.operators.lookups import first_distinct
    return first_distinct(df, "record_id", skip + limit).orderBy("record_id").offset(skip)


def score_batch(spark: SparkSession, sessions: DataFrame, model: iforest.IsolationModel, store: Store,
                profile_store: DataFrame | None = None, subscriber: str | None = None, skip: int = 0,
                limit: int | None = None, rule_set: RuleSet = SHIPPED_RULES,
                created_at: dt.datetime | None = None) -> RunResult:
    """Score stored sessions page by page: the page is cut from sessions ordered
    by record id, then profiled, scored, stored and summarised. Rows without a
    usable subscriber id are dropped; if none is left the result is empty."""
    run_id = new_run_id()
    created_at = created_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    page = select_page(sessions, subscriber, skip, limit).where(usable_key())
    scored = _persist_run(spark, store, run_id, score_profiles(spark, serving_profiles(page), model, rule_set))
    preds, snapshot = _store_outputs(spark, store, profile_store, scored, run_id, created_at)
    result = RunResult(run_id, created_at, scored, preds, snapshot)
    summary = summaries.batch_summary(preds)
    result.summaries = {
        "batch_summary": summary.withColumn("matched_count", F.lit(scored.count()).cast("long")),
    }
    return result


def score_profile_store(spark: SparkSession, profiles: DataFrame, model: iforest.IsolationModel,
                        rule_set: RuleSet = SHIPPED_RULES) -> DataFrame:
    """Score ready-made stored profiles directly (no rebuild from sessions)."""
    return score_profiles(spark, profiles.select("subscriber_id", *PROFILE_FEATURES), model, rule_set)


def score_incremental(spark: SparkSession, sessions: DataFrame, log: DataFrame, model: iforest.IsolationModel,
                      store: Store, profile_store: DataFrame | None = None, rule_set: RuleSet = SHIPPED_RULES,
                      created_at: dt.datetime | None = None) -> RunResult:
    """Re-score, over their whole history, only subscribers with sessions not
    processed yet, and record every new record id as processed.

    Processed ids are the decimal ``document_id`` values of ``log`` plus the
    store's ledger of committed runs. The run's profiles, predictions and ledger
    rows are written under one run id and become visible together when the run
    is committed, so a failed run is simply run again: it neither loses nor
    double-counts sessions. An immediate second run finds nothing new.
    """
    from tallyrisk.operators.incremental import affected_subscribers, unscored_sessions

    run_id = new_run_id()
    created_at = created_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    ledger = store.read_committed("ledger")
    new = unscored_sessions(sessions, log, ledger).select("record_id", "subscriber_id").distinct()
    store.write_run("ledger_pending", new, run_id)
    pending = spark.read.parquet(f"{store.path('ledger_pending')}/run_id={run_id}")
    # Profiles are aggregated before the join, so a busy subscriber's sessions never meet in one task.
    profiles = serving_profiles(sessions).join(affected_subscribers(pending), "subscriber_id", "left_semi")
    scored = _persist_run(spark, store, run_id, score_profiles(spark, profiles, model, rule_set))
    snapshot = None
    if profile_store is not None:
        base = store.read_current("profile_store", profile_store)
        snapshot = store.write_snapshot("profile_store",
                                        upsert_profiles(base, scored.select("subscriber_id", *PROFILE_FEATURES)),
                                        run_id, pending=True)
    preds = stamp_predictions(prediction_rows(scored), created_at, run_id)
    store.write_run("prediction_log", preds, run_id)
    store.write_run("ledger", pending.select("record_id").distinct(), run_id)
    store.commit(run_id)
    preds = spark.read.parquet(f"{store.path('prediction_log')}/run_id={run_id}")
    return RunResult(run_id, created_at, scored, preds, snapshot)


def import_and_score(spark: SparkSession, raw: DataFrame, sessions: DataFrame, model: iforest.IsolationModel,
                     store: Store, profile_store: DataFrame | None = None, rule_set: RuleSet = SHIPPED_RULES,
                     created_at: dt.datetime | None = None) -> RunResult:
    """Import raw export lines and re-score every subscriber that they touch over its whole history.

    Accepted lines join the store's imported sessions, rejected ones its
    quarantine. A touched subscriber's profile covers its rows in ``sessions``
    and all its imported lines. ``scored`` carries ``new_sessions``, the lines
    that this run added.

    Lines, profiles and predictions become visible together, when the run is
    committed. A run that stops halfway leaves nothing visible and is simply run
    again; a second run over the same lines finds none that are new.
    """
    run_id = new_run_id()
    created_at = created_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    before = store.read_committed("imported_sessions")
    stage_import(raw, store, run_id)
    added = spark.read.parquet(f"{store.path('imported_sessions')}/run_id={run_id}")
    counters = ["subscriber_id", TOTAL, INPUT, OUTPUT]
    everything = sessions.select(*counters).unionByName(added.select(*counters))
    if before is not None:
        everything = everything.unionByName(before.select(*counters))
    touched = added.where(usable_key()).groupBy("subscriber_id").agg(F.count(F.lit(1)).alias("new_sessions"))
    # Profiles are aggregated before the join, so a busy subscriber's sessions never meet in one task.
    profiles = serving_profiles(everything).join(touched, "subscriber_id")
    scored = _persist_run(spark, store, run_id, score_profiles(spark, profiles, model, rule_set))
    snapshot = None
    if profile_store is not None:
        base = store.read_current("profile_store", profile_store)
        updated = upsert_profiles(base, scored.select("subscriber_id", *PROFILE_FEATURES))
        snapshot = store.write_snapshot("profile_store", updated, run_id, pending=True)
    path = store.write_run("prediction_log", stamp_predictions(prediction_rows(scored), created_at, run_id), run_id)
    store.commit(run_id)
    return RunResult(run_id, created_at, scored, spark.read.parquet(path), snapshot)


def backfill_daily_scores(spark: SparkSession, sessions: DataFrame, model: iforest.IsolationModel, store: Store,
                          rule_set: RuleSet = SHIPPED_RULES) -> RunResult:
    """Score each subscriber on every day on which sessions of it were loaded, from all that was loaded by then.

    ``scored`` has one row per subscriber and ``load_day``. The day's predictions
    carry the end of that day as their time. Sessions without a load date count
    on no day.
    """
    run_id = new_run_id()
    state = running_partials(sessions, F.to_date("load_date"))
    profiles = profiles_from_partials(state, "day", "new_sessions").withColumnRenamed("day", "load_day")
    scored = _persist_run(spark, store, run_id, score_profiles(spark, profiles, model, rule_set))
    day_end = F.date_add("load_day", 1).cast("timestamp_ntz")
    preds = stamp_predictions(prediction_rows(scored, None, "load_day"), day_end, run_id).drop("load_day")
    path = store.write_run("prediction_log", preds, run_id)
    return RunResult(run_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), scored, spark.read.parquet(path))
