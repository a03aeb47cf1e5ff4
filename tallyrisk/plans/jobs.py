"""Runnable jobs over a folder of the project's tables.

Each function takes a Spark session and the folder holding the tables
(``usage_sessions.parquet``, ``profile_store.parquet`` and so on) and
returns the job's main result as a DataFrame. Jobs that store results write
them under the session's store folder (see :mod:`tallyrisk.config`), each
run in its own sub-folder, so re-running a job never overwrites what
another run reads. Parameters take their documented defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk.config import checkpoint_dir, new_run_id, store_dir
from tallyrisk.functions.parsing import utc_time
from tallyrisk.functions.usage import (INPUT, OUTPUT, lookup_usage, mb, notebook_usage, offline_usage,
                                       serving_download, serving_upload, serving_usage)
from tallyrisk.operators import backtests, lookups, profiling, summaries
from tallyrisk.operators import profiles as prof
from tallyrisk.operators import rules as rl
from tallyrisk.operators.detectors import isolation_forest as iforest
from tallyrisk.operators.detectors import votes as vt
from tallyrisk.operators.detectors.dbscan import dbscan_clusters, dbscan_noise
from tallyrisk.operators.detectors.elliptic import fit_elliptic
from tallyrisk.operators.detectors.lof import fit_lof, lof_novelty
from tallyrisk.operators.detectors.ocsvm import fit_ocsvm
from tallyrisk.operators.detectors.standardize import feature_vectors, fit_scaler, transform, with_features
from tallyrisk.operators.ensemble import ensemble_decision
from tallyrisk.operators.incremental import affected_history, unscored_sessions
from tallyrisk.operators.validation import validate_profiles
from tallyrisk.plans import scoring
from tallyrisk.plans.models import current_model, publish_model
from tallyrisk.sources.exports import enrich_sessions, export_csv
from tallyrisk.sources.imports import import_sessions
from tallyrisk.sources.schemas import PROFILE_FEATURES
from tallyrisk.sources.stores import Store, replace_profiles, upsert_profiles
from tallyrisk.sources.tables import read_table

# Default scoring period: the first full week of traffic (opening times, inclusive).
DEFAULT_PERIOD = (dt.datetime(2026, 3, 9, 0, 0, 0), dt.datetime(2026, 3, 15, 23, 59, 59, 999999))
# Calibrate on the first two weeks, score the last two.
CALIBRATION_PERIOD = (dt.datetime(2026, 3, 2, 0, 0, 0), dt.datetime(2026, 3, 15, 23, 59, 59, 999999))
SCORED_PERIOD = (dt.datetime(2026, 3, 16, 0, 0, 0), dt.datetime(2026, 3, 29, 23, 59, 59, 999999))
# Shared gateway accounts, looked up side by side with an id that has no data.
LOOKUP_IDS = ("SUB_GWX0NAT1", "SUB_GWX0NAT2", "SUB_GWX0NAT3", "SUB_NOSUCHID")


def run_store(spark: SparkSession, job: str) -> Store:
    """A fresh store folder for one run of ``job``."""
    return Store(spark, f"{store_dir(spark)}/{job}/{new_run_id()}")


def _sessions(spark, base_dir):
    return read_table(spark, base_dir, "usage_sessions")


def _log(spark, base_dir):
    return read_table(spark, base_dir, "prediction_log")


def _store(spark, base_dir):
    return read_table(spark, base_dir, "profile_store")


def _rules(spark, base_dir):
    return rl.load_rule_sets(read_table(spark, base_dir, "scoring_rules"))


def _in_period(sessions: DataFrame, period) -> DataFrame:
    return sessions.where(F.col("record_opening_time").between(utc_time(period[0]), utc_time(period[1])))


# Notebook profile features described and correlated by the profiling jobs.
NOTEBOOK_FEATURES = PROFILE_FEATURES + ("upload_ratio",)

SCORE_COLUMNS = ["subscriber_id", "Number_of_sessions", "total_usage_mb", "rule_score", "triggered_rules",
                 "ml_score", "final_score", "decision", "is_fraud"]


# ------------------------------------------------------------------ sources

def read_sessions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The session table with its declared schema."""
    return _sessions(spark, base_dir)


def import_session_exports_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed session rows from raw text exports; blank subscribers quarantined."""
    raw = read_table(spark, base_dir, "raw_session_rows")
    store = run_store(spark, "import_session_exports")
    accepted = import_sessions(spark, raw, store, new_run_id())
    return accepted


def export_enriched_sessions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions with download, upload and total MB, also written as CSV."""
    enriched = enrich_sessions(_sessions(spark, base_dir))
    export_csv(enriched, f"{run_store(spark, 'export_enriched_sessions').root}/csv")
    return enriched


def upsert_profiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """New profile store after a field-level upsert of all serving profiles."""
    store = run_store(spark, "upsert_profiles")
    new = upsert_profiles(_store(spark, base_dir), prof.serving_profiles(_sessions(spark, base_dir)))
    return spark.read.parquet(store.write_snapshot("profile_store", new, new_run_id()))


def rebuild_profile_store_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """New profile store with offline profiles replacing whole rows."""
    store = run_store(spark, "rebuild_profile_store")
    new = replace_profiles(_store(spark, base_dir), prof.offline_profiles(_sessions(spark, base_dir)))
    return spark.read.parquet(store.write_snapshot("profile_store", new, new_run_id()))


# ------------------------------------------------------------------ sessions

def session_usage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-session usage under the serving, lookup, offline and notebook definitions."""
    s = _sessions(spark, base_dir)
    return s.select(
        "record_id", "subscriber_id",
        mb(F.col(INPUT)).alias("download_mb"), mb(F.col(OUTPUT)).alias("upload_mb"),
        serving_usage().alias("usage_serving"), lookup_usage().alias("usage_lookup"),
        offline_usage().alias("usage_offline"), notebook_usage().alias("usage_notebook"),
    )


def scoring_payload_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten-field scoring payload of every session with a subscriber id."""
    s = _sessions(spark, base_dir).where(F.col("subscriber_id").isNotNull())
    total = serving_usage()
    mac = F.when(F.col("mac_address").isNull() | (F.col("mac_address") == F.lit("")), F.col("subscriber_id")) \
        .otherwise(F.col("mac_address"))
    return s.select(
        "record_id", "subscriber_id",
        serving_download().alias("total_download_mb"), serving_upload().alias("total_upload_mb"),
        total.alias("total_usage_mb"), total.alias("usage_mb"), total.alias("avg_usage_mb"),
        total.alias("max_usage_mb"), F.lit(1).cast("long").alias("Number_of_sessions"),
        F.coalesce(F.hour("record_opening_time"), F.lit(0)).cast("int").alias("login_hour"),
        mac.alias("mac_address"),
    )


def dedupe_sessions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions with repeats removed: one row per group equal in every column but the record id, keeping the smallest id."""
    return prof.dedupe_sessions(_sessions(spark, base_dir))


def offline_profiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offline profiles of all sessions (unrounded, null counters as 0)."""
    return prof.offline_profiles(_sessions(spark, base_dir))


def null_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type and missing-value count of every session column."""
    return profiling.null_counts(_sessions(spark, base_dir))


def daily_usage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Notebook usage per subscriber and load date (as stored), after removing repeated sessions."""
    return prof.daily_usage(_sessions(spark, base_dir))


def session_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Session rows per subscriber after removing repeated sessions."""
    return prof.session_counts(_sessions(spark, base_dir))


def subscriber_profiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Serving profile of every subscriber from all sessions (rounded sums, count, average, maximum)."""
    return prof.serving_profiles(_sessions(spark, base_dir))


def training_profiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Notebook profile per subscriber after removing repeats, with the upload ratio; input to calibration and detectors."""
    return prof.training_profiles(_sessions(spark, base_dir))


def page_sessions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All sessions in record-id order (no subscriber filter, skip 0, no limit)."""
    return lookups.page_sessions(_sessions(spark, base_dir))


def recent_sessions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each subscriber's 10 latest sessions by record id, with lookup-style usage in MB."""
    return lookups.recent_sessions(_sessions(spark, base_dir), 10)


def top_subscribers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 subscribers with the largest total notebook usage."""
    return lookups.top_subscribers(_sessions(spark, base_dir), 10)


def unscored_sessions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Session rows whose record id no logged prediction names."""
    return unscored_sessions(_sessions(spark, base_dir), _log(spark, base_dir)).select("record_id", "subscriber_id")


def affected_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole session history of every subscriber with at least one unscored session."""
    return affected_history(_sessions(spark, base_dir), _log(spark, base_dir)).select(
        "record_id", "subscriber_id", "record_opening_time", "cc_total_octets_bytes", "cc_input_octets_bytes",
        "cc_output_octets_bytes")


def session_quality_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data-quality metrics of the session table: size, subscribers, duplicates, reversed sessions, nulls."""
    return profiling.session_quality_report(spark, _sessions(spark, base_dir))


def approx_usage_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of per-session usage in one bounded pass."""
    return profiling.approx_quantiles(spark, profiling.session_usage_values(_sessions(spark, base_dir)), "usage_mb")


def approx_distinct_subscribers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct subscribers and exact session count per day of opening."""
    return profiling.approx_distinct_subscribers(_sessions(spark, base_dir))


# ------------------------------------------------------------------ profiling

def _notebook_profiles(spark, base_dir):
    return prof.training_profiles(_sessions(spark, base_dir)).persist()


def describe_profiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles of each notebook profile feature."""
    return profiling.describe_columns(spark, _notebook_profiles(spark, base_dir), NOTEBOOK_FEATURES)


def usage_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact interpolated quantiles of subscriber total usage at the rule-picking levels."""
    return profiling.usage_quantiles(spark, _notebook_profiles(spark, base_dir))


def usage_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fifty equal-width bins of subscriber total usage, empty bins included."""
    return profiling.histogram(spark, _notebook_profiles(spark, base_dir), "total_usage_mb", 50)


def box_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of subscriber total usage."""
    return profiling.box_stats(spark, _notebook_profiles(spark, base_dir))


def feature_correlation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every pair of notebook profile features."""
    return profiling.feature_correlation(spark, _notebook_profiles(spark, base_dir), NOTEBOOK_FEATURES)


def approx_iqr_limits_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interquartile rule fences from approximate quartiles, one bounded pass per feature."""
    return profiling.approx_iqr_limits(spark, _notebook_profiles(spark, base_dir), rl.CALIBRATION_FEATURES)


# ------------------------------------------------------------------ rules

def iqr_limits_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact quartiles, interquartile range and upper fence of each rule feature."""
    return rl.iqr_limits_frame(spark, rl.iqr_limits(_notebook_profiles(spark, base_dir)))


def _flags(spark, base_dir):
    p = _notebook_profiles(spark, base_dir)
    return rl.rule_flags(p, rl.iqr_limits(p)).persist()


def rule_flags_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each subscriber's 0/1 flag per calibrated rule feature and their sum."""
    return _flags(spark, base_dir)


def rule_trigger_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscribers flagged by each calibrated rule feature and their share of all subscribers."""
    flags = _flags(spark, base_dir)
    feats = rl.CALIBRATION_FEATURES
    agg = flags.agg(F.count(F.lit(1)).alias("_n"), *[F.sum(f"flag_{f}").alias(f) for f in feats])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.coalesce(F.col(f), F.lit(0)).cast("long").alias("flagged"),
                 F.try_divide(F.coalesce(F.col(f), F.lit(0)).cast("double"), F.col("_n").cast("double")).alias("share"))
        for f in feats])))


def rule_overlap_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation between calibrated rule flags (null for a rule that never or always fires)."""
    flags = _flags(spark, base_dir)
    cols = [f"flag_{f}" for f in rl.CALIBRATION_FEATURES]
    corr = profiling.feature_correlation(spark, flags, cols)
    return corr.select(F.regexp_replace("feature_a", "^flag_", "").alias("feature_a"),
                       F.regexp_replace("feature_b", "^flag_", "").alias("feature_b"), "corr")


def calibrate_rule_set_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """IQR-fenced rule set from notebook profiles, stored with its normaliser
    and the vote rule."""
    limits = rl.iqr_limits(_notebook_profiles(spark, base_dir))
    rule_set = rl.calibrate_rules(limits)
    store = run_store(spark, "calibrate_rule_set")
    frame = rl.rule_set_frame(spark, rule_set).withColumn("minimum_detectors", F.lit(None).cast("int"))
    vote = spark.createDataFrame([(rule_set.name, rl.VOTE_RULE_NAME, "detector_votes", float(rl.VOTE_RULE_MINIMUM) - 0.5,
                                   rl.VOTE_RULE_POINTS, False, rule_set.max_raw_score, rl.VOTE_RULE_MINIMUM)],
                                 frame.schema)
    store.write_snapshot("rule_sets", frame.unionByName(vote), new_run_id())
    rows = [(f"rule_{i + 1:02d}", d["feature"], d["q1"], d["q3"], d["iqr"], d["upper_limit"], int(p))
            for i, (d, p) in enumerate(zip(limits, rl.CALIBRATION_POINTS))]
    return spark.createDataFrame(rows, "rule string, feature string, q1 double, q3 double, iqr double, "
                                       "upper_limit double, points int")


def calibrated_rule_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Limits calibrated on the first two weeks, applied to the last two."""
    s = _sessions(spark, base_dir)
    calib = prof.training_profiles(_in_period(s, CALIBRATION_PERIOD))
    rule_set = rl.calibrate_rules(rl.iqr_limits(calib))
    scored = rl.score_rules(rl.profile_payload(prof.serving_profiles(_in_period(s, SCORED_PERIOD))), rule_set)
    return scored.select("subscriber_id", "points", "rule_score", "triggered_rules")


def period_rule_violations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscribers breaking the baseline rules in the default week, and how badly."""
    rule_set = _rules(spark, base_dir)["baseline"]
    p = rl.score_rules(rl.profile_payload(prof.serving_profiles(_in_period(_sessions(spark, base_dir), DEFAULT_PERIOD))),
                       rule_set)
    return p.where(F.size("triggered_rules") > 0).select(
        "subscriber_id", "total_usage_mb", "Number_of_sessions", F.col("p_upload_ratio").alias("upload_ratio"),
        "points", "rule_score", "triggered_rules", "hard_block")


def rule_score_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored profiles scored by the baseline rule set."""
    rule_set = _rules(spark, base_dir)["baseline"]
    return rl.score_rules(rl.profile_payload(_store(spark, base_dir)), rule_set).select(
        "subscriber_id", "points", "rule_score", "triggered_rules", "hard_block")


def compare_rule_sets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored profiles scored by every stored rule set in one pass."""
    sets = list(_rules(spark, base_dir).values())
    return rl.score_rule_sets(rl.profile_payload(_store(spark, base_dir)), sets).select(
        "subscriber_id", "rule_set", "points", "rule_score", "triggered_rules", "hard_block")


def upload_ratios_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upload-to-download ratio of every stored profile, as the upload rule tests it."""
    p = _store(spark, base_dir)
    dl = F.coalesce(F.col("total_download_mb"), F.lit(0.0))
    ul = F.coalesce(F.col("total_upload_mb"), F.lit(0.0))
    return p.select("subscriber_id", F.try_divide(ul, dl + F.lit(1.0)).alias("upload_ratio"))


def consensus_rule_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baseline rules plus the vote rule (3 or more detectors, 20 points),
    switched on, over the serving profiles of all sessions."""
    s = _sessions(spark, base_dir)
    base = _rules(spark, base_dir)["baseline"]
    votes = vt.detector_votes(vt.run_detectors(spark, s).flags)
    vote_rule = rl.Rule(rl.VOTE_RULE_NAME, "detector_votes", rl.VOTE_RULE_MINIMUM - 0.5, rl.VOTE_RULE_POINTS)
    rule_set = rl.RuleSet(base.name, base.rules + (vote_rule,), base.max_raw_score)
    profiles = prof.serving_profiles(s).join(votes.select("subscriber_id", F.col("votes").alias("detector_votes")),
                                             "subscriber_id", "left")
    return rl.score_rules(rl.profile_payload(profiles), rule_set).select(
        "subscriber_id", F.coalesce(F.col("detector_votes"), F.lit(0)).alias("votes"), "points", "rule_score",
        "triggered_rules", "hard_block")


def evaluate_rule_sets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored rule set on the labelled rows: alarms, precision, recall and ROC-AUC.

    Each rule's own firings, and the share of them that are fraud, are written beside the result.
    """
    rows, sets = read_table(spark, base_dir, "training_rows"), list(_rules(spark, base_dir).values())
    run_store(spark, "evaluate_rule_sets").write_run("rule_firings", backtests.rule_firings(rows, sets), new_run_id())
    return backtests.evaluate_rule_sets(rows, sets)


# ------------------------------------------------------------------ scoring

# Session setting naming a stored serving model (written by save_model); when
# set, scoring jobs load it instead of fitting one from the tables.
MODEL_CONF = "tallyrisk.model.path"


def _stored_model(spark):
    from tallyrisk.sources.stores import exists
    path = spark.conf.get(MODEL_CONF, None)
    if path and exists(spark, f"{path}/bounds"):
        return iforest.load_model(spark, path)
    return None


def _model(spark, sessions, store: Store | None = None):
    """The store's current model or the one the session names; else a newly fitted one, which becomes current."""
    known = (current_model(store) if store else None) or _stored_model(spark)
    if known is not None:
        return known
    model, _ = scoring.train_serving_model(spark, sessions)
    return _published(store, model)


def _published(store: Store | None, model: iforest.IsolationModel) -> iforest.IsolationModel:
    if store and model.sample_size:
        publish_model(store, model)
    return model


def _write_summaries(store: Store, result: scoring.RunResult) -> None:
    for name, table in result.summaries.items():
        store.write_run(name, table, result.run_id)


def _scored_period(spark: SparkSession, base_dir: str, start, end, store: Store) -> scoring.RunResult:
    sessions = _sessions(spark, base_dir)
    model, profiles = current_model(store) or _stored_model(spark), None
    if model is None:  # only then are sessions outside the period read
        state = prof.serving_partials_with_window(sessions, start, end).persist()
        model, _ = scoring.train_model_on_profiles(spark, prof.profiles_from_partials(
            state.select("subscriber_id", "dl_t", "ul_t", "us_t", "mx_t", "n")))
        _published(store, model)
        profiles = prof.window_profiles(state)
    return scoring.score_period(spark, sessions, start, end, model, store, profile_store=_store(spark, base_dir),
                                period_profiles=profiles)


def score_period_job(spark: SparkSession, base_dir: str, start: dt.datetime = DEFAULT_PERIOD[0],
                     end: dt.datetime = DEFAULT_PERIOD[1], store: Store | None = None) -> DataFrame:
    """Flagship: fit the serving model on all sessions (or load the current one of
    ``store`` or the one named by ``tallyrisk.model.path``), then profile, score,
    decide, store and summarise the subscribers active in [start, end].

    The model's training profiles (all sessions) and the period's profiles
    come from one scan and one aggregate. The summaries are written beside the
    scored rows.
    """
    store = store or run_store(spark, "score_period")
    result = _scored_period(spark, base_dir, start, end, store)
    _write_summaries(store, result)
    return result.scored


def scored_period_summary_job(spark: SparkSession, base_dir: str, start=DEFAULT_PERIOD[0],
                              end=DEFAULT_PERIOD[1]) -> DataFrame:
    """Score a period as ``score_period_job`` does; counts and shares of fraud and normal subscribers of that run."""
    result = _scored_period(spark, base_dir, start, end, run_store(spark, "scored_period_summary"))
    return result.summaries["period_summary"].withColumns({"start_time": utc_time(start), "end_time": utc_time(end)})


def period_report_metrics_job(spark: SparkSession, base_dir: str, start=DEFAULT_PERIOD[0],
                              end=DEFAULT_PERIOD[1]) -> DataFrame:
    """Score a period; the five metrics of its report as the texts that the report shows."""
    result = _scored_period(spark, base_dir, start, end, run_store(spark, "period_report_metrics"))
    value = F.col("value")
    shown = F.when(F.col("metric").endswith("Percentage"), F.concat(value.cast("string"), F.lit("%"))).otherwise(
        value.cast("long").cast("string"))
    return summaries.metric_table(result.predictions).select("metric", shown.alias("value"))


def score_batch_job(spark: SparkSession, base_dir: str, store: Store | None = None) -> DataFrame:
    """Score the whole session table as one batch (no subscriber filter, no paging), store and summarise."""
    sessions = _sessions(spark, base_dir)
    store = store or run_store(spark, "score_batch")
    result = scoring.score_batch(spark, sessions, _model(spark, sessions, store), store, profile_store=_store(spark, base_dir))
    _write_summaries(store, result)
    return result.scored.select("subscriber_id", *scoring.SCORED_COLUMNS)


def score_incremental_job(spark: SparkSession, base_dir: str, store: Store | None = None) -> DataFrame:
    """Re-score subscribers with unprocessed sessions over their whole history and record the processed ids.

    Pass the same ``store`` to every run: it remembers the processed ids, the profiles and the model, so a run
    without new sessions returns no rows.
    """
    sessions, store = _sessions(spark, base_dir), store or run_store(spark, "score_incremental")
    result = scoring.score_incremental(spark, sessions, _log(spark, base_dir), _model(spark, sessions, store), store,
                                       profile_store=_store(spark, base_dir))
    return result.scored.select(*SCORE_COLUMNS)


def score_profile_store_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored profiles scored directly; the model is fitted on the stored profiles."""
    stored = _store(spark, base_dir)
    x = with_features(stored).select("subscriber_id", "x").persist()
    scaler = fit_scaler(x)
    model, _ = iforest.fit_isolation_model(spark, transform(x, scaler).select("subscriber_id", "z").persist(), scaler)
    return scoring.score_profile_store(spark, stored, model).select(
        "subscriber_id", "rule_score", "triggered_rules", "ml_score", "final_score", "decision", "is_fraud")


def period_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the default week and render its report: detail rows (returned),
    metric table and top-rule table (written beside them)."""
    sessions = _sessions(spark, base_dir)
    store = run_store(spark, "period_report")
    result = scoring.score_period(spark, sessions, DEFAULT_PERIOD[0], DEFAULT_PERIOD[1], _model(spark, sessions),
                                  store, profile_store=_store(spark, base_dir))
    preds = result.predictions
    store.write_run("report_metrics", summaries.metric_table(preds), result.run_id)
    store.write_run("report_rules", summaries.top_rules(preds), result.run_id)
    return summaries.report_rows(preds)


def train_isolation_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit and store the serving model; returns the scored training profiles."""
    model, scored = scoring.train_serving_model(spark, _sessions(spark, base_dir))
    iforest.save_model(spark, model, f"{run_store(spark, 'train_isolation_model').root}/model")
    return iforest.with_isolation_scores(scored, model).select(
        "subscriber_id", "raw_score", "margin", "label", F.col("ml_raw").alias("ml_score"))


def isolation_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw isolation score, margin and flag of every serving profile; the model is stored."""
    model, scored = scoring.train_serving_model(spark, _sessions(spark, base_dir))
    iforest.save_model(spark, model, f"{run_store(spark, 'isolation_scores').root}/model")
    return iforest.with_isolation_scores(scored, model).select("subscriber_id", "raw_score", "margin", "label")


def standardize_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Z-scores of the six model features of stored profiles; the statistics are stored."""
    stored = _store(spark, base_dir)
    x = with_features(stored).select("subscriber_id", "x").persist()
    scaler = fit_scaler(x)
    scaler.to_frame(spark).write.parquet(f"{run_store(spark, 'standardize').root}/scaler")
    return transform(x, scaler).select("subscriber_id", "z")


def feature_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six-feature model input vector of every stored profile."""
    return feature_vectors(_store(spark, base_dir))


def validate_profiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored profiles that break the record rules, with their reasons; they are also quarantined."""
    _, rejected = validate_profiles(_store(spark, base_dir))
    store = run_store(spark, "validate_profiles")
    rejected = rejected.persist()
    store.write_run("quarantine", rejected, new_run_id())
    return rejected.select("subscriber_id", "reasons")


def decision_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every time a subscriber's decision changed from one logged scoring to the next."""
    return lookups.decision_changes(_log(spark, base_dir))


# ------------------------------------------------------------------ detectors

def _detector_rows(spark, base_dir):
    return vt.detector_rows(_sessions(spark, base_dir)).persist()


def local_outlier_factor_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """LOF score and flag of every complete notebook profile; the fit is stored."""
    fit, scored = fit_lof(_detector_rows(spark, base_dir))
    fit.rows.write.parquet(f"{run_store(spark, 'local_outlier_factor').root}/fit")
    return scored.select("subscriber_id", "raw_score", "label")


def lof_novelty_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles scored against a stored LOF fit in novelty mode."""
    rows = _detector_rows(spark, base_dir)
    fit, _ = fit_lof(rows)
    return lof_novelty(rows, fit).select("subscriber_id", "raw_score", "label")


def one_class_svm_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-class SVM raw score, margin and flag of every complete notebook profile (approximate kernel)."""
    _, scored = fit_ocsvm(spark, _detector_rows(spark, base_dir))
    return scored.select("subscriber_id", "raw_score", "margin", "label")


def elliptic_envelope_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Robust-covariance distance score, margin and flag of every complete notebook profile."""
    _, scored = fit_elliptic(_detector_rows(spark, base_dir))
    return scored.select("subscriber_id", "raw_score", "margin", "label")


def dbscan_clusters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Density cluster of every complete notebook profile (radius 0.7, 10 rows); -1 and 'Anomaly' for noise."""
    status = F.when(F.col("cluster") == -1, "Anomaly").otherwise("Normal").alias("status")
    return dbscan_clusters(_detector_rows(spark, base_dir)).select("subscriber_id", "cluster", status)


def dbscan_noise_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Core and noise flags of every complete notebook profile (radius 0.7, 10 rows)."""
    return dbscan_noise(_detector_rows(spark, base_dir))


def detector_votes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Votes of four detectors per subscriber and the names of those that flag it."""
    return vt.detector_votes(vt.run_detectors(spark, _sessions(spark, base_dir)).flags)


def detector_flags_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 0/1 flag of each of the five detectors per subscriber, one row per detector."""
    return vt.detector_flags(vt.run_detectors(spark, _sessions(spark, base_dir), include_dbscan=True).flags)


def detector_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscribers flagged by each of the five detectors."""
    flags = vt.run_detectors(spark, _sessions(spark, base_dir), include_dbscan=True).flags
    return vt.detector_counts(flags, vt.DETECTORS + (vt.DBSCAN,))


def detector_matrix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five detectors' flags and status labels per subscriber in one wide table."""
    return vt.detector_matrix(vt.run_detectors(spark, _sessions(spark, base_dir), include_dbscan=True).flags)


def consensus_anomalies_job(spark: SparkSession, base_dir: str, minimum: int = 1) -> DataFrame:
    """Subscribers flagged by at least one detector, with their usage; also exported as CSV."""
    s = _sessions(spark, base_dir)
    votes = vt.detector_votes(vt.run_detectors(spark, s).flags)
    out = vt.consensus_anomalies(votes, prof.training_profiles(s), minimum).persist()
    export_csv(out, f"{run_store(spark, 'consensus_anomalies').root}/csv")
    return out


def detector_vote_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All five detectors, votes over them, and the consensus list (any vote)
    with profile features, exported as CSV."""
    s = _sessions(spark, base_dir)
    flags = vt.run_detectors(spark, s, include_dbscan=True).flags
    detectors = vt.DETECTORS + (vt.DBSCAN,)
    votes = vt.detector_votes(flags, detectors)
    report = votes.where(F.col("votes") >= 1).join(prof.training_profiles(s), "subscriber_id", "left") \
        .select("subscriber_id", "votes", "algorithms", *PROFILE_FEATURES, "upload_ratio").persist()
    export_csv(report, f"{run_store(spark, 'detector_vote_report').root}/csv")
    return report


# ------------------------------------------------------------------ log

def batch_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and rounded mean scores of all logged predictions."""
    return summaries.batch_summary(_log(spark, base_dir))


def period_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud and normal counts and shares of the latest logged run."""
    return summaries.period_summary(_log(spark, base_dir))


def rule_breakdown_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Firings and fraud share per rule over all logged predictions."""
    return summaries.rule_breakdown(_log(spark, base_dir))


def stored_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and shares of logged predictions judged by the model's label."""
    return summaries.stored_stats(_log(spark, base_dir))["summary"]


def stored_records_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display records of all stored predictions, newest first."""
    return summaries.stored_stats(_log(spark, base_dir))["records"]


def stored_rule_breakdown_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule breakdown of stored predictions, fraud judged by the model's label."""
    return summaries.stored_stats(_log(spark, base_dir))["rules"]


def prediction_records_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged predictions as display records with defaults for missing fields."""
    return summaries.prediction_records(_log(spark, base_dir))


def report_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged predictions as report detail rows with texts for status, scores, rules and time;
    the metric table and the rule table are written beside them."""
    log = _log(spark, base_dir)
    store, run_id = run_store(spark, "report_rows"), new_run_id()
    store.write_run("report_metrics", summaries.metric_table(log), run_id)
    store.write_run("report_rules", summaries.top_rules(log), run_id)
    return summaries.report_rows(log)


def value_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of each logged decision, highest first."""
    return summaries.value_counts(_log(spark, base_dir), "decision")


def top_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 most fired rules with display labels and fraud shares."""
    return summaries.top_rules(_log(spark, base_dir))


def detector_status_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normal / Anomaly status label of every logged prediction."""
    return summaries.detector_status(_log(spark, base_dir))


def normalize_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged raw scores mapped to 0-1 fraud scores by min-max bounds; the bounds are stored."""
    out, bounds = summaries.normalize_scores(_log(spark, base_dir))
    spark.createDataFrame([bounds], "lo double, hi double").write.parquet(
        f"{run_store(spark, 'normalize_scores').root}/bounds")
    return out


def ensemble_decision_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final score and decision re-derived from logged rule and anomaly scores."""
    return ensemble_decision(_log(spark, base_dir))


def recent_predictions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 newest logged predictions."""
    return lookups.recent_predictions(_log(spark, base_dir), 5)


def prediction_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each subscriber's 10 newest logged predictions."""
    return lookups.prediction_history(_log(spark, base_dir), 10)


def rank_anomalies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 strangest subscribers of the latest logged run by raw score."""
    return lookups.rank_anomalies(_log(spark, base_dir), None, 20)


def subscriber_lookup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest sessions and predictions of the shared gateway accounts and of one id without data."""
    return lookups.subscriber_lookup(_sessions(spark, base_dir), _log(spark, base_dir), LOOKUP_IDS, 10)


def anomalies_with_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscribers the model flagged in the log, with their stored profile features."""
    log = _log(spark, base_dir)
    flagged = log.where(F.col("label") == 1).groupBy("subscriber_id").agg(F.count(F.lit(1)).alias("runs"))
    return flagged.join(_store(spark, base_dir).select("subscriber_id", *PROFILE_FEATURES), "subscriber_id", "left") \
        .select("subscriber_id", "runs", *PROFILE_FEATURES)


# ------------------------------------------------------------------ training rows

def behaviour_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usage-ratio and odd-hour features of every labelled row."""
    from tallyrisk.operators.supervised import behaviour_features
    return behaviour_features(read_table(spark, base_dir, "training_rows")).select("row_id", "usage_ratio", "is_odd_hour")


def stratified_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded train/test split of the labelled rows keeping each class's share."""
    from tallyrisk.operators.supervised import stratified_split
    return stratified_split(read_table(spark, base_dir, "training_rows")).select("row_id", "label", "split")


def class_weights_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class counts, fraud rate and positive-class weight of the labelled rows."""
    from tallyrisk.operators.supervised import class_weights
    bal, _ = class_weights(read_table(spark, base_dir, "training_rows"))
    return bal


def train_fraud_classifier_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted-tree fraud classifier trained on a stratified split; held-out predictions returned, model and metrics stored."""
    from tallyrisk.operators.supervised import train_fraud_classifier
    run = train_fraud_classifier(read_table(spark, base_dir, "training_rows"))
    root = run_store(spark, "train_fraud_classifier").root
    run.model.write().save(f"{root}/model")
    run.report.withColumn("roc_auc", F.lit(run.auc)).write.parquet(f"{root}/report")
    return run.predictions


# ------------------------------------------------------------------ streams

def running_profiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime profiles maintained by a stream over the session table."""
    from tallyrisk.sources.tables import read_sessions_stream, table_path
    from tallyrisk.streaming.profiles import final_profiles, run_running_profiles
    store = run_store(spark, "running_profiles")
    checkpoint_dir(spark)
    stream = read_sessions_stream(spark, table_path(base_dir, "usage_sessions"))
    run_running_profiles(spark, stream, store, f"{store.root}/_checkpoint", {"availableNow": True})
    return final_profiles(spark, store)


def score_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continuous scoring of changed lifetime profiles; the final view."""
    from tallyrisk.sources.tables import read_sessions_stream, table_path
    from tallyrisk.streaming.profiles import final_scores, run_score_stream
    sessions = _sessions(spark, base_dir)
    model = _model(spark, sessions)
    store = run_store(spark, "score_stream")
    stream = read_sessions_stream(spark, table_path(base_dir, "usage_sessions"))
    run_score_stream(spark, stream, model, store, f"{store.root}/_checkpoint", _store(spark, base_dir),
                     trigger={"availableNow": True})
    return final_scores(spark, store).select(*SCORE_COLUMNS)
