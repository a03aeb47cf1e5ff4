"""Jobs that keep their state between runs: models, imports and scoring histories.

Each takes (spark, folder of tables) like those in :mod:`tallyrisk.plans.jobs`.
Without a ``store`` a run starts a new one. Pass the same store to later runs to
have them go on from what earlier ones left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyrisk.config import new_run_id
from tallyrisk.operators.detectors.stored import fit_detectors, load_detectors, save_detectors, vote_with_fits
from tallyrisk.operators.profiles import training_profiles
from tallyrisk.plans import jobs, scoring
from tallyrisk.plans.models import current_model, publish_model
from tallyrisk.sources.stores import Store
from tallyrisk.sources.tables import read_table

_DECISION = ["rule_score", "triggered_rules", "ml_score", "final_score", "decision", "is_fraud"]


def train_current_model(spark: SparkSession, sessions: DataFrame, period: tuple, store: Store) -> None:
    """Fit the serving model on the sessions opening in ``period`` and make it the store's current one."""
    model, _ = scoring.train_serving_model(spark, jobs._in_period(sessions, period))
    publish_model(store, model)


def score_with_current_model(spark: SparkSession, sessions: DataFrame, period: tuple, store: Store) -> DataFrame:
    """Score the subscribers of a period with the store's current model; nothing is fitted."""
    model = current_model(store)
    if model is None:
        raise LookupError(f"no model has been published in {store.root}")
    return scoring.score_period(spark, sessions, *period, model, store).scored


def score_with_stored_model_job(spark: SparkSession, base_dir: str, store: Store | None = None) -> DataFrame:
    """Train the serving model on the first two weeks and score the last two with it.

    The scoring half reads the model back from the store, as a later run would.
    """
    sessions = read_table(spark, base_dir, "usage_sessions")
    store = store or jobs.run_store(spark, "score_with_stored_model")
    train_current_model(spark, sessions, jobs.CALIBRATION_PERIOD, store)
    scored = score_with_current_model(spark, sessions, jobs.SCORED_PERIOD, store)
    return scored.select("subscriber_id", "Number_of_sessions", "total_usage_mb", "rule_score", "triggered_rules",
                         "ml_score", "raw_score", "label", "final_score", "decision", "is_fraud")


def import_and_score_job(spark: SparkSession, base_dir: str, store: Store | None = None) -> DataFrame:
    """Import the raw session exports and re-score every subscriber they touch over its whole history."""
    sessions = read_table(spark, base_dir, "usage_sessions")
    store = store or jobs.run_store(spark, "import_and_score")
    result = scoring.import_and_score(
        spark, read_table(spark, base_dir, "raw_session_rows"), sessions, jobs._model(spark, sessions, store), store,
        profile_store=read_table(spark, base_dir, "profile_store"))
    return result.scored.select("subscriber_id", "new_sessions", "Number_of_sessions", "total_usage_mb", *_DECISION)


def backfill_daily_scores_job(spark: SparkSession, base_dir: str, store: Store | None = None) -> DataFrame:
    """For every load day, score each subscriber with newly loaded sessions on all that was loaded for it by then."""
    sessions = read_table(spark, base_dir, "usage_sessions")
    store = store or jobs.run_store(spark, "backfill_daily_scores")
    result = scoring.backfill_daily_scores(spark, sessions, jobs._model(spark, sessions, store), store)
    return result.scored.select("subscriber_id", "load_day", "new_sessions", "Number_of_sessions", "total_usage_mb",
                                *_DECISION)


def vote_with_stored_detectors_job(spark: SparkSession, base_dir: str, store: Store | None = None) -> DataFrame:
    """Fit four detectors on the first two weeks, and flag the profiles of the last two with the stored fits."""
    sessions = read_table(spark, base_dir, "usage_sessions")
    store = store or jobs.run_store(spark, "vote_with_stored_detectors")
    path = f"{store.path('detectors')}/run_id={new_run_id()}"
    profiles = lambda period: training_profiles(jobs._in_period(sessions, period))
    save_detectors(spark, fit_detectors(spark, profiles(jobs.CALIBRATION_PERIOD)), path)
    return vote_with_fits(spark, profiles(jobs.SCORED_PERIOD), load_detectors(spark, path))
