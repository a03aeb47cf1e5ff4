"""Lifetime profiles and continuous scoring over the session stream.

The stream keeps, per subscriber, the additive state of a serving profile
(sums of 1e-4 MB units, the largest usage and the row count) in Spark's
state store. With no watermark nothing is ever dropped: late and
back-filled rows update their subscriber like any other. Because the state
is exact integer sums, the profile does not depend on how rows are split
into micro-batches.

Each micro-batch emits only the subscribers whose state changed (update
mode) to ``foreachBatch``, which writes them under the batch id; a retried
batch overwrites its own output, so the sink is idempotent. Restarting from
the checkpoint resumes from the last committed batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrisk.operators.detectors.isolation_forest import IsolationModel
from tallyrisk.operators.profiles import profiles_from_partials, serving_ticks_frame
from tallyrisk.operators.rules import SHIPPED_RULES, RuleSet
from tallyrisk.sources.schemas import PROFILE_FEATURES
from tallyrisk.sources.stores import Store, exists, list_dirs, stamp_predictions, upsert_profiles

#: Triggers between two merges of changed profiles into the profile store.
MERGE_EVERY = 100


def profile_state(stream: DataFrame) -> DataFrame:
    """Streaming aggregate of the serving-profile state per subscriber (no watermark)."""
    return (
        serving_ticks_frame(stream)
        .groupBy("subscriber_id")
        .agg(
            F.sum("dl_t").alias("dl_t"),
            F.sum("ul_t").alias("ul_t"),
            F.sum("us_t").alias("us_t"),
            F.max("us_t").alias("mx_t"),
            F.count(F.lit(1)).alias("n"),
        )
    )


def retrying(sink, attempts: int = 3):
    """Run a micro-batch sink again when it fails; its writes are keyed by the
    batch id, so a repeated attempt replaces the partial output of the last."""
    def run(batch: DataFrame, batch_id: int) -> None:
        for attempt in range(attempts):
            try:
                sink(batch, batch_id)
                return
            except Exception:
                if attempt == attempts - 1:
                    raise
    return run


def _start(writer, trigger: dict | None):
    writer = writer.trigger(**(trigger or {"processingTime": "5 seconds"}))
    query = writer.start()
    if trigger and (trigger.get("availableNow") or trigger.get("once")):
        query.awaitTermination()
    return query


def _batch_path(store: Store, table: str, batch_id: int) -> str:
    return f"{store.path(table)}/batch={batch_id:012d}"


def latest_per_subscriber(df: DataFrame, order_col: str = "batch") -> DataFrame:
    """The newest row of each subscriber by ``order_col``."""
    w = Window.partitionBy("subscriber_id").orderBy(F.desc(order_col))
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", order_col)


def run_running_profiles(spark: SparkSession, stream: DataFrame, store: Store, checkpoint: str,
                         trigger: dict | None = None):
    """Maintain lifetime profiles; each trigger writes the changed profiles under
    its batch id. ``trigger`` defaults to every 5 seconds; pass
    ``{"availableNow": True}`` to process what is there and stop. Returns the
    streaming query."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        profiles_from_partials(batch).write.mode("overwrite").parquet(_batch_path(store, "profile_changes", batch_id))

    writer = profile_state(stream).writeStream.outputMode("update").foreachBatch(retrying(sink)) \
        .option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def final_profiles(spark: SparkSession, store: Store) -> DataFrame:
    """The current lifetime profile of every subscriber seen by the stream."""
    changes = spark.read.parquet(store.path("profile_changes"))
    return latest_per_subscriber(changes).select("subscriber_id", *PROFILE_FEATURES)


def current_profiles(store: Store, started_from: DataFrame, before: int | None = None) -> DataFrame:
    """The profile store as the scoring stream has left it.

    That is the last merged snapshot (at first ``started_from``) with the
    changes of all later batches. With ``before``, only snapshots of earlier
    batches count, so a retried merge never reads the snapshot it replaces.
    """
    merged = [int(v[2:]) for v in store.versions("profile_store") if v[2:].isdigit()]
    last = max((b for b in merged if before is None or b < before), default=-1)
    base = store.spark.read.parquet(f"{store.path('profile_store')}/v={last:012d}") if last >= 0 else started_from
    changes = store.path("scored_changes")
    later = [f"{changes}/{d}" for d in list_dirs(store.spark, changes)
             if d.startswith("batch=") and int(d[len("batch="):]) > last]
    later = [path for path in later if exists(store.spark, f"{path}/_SUCCESS")]
    if not later:
        return base
    changed = latest_per_subscriber(store.spark.read.option("basePath", changes).parquet(*later))
    return upsert_profiles(base, changed.select("subscriber_id", *PROFILE_FEATURES))


def run_score_stream(spark: SparkSession, stream: DataFrame, model: IsolationModel, store: Store,
                     checkpoint: str, profile_store: DataFrame | None = None,
                     rule_set: RuleSet = SHIPPED_RULES, trigger: dict | None = None,
                     merge_every: int = MERGE_EVERY):
    """Score changed lifetime profiles every trigger (default 5 seconds).

    Per batch: the changed profiles are scored exactly as a period run, and
    they and their predictions are written under the batch id. A failed batch
    is retried by Spark from the checkpoint and overwrites its own output.

    A trigger's cost follows the number of changed profiles. Only every
    ``merge_every`` batches are the changes merged into a new snapshot of
    ``profile_store``; ``current_profiles`` reads the store at any time.
    """
    from tallyrisk.plans.scoring import prediction_rows, score_profiles

    def sink(batch: DataFrame, batch_id: int) -> None:
        profiles = profiles_from_partials(batch)
        scored = score_profiles(spark, profiles, model, rule_set)
        scored.write.mode("overwrite").parquet(_batch_path(store, "scored_changes", batch_id))
        scored = spark.read.parquet(_batch_path(store, "scored_changes", batch_id))
        created = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        preds = stamp_predictions(prediction_rows(scored), created, f"batch-{batch_id}")
        preds.write.mode("overwrite").parquet(_batch_path(store, "prediction_log", batch_id))
        if profile_store is not None and (batch_id + 1) % merge_every == 0:
            merged = current_profiles(store, profile_store, before=batch_id)
            merged.write.mode("overwrite").parquet(f"{store.path('profile_store')}/v={batch_id:012d}")

    writer = profile_state(stream).writeStream.outputMode("update").foreachBatch(retrying(sink)) \
        .option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def final_scores(spark: SparkSession, store: Store) -> DataFrame:
    """The latest scored row of every subscriber seen by the stream."""
    scored = spark.read.parquet(store.path("scored_changes"))
    return latest_per_subscriber(scored)
