"""The current serving model of a store.

A fitted model is written whole under its own run. A pointer to it is written
afterwards, so later runs find the newest complete model by themselves and
never one half written.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyrisk.config import new_run_id
from tallyrisk.operators.detectors import isolation_forest as iforest
from tallyrisk.sources.stores import Store

POINTER, MODELS = "current_model", "serving_models"


def publish_model(store: Store, model: iforest.IsolationModel) -> str:
    """Store all fitted state as the current model and return its run id."""
    run_id = new_run_id()
    iforest.save_model(store.spark, model, f"{store.path(MODELS)}/run_id={run_id}")
    pointer = store.spark.range(1).select(F.lit(run_id).alias("run_id"), F.lit(model.version).alias("version"))
    store.write_snapshot(POINTER, pointer, run_id)
    return run_id


def current_model(store: Store) -> iforest.IsolationModel | None:
    """The model published last, or None where there is none yet."""
    pointer = store.read_current(POINTER)
    if pointer is None:
        return None
    return iforest.load_model(store.spark, f"{store.path(MODELS)}/run_id={pointer.first()['run_id']}")
