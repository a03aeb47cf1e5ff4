"""Session settings and storage locations.

Jobs never pick machine-local scratch folders on their own. Checkpoints go
to the folder the cluster names in ``spark.checkpoint.dir``; stored tables
(profile snapshots, prediction log, fitted models) go under
``tallyrisk.store.dir``. Where either is unset (local runs and tests), a
folder under ``spark.sql.warehouse.dir`` is used and recorded in the
session so that later calls agree.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

STORE_CONF = "tallyrisk.store.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app_name: str = "tallyrisk", cores: str = "*", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE on, UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _warehouse(spark: SparkSession) -> str:
    path = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path


def store_dir(spark: SparkSession) -> str:
    """Root folder of stored tables; set from the warehouse folder if unset."""
    path = spark.conf.get(STORE_CONF, None)
    if not path:
        path = os.path.join(_warehouse(spark), "tallyrisk_store")
        spark.conf.set(STORE_CONF, path)
    return path


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; set one under the warehouse only where unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = os.path.join(_warehouse(spark), "tallyrisk_checkpoints")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def cut_lineage(df):
    """Write ``df`` to the cluster's checkpoint folder and continue from there.

    Used for expensive intermediates that several later steps read (neighbour
    lists, standardised training rows): a lost executor then re-reads them
    instead of recomputing their whole lineage.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_code() -> None:
    """Let Python workers run this package's functions without installing it.

    Functions of this package used in Arrow UDFs are pickled by value, so a
    cluster whose workers lack the package can still run them.
    """
    import pyspark.cloudpickle as cloudpickle

    import tallyrisk

    try:
        cloudpickle.register_pickle_by_value(tallyrisk)
    except ValueError:
        pass


def new_run_id() -> str:
    """A unique id for one job run; used to name snapshots and run folders."""
    return uuid.uuid4().hex[:16]
