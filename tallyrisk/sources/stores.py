"""Versioned tables on plain Parquet: profile snapshots, the prediction log,
ledgers and rule sets.

Parquet has no MERGE and overwriting the path being read deletes the data,
so a mutable table (the profile store) is a folder of immutable snapshots:
each write goes to a new ``v=<version>`` folder and readers take the newest
complete one. Append-only tables (prediction log, processed-id ledger) are
one sub-folder per run, written with ``overwrite`` of that run's folder
only, so retrying a run or a stream batch replaces its own rows instead of
adding them twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrisk.functions.parsing import utc_time
from tallyrisk.operators.profiles import usable_key
from tallyrisk.sources.schemas import PROFILE_FEATURES, PROFILE_STORE


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


class Store:
    """Tables kept under one root folder (shared storage on a cluster)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # ---------------------------------------------------------- snapshots
    def versions(self, table: str) -> list[str]:
        """Complete snapshots, oldest first; those written by a run that must be committed count from then on."""
        names = [d for d in list_dirs(self.spark, self.path(table)) if d[:2] in ("v=", "p=")]
        done = self.committed() if any(d.startswith("p=") for d in names) else set()
        names = [d for d in names if d.startswith("v=") or d.split("_", 1)[1] in done]
        return sorted((d for d in names if exists(self.spark, f"{self.path(table)}/{d}/_SUCCESS")), key=lambda d: d[2:])

    def current(self, table: str) -> str | None:
        """Path of the newest complete snapshot of ``table``, or None."""
        v = self.versions(table)
        return f"{self.path(table)}/{v[-1]}" if v else None

    def read_current(self, table: str, default: DataFrame | None = None) -> DataFrame | None:
        cur = self.current(table)
        return self.spark.read.parquet(cur) if cur else default

    def write_snapshot(self, table: str, df: DataFrame, version: str, pending: bool = False) -> str:
        """Write ``df`` as a new snapshot; never touches the snapshot being read.

        A ``pending`` one is named after its run and stays hidden until that run is committed."""
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        path = f"{self.path(table)}/{'p' if pending else 'v'}={stamp}_{version}"
        df.write.mode("errorifexists").parquet(path)
        return path

    # ------------------------------------------------------ append-only
    def write_run(self, table: str, df: DataFrame, run_id: str) -> str:
        """Write one run's rows to its own folder; a retry replaces them."""
        path = f"{self.path(table)}/run_id={run_id}"
        df.write.mode("overwrite").parquet(path)
        return path

    def read_runs(self, table: str) -> DataFrame | None:
        if not list_dirs(self.spark, self.path(table)):
            return None
        return self.spark.read.parquet(self.path(table))

    # ------------------------------------------------- committed runs
    def commit(self, run_id: str, replaces: str | None = None) -> None:
        """Mark a run's writes as complete; readers of committed runs see them
        only from now on. With ``replaces`` (a table name) the run also hides
        every earlier run of that table from readers. Re-committing the same
        run is harmless."""
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        self.spark.createDataFrame([(run_id, stamp, replaces)], "run_id string, stamp string, replaces string") \
            .write.mode("overwrite").parquet(f"{self.root}/_commits/run_id={run_id}")

    def committed(self, table: str | None = None) -> set[str]:
        """Committed run ids; for ``table``, only those from its latest replacing run on."""
        if not list_dirs(self.spark, f"{self.root}/_commits"):
            return set()
        marks = [(r["run_id"], r["stamp"], r["replaces"])
                 for r in self.spark.read.parquet(f"{self.root}/_commits").collect()]
        since = max((stamp for _, stamp, rep in marks if table is not None and rep == table), default="")
        return {run for run, stamp, _ in marks if stamp >= since}

    def read_committed(self, table: str) -> DataFrame | None:
        """Rows of the committed runs of an append-only table (None when none)."""
        done = self.committed(table)
        paths = [f"{self.path(table)}/{d}" for d in list_dirs(self.spark, self.path(table))
                 if d.startswith("run_id=") and d[len("run_id="):] in done]
        if not paths:
            return None
        return self.spark.read.option("basePath", self.path(table)).parquet(*paths)


def upsert_profiles(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Field-level upsert by subscriber: subscribers in ``updates`` take its six
    feature values, every other stored column and every other subscriber is
    kept. Null and empty keys in ``updates`` are skipped. A supplied null
    overwrites, so the choice is by row presence, not ``coalesce``.

    One full outer join on the key (both sides unique per key).
    """
    upd = updates.where(usable_key()).select(
        "subscriber_id", *[F.col(c).alias(f"u_{c}") for c in PROFILE_FEATURES]
    ).withColumn("_u", F.lit(True))
    cur = current
    extra = [c for c in cur.columns if c != "subscriber_id" and c not in PROFILE_FEATURES]
    joined = cur.join(upd, "subscriber_id", "full_outer")
    present = F.coalesce(F.col("_u"), F.lit(False))
    cols = [F.col("subscriber_id")]
    for c in PROFILE_FEATURES:
        cols.append(F.when(present, F.col(f"u_{c}")).otherwise(F.col(c)).alias(c))
    cols += [F.col(c) for c in extra]
    return joined.select(*cols)


def replace_profiles(current: DataFrame | None, updates: DataFrame, drop: bool = False) -> DataFrame:
    """Whole-row upsert: each updated subscriber replaces its row (columns the
    update lacks become null); with ``drop`` the old table is discarded. Rows
    without a subscriber replace nothing. ``updates`` is read once."""
    names = [f.name for f in PROFILE_STORE.fields]
    upd = updates.select(*[F.col(c) if c in updates.columns else F.lit(None).cast(PROFILE_STORE[c].dataType).alias(c)
                           for c in names])
    if drop or current is None:
        return upd
    both = current.select(*names, F.lit(False).alias("_new")).unionByName(upd.withColumn("_new", F.lit(True)))
    replaced = F.max("_new").over(Window.partitionBy("subscriber_id")) & F.col("subscriber_id").isNotNull()
    return both.withColumn("_replaced", replaced).where(F.col("_new") | ~F.col("_replaced")).select(*names)


def stamp_predictions(df: DataFrame, created_at: dt.datetime | Column, run_id: str,
                      period: tuple | None = None) -> DataFrame:
    """Stamp one run's predictions with one UTC time (or a time of their own), the period bounds and ids."""
    start, end = period if period else (None, None)
    at = created_at if isinstance(created_at, Column) else utc_time(created_at)
    return df.withColumns({
        "prediction_id": F.xxhash64(F.lit(run_id), F.col("subscriber_id"), at).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)),
        "created_at": at,
        "period_start": utc_time(start),
        "period_end": utc_time(end),
    })
