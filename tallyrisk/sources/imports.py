"""Import of text session exports (CSV lines) into the typed session table.

Headers are trimmed and case-folded, then matched either as the session
column name or in its spaced form; ``customer id`` (spaced only) also names
the subscriber column. Values are parsed
leniently (see :mod:`tallyrisk.functions.parsing`). Lines without a usable
subscriber id go to a quarantine table with a reason. Accepted lines are
keyed by their line id, so importing the same files again adds nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk.functions.parsing import clean_text, lenient_bigint, lenient_double, lenient_timestamp
from tallyrisk.sources.schemas import IMPORTED_SESSIONS
from tallyrisk.sources.stores import Store

# Header spellings accepted for each session column (after trimming and lower-casing).
HEADER_ALIASES = {
    "subscriber id": "subscriber_id",
    "customer id": "subscriber_id",
    "record opening time": "record_opening_time",
    "record closing time": "record_closing_time",
    "cc total octets bytes": "cc_total_octets_bytes",
    "cc input octets bytes": "cc_input_octets_bytes",
    "cc output octets bytes": "cc_output_octets_bytes",
    "load date": "load_date",
}


class MissingSubscriberColumn(ValueError):
    """The export has no subscriber column under any accepted name."""


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename export headers to session column names."""
    names = []
    canonical = set(HEADER_ALIASES.values())
    for c in df.columns:
        key = re.sub(r"\s+", " ", c.strip().lower())
        names.append(HEADER_ALIASES.get(key, key if key in canonical else c.strip()))
    out = df.toDF(*names)
    if "subscriber_id" not in out.columns:
        raise MissingSubscriberColumn("the export has no subscriber column")
    return out


def read_csv_exports(spark: SparkSession, path: str) -> DataFrame:
    """CSV export files as text columns, with normalised headers and the file name."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return normalize_headers(raw).withColumn("source_file", F.input_file_name())


def coerce_sessions(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed session rows and quarantined lines from text rows keyed by ``line_id``.

    One accepted row per distinct line id whose subscriber id is neither null
    nor blank (kept as given, untrimmed); rejected lines carry a ``reason``.
    """
    if "subscriber_id" not in raw.columns:
        raise MissingSubscriberColumn("the export has no subscriber column")
    rows = raw.dropDuplicates(["line_id"]) if "line_id" in raw.columns else raw
    sid = F.col("subscriber_id")
    blank = sid.isNull() | (clean_text(sid) == F.lit("")) | (F.trim(sid) == F.lit(""))

    def text(c: str) -> F.Column:
        return F.col(c) if c in raw.columns else F.lit(None).cast("string")

    typed = rows.select(
        F.col("line_id").cast("long").alias("line_id"),
        sid.alias("subscriber_id"),
        lenient_timestamp(text("record_opening_time")).alias("record_opening_time"),
        lenient_timestamp(text("record_closing_time")).alias("record_closing_time"),
        lenient_bigint(text("cc_total_octets_bytes")).alias("cc_total_octets_bytes"),
        lenient_bigint(text("cc_input_octets_bytes")).alias("cc_input_octets_bytes"),
        lenient_bigint(text("cc_output_octets_bytes")).alias("cc_output_octets_bytes"),
        lenient_timestamp(text("load_date")).alias("load_date"),
        text("mac_address").alias("mac_address"),
        lenient_double(text("usage_mb")).alias("usage_mb"),
        blank.alias("_blank"),
    )
    accepted = typed.where(~F.col("_blank")).select(*[f.name for f in IMPORTED_SESSIONS.fields])
    rejected = rows.where(blank).withColumn("reason", F.lit("subscriber_id missing"))
    return accepted, rejected


def stage_import(raw: DataFrame, store: Store, run_id: str, replace: bool = False) -> DataFrame:
    """Write what ``import_sessions`` adds under ``run_id``, without committing it; returns all accepted rows."""
    accepted, rejected = coerce_sessions(raw)
    current = None if replace else store.read_committed("imported_sessions")
    new = accepted if current is None else accepted.join(current.select("line_id"), "line_id", "left_anti")
    store.write_run("imported_sessions", new, run_id)
    store.write_run("import_quarantine", rejected, run_id)
    return accepted


def import_sessions(spark: SparkSession, raw: DataFrame, store: Store, run_id: str,
                    replace: bool = False) -> DataFrame:
    """Append the accepted rows of ``raw`` to the store's typed session table and
    quarantine the rest; with ``replace`` the import replaces the table's
    earlier contents instead (they are hidden from readers, not deleted).
    Lines whose id is already in the table are not added again, so importing
    the same files twice adds nothing. The import becomes visible when its
    run is committed. Returns the accepted rows of this import."""
    accepted = stage_import(raw, store, run_id, replace)
    store.commit(run_id, replaces="imported_sessions" if replace else None)
    return accepted
