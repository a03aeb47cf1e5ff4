"""Which sessions still need scoring, and whose history must be re-scored.

Scored record ids come from the prediction log's ``document_id`` (decimal
integers only; null, empty, hex and other text never hide a session) and
from the ledger of processed ids. Both tests are joins, never ``NOT IN``,
which a single null id would empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrisk.operators.profiles import usable_key


def scored_ids(log: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Distinct record ids already processed: decimal ``document_id`` values of
    the log, plus the ledger's ``record_id`` values."""
    doc = F.col("document_id")
    ids = log.where(doc.rlike("^[0-9]+$")).select(doc.try_cast("long").alias("record_id")) \
        .where(F.col("record_id").isNotNull())
    if ledger is not None:
        ids = ids.unionByName(ledger.select(F.col("record_id").cast("long")))
    return ids.distinct()


def unscored_sessions(sessions: DataFrame, log: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Every session row (repeats kept) whose record id is not processed."""
    return sessions.join(scored_ids(log, ledger), "record_id", "left_anti")


def affected_subscribers(new_sessions: DataFrame) -> DataFrame:
    """Distinct usable subscriber ids among new sessions."""
    return new_sessions.where(usable_key()).select("subscriber_id").distinct()


def affected_history(sessions: DataFrame, log: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Every session row of each subscriber with at least one unscored session."""
    affected = affected_subscribers(unscored_sessions(sessions, log, ledger))
    return sessions.join(affected, "subscriber_id", "left_semi")
