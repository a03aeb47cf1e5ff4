"""Record validation with a quarantine instead of failing the whole job.

Every row gets the list of rules it breaks; rows with an empty list pass on
unchanged, the others are set aside with their reasons. A strict option
fails the job when anything is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrisk.sources.schemas import PROFILE_FEATURES


class RejectedRowsError(RuntimeError):
    """Raised in strict mode when any row breaks a record rule."""


def profile_reasons() -> F.Column:
    """Reasons a profile row breaks the record rules, in column order: a missing
    subscriber id, and each feature below 0 (nulls are allowed)."""
    checks = [F.when(F.col("subscriber_id").isNull(), F.lit("subscriber_id missing"))]
    checks += [F.when(F.col(c) < F.lit(0), F.lit(f"{c} negative")) for c in PROFILE_FEATURES]
    return F.array_compact(F.array(*checks))


def validate_profiles(profiles: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split profiles into (valid rows unchanged, rejected rows with ``reasons``)."""
    tagged = profiles.withColumn("reasons", profile_reasons())
    valid = tagged.where(F.size("reasons") == 0).drop("reasons")
    rejected = tagged.where(F.size("reasons") > 0)
    if strict:
        first = rejected.select("subscriber_id", "reasons").first()
        if first is not None:
            raise RejectedRowsError(f"profile rows break record rules, e.g. {first['subscriber_id']}: "
                                    f"{', '.join(first['reasons'])}")
    return valid, rejected


def session_reasons() -> F.Column:
    """Reasons a session row cannot be scored: no usable subscriber id."""
    sid = F.col("subscriber_id")
    return F.array_compact(F.array(
        F.when(sid.isNull() | (F.trim(sid) == F.lit("")), F.lit("subscriber_id missing")),
    ))
