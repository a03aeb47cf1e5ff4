"""Z-scores of the six model features with population statistics.

The fitted statistics are a six-row parameter table (feature, mean, std);
scoring later data reuses them as literals. A zero deviation counts as 1.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk.sources.schemas import PROFILE_FEATURES


@dataclass(frozen=True)
class Scaler:
    features: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(i, f, m, s) for i, (f, m, s) in enumerate(zip(self.features, self.means, self.stds))]
        return spark.createDataFrame(rows, "idx int, feature string, mean double, std double")

    @staticmethod
    def from_frame(df: DataFrame) -> "Scaler":
        rows = sorted(df.collect(), key=lambda r: r["idx"])
        return Scaler(tuple(r["feature"] for r in rows), tuple(r["mean"] for r in rows),
                      tuple(r["std"] for r in rows))


def feature_columns(df: DataFrame) -> list[Column]:
    """The six model features with the scoring fallbacks for nulls."""
    dl = F.coalesce(F.col("total_download_mb").cast("double"), F.lit(0.0))
    ul = F.coalesce(F.col("total_upload_mb").cast("double"), F.lit(0.0))
    total = F.coalesce(F.col("total_usage_mb").cast("double"), dl + ul)
    return [
        dl, ul, total,
        F.coalesce(F.col("avg_usage_mb").cast("double"), total),
        F.coalesce(F.col("max_usage_mb").cast("double"), total),
        F.coalesce(F.col("Number_of_sessions").cast("double"), F.lit(1.0)),
    ]


def feature_vectors(profiles: DataFrame) -> DataFrame:
    """subscriber_id and the six features as ``array<double>`` in model order."""
    return profiles.select("subscriber_id", F.array(*feature_columns(profiles)).alias("features"))


def with_features(df: DataFrame, cols: Sequence[str] = PROFILE_FEATURES, fallbacks: bool = True) -> DataFrame:
    """Add ``x`` (array of the model features); with ``fallbacks`` nulls take the
    scoring defaults, else the columns are used as they are."""
    if fallbacks:
        return df.withColumn("x", F.array(*feature_columns(df)))
    return df.withColumn("x", F.array(*[F.col(c).cast("double") for c in cols]))


def fit_scaler(df: DataFrame, vector_col: str = "x", features: Sequence[str] = PROFILE_FEATURES) -> Scaler:
    """Means and population deviations of each vector element (0 replaced by 1)."""
    n = len(features)
    row = df.agg(
        *[F.avg(F.col(vector_col)[i]).alias(f"m{i}") for i in range(n)],
        *[F.stddev_pop(F.col(vector_col)[i]).alias(f"s{i}") for i in range(n)],
    ).first()
    means = tuple(float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i in range(n))
    stds = tuple(float(row[f"s{i}"]) if row[f"s{i}"] not in (None, 0.0) else 1.0 for i in range(n))
    return Scaler(tuple(features), means, stds)


def transform(df: DataFrame, scaler: Scaler, vector_col: str = "x", out: str = "z") -> DataFrame:
    """Add ``out``: the standardised vector, as literals of the fitted statistics."""
    z = [(F.col(vector_col)[i] - F.lit(m)) / F.lit(s) for i, (m, s) in enumerate(zip(scaler.means, scaler.stds))]
    return df.withColumn(out, F.array(*z))
