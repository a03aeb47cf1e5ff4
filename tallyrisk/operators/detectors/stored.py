"""Four anomaly detectors fitted once, stored, and applied to later profiles.

Everything a detector needs to judge a new row is kept: feature statistics,
forest, LOF rows with their densities, SVM landmarks and the envelope. Rows are
judged one by one against the stored fits, so no scored row changes another's
flags.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk.config import cut_lineage
from tallyrisk.operators.detectors import isolation_forest as iforest
from tallyrisk.operators.detectors import ocsvm
from tallyrisk.operators.detectors.elliptic import EllipticFit, fit_elliptic, mahalanobis
from tallyrisk.operators.detectors.lof import LofFit, fit_lof, lof_novelty
from tallyrisk.operators.detectors.standardize import Scaler, fit_scaler, transform, with_features
from tallyrisk.sources.schemas import PROFILE_FEATURES

FLAGS = ("isolation_anomaly", "lof_anomaly", "svm_anomaly", "elliptic_anomaly")


@dataclass
class DetectorFits:
    """Fitted state of the four detectors; ``forest`` carries the feature statistics."""
    forest: iforest.IsolationModel
    lof: LofFit
    svm: ocsvm.OcsvmFit
    envelope: EllipticFit


def complete_features(profiles: DataFrame) -> DataFrame:
    """(subscriber_id, x) of the profiles that have all six features."""
    complete = profiles.dropna(subset=list(PROFILE_FEATURES))
    return with_features(complete, fallbacks=False).select("subscriber_id", "x")


def fit_detectors(spark: SparkSession, profiles: DataFrame, contamination: float = 0.01, trees: int = 200,
                  seed: int = 42) -> DetectorFits:
    """Fit all four on the complete ones among ``profiles``, each with its own cut-off."""
    x = cut_lineage(complete_features(profiles))  # in few partitions, unlike a persisted frame
    scaler: Scaler = fit_scaler(x)
    rows = cut_lineage(transform(x, scaler).select("subscriber_id", "z"))
    forest, _ = iforest.fit_isolation_model(spark, rows, scaler, trees=trees, contamination=contamination, seed=seed)
    return DetectorFits(forest, fit_lof(rows, contamination=contamination)[0], ocsvm.fit_ocsvm(spark, rows, nu=contamination)[0],
                        fit_elliptic(rows, contamination=contamination)[0])


def save_detectors(spark: SparkSession, fits: DetectorFits, path: str) -> None:
    """Write the fits as Parquet tables under ``path``, which must not exist yet."""
    iforest.save_model(spark, fits.forest, f"{path}/isolation_forest")
    fits.lof.rows.withColumns({"k": F.lit(fits.lof.k), "cutoff": F.lit(fits.lof.cutoff)}).write.parquet(f"{path}/lof")
    fits.svm.to_frame(spark).write.parquet(f"{path}/svm")
    e = fits.envelope
    spark.createDataFrame([(e.location.tolist(), e.precision.tolist(), float(e.cutoff))],
                          "location array<double>, precision array<array<double>>, cutoff double").write.parquet(f"{path}/envelope")


def load_detectors(spark: SparkSession, path: str) -> DetectorFits:
    """Read what :func:`save_detectors` wrote. The LOF rows stay a table; the rest is small."""
    lof = spark.read.parquet(f"{path}/lof")
    one = lof.select("k", "cutoff").first()
    envelope = spark.read.parquet(f"{path}/envelope").first()
    return DetectorFits(
        iforest.load_model(spark, f"{path}/isolation_forest"), LofFit(lof.drop("k", "cutoff"), one["k"], one["cutoff"]),
        ocsvm.OcsvmFit.from_frame(spark.read.parquet(f"{path}/svm")),
        EllipticFit(np.array(envelope["location"]), np.array(envelope["precision"]), envelope["cutoff"]))


def vote_with_fits(spark: SparkSession, profiles: DataFrame, fits: DetectorFits) -> DataFrame:
    """(subscriber_id, one 0/1 flag per detector, votes) of every complete profile.

    Profiles are standardised by the fitted statistics. The cut-offs stay as
    fitted, so any share of the rows may be flagged.
    """
    z = cut_lineage(transform(complete_features(profiles), fits.forest.scaler).select("subscriber_id", "z"))
    forest = iforest.with_isolation_scores(iforest.raw_scores(spark, z, fits.forest.forest()), fits.forest)
    forest = forest.select("subscriber_id", "z", F.col("label").alias(FLAGS[0]))
    svm = ocsvm.scores(spark, forest, fits.svm).withColumnRenamed("label", FLAGS[2])
    far = -mahalanobis("z", fits.envelope.location, fits.envelope.precision)
    both = svm.withColumn(FLAGS[3], (far < fits.envelope.cutoff).cast("int"))
    lof = lof_novelty(z, fits.lof).select("subscriber_id", F.col("label").alias(FLAGS[1]))
    return both.join(lof, "subscriber_id").select("subscriber_id", *FLAGS, sum(F.col(c) for c in FLAGS).alias("votes"))
