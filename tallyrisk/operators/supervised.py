"""Supervised fraud classification on labelled rows.

Features are the six profile features plus two behaviour features; the
split is stratified and reproducible from a seed whatever the partitioning;
the positive class is weighted by the class balance of the training split;
the model is MLlib's gradient-boosted trees.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk.operators.quantiles import order_statistics
from tallyrisk.sources.schemas import PROFILE_FEATURES

MODEL_FEATURES = PROFILE_FEATURES + ("usage_ratio", "is_odd_hour")
_HASH_BITS = (1 << 52) - 1  # keep split keys exact as doubles


def behaviour_features(df: DataFrame) -> DataFrame:
    """Add ``usage_ratio = usage_mb / avg_usage_mb`` (0 on a zero or null divisor
    or a null usage) and ``is_odd_hour`` (1 for hours 23 and 0 to 5)."""
    ratio = F.when((F.col("avg_usage_mb") == F.lit(0.0)) | F.col("avg_usage_mb").isNull() | F.col("usage_mb").isNull(),
                   F.lit(0.0)).otherwise(F.col("usage_mb") / F.col("avg_usage_mb"))
    hour = F.col("login_hour")
    odd = F.when((hour == 23) | ((hour >= 0) & (hour <= 5)), F.lit(1)).otherwise(F.lit(0))
    return df.withColumns({"usage_ratio": ratio, "is_odd_hour": odd.cast("int")})


def stratified_split(df: DataFrame, label: str = "label", key: str = "row_id", test: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Add ``split`` ('train' / 'test'): per class, the rows with the
    ``round(test * class size)`` smallest seeded hashes of their key go to test.

    The cut-off hash of each class is an exact order statistic found without
    sorting the class in one task, so the split is the same for any
    partitioning and scales with the table.
    """
    h = F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit(_HASH_BITS)).cast("double")
    keyed = df.withColumn("_h", h)
    sizes = {r[label]: int(r["n"]) for r in keyed.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    cond = F.lit(False)
    for cls, n in sizes.items():
        k = int(round(test * n + 1e-9))
        if k <= 0:
            continue
        rows = keyed.where(F.col(label).eqNullSafe(F.lit(cls))).select("_h")
        cut = order_statistics(rows, ["_h"], {"_h": [k - 1]}, {"_h": n}).get(("_h", k - 1))
        if cut is None:
            cut = rows.agg(F.max("_h")).first()[0] if k >= n else rows.agg(F.min("_h")).first()[0]
        cond = cond | (F.col(label).eqNullSafe(F.lit(cls)) & (F.col("_h") <= F.lit(cut)))
    return keyed.withColumn("split", F.when(cond, F.lit("test")).otherwise(F.lit("train"))).drop("_h")


def class_weights(df: DataFrame, label: str = "label") -> tuple[DataFrame, DataFrame]:
    """(one-row balance table, rows with a ``weight`` column): positive weight is
    negatives / positives (null without positives), negatives weigh 1."""
    bal = df.agg(F.count_if(F.col(label) == 0).alias("negatives"), F.count_if(F.col(label) == 1).alias("positives"))
    bal = bal.select(
        F.col("negatives").cast("long"), F.col("positives").cast("long"),
        F.try_divide(F.col("negatives").cast("double"), F.col("positives").cast("double")).alias("pos_weight"),
        F.try_divide(F.col("positives").cast("double"), (F.col("negatives") + F.col("positives")).cast("double"))
        .alias("fraud_rate"),
    )
    pos_weight = bal.select("pos_weight").scalar()
    weighted = df.withColumn("weight", F.when(F.col(label) == 1, F.coalesce(pos_weight, F.lit(1.0))).otherwise(1.0))
    return bal, weighted


@dataclass
class ClassifierRun:
    model: PipelineModel
    predictions: DataFrame
    report: DataFrame
    auc: float


def model_input(df: DataFrame) -> DataFrame:
    """Behaviour features added and nulls in model features as 0."""
    out = behaviour_features(df)
    return out.fillna(0, subset=list(MODEL_FEATURES))


def train_boosted(train: DataFrame, label: str = "label", trees: int = 300, depth: int = 4, rate: float = 0.08,
                  sampling: float = 0.9, seed: int = 42) -> PipelineModel:
    """Gradient-boosted trees (log loss) with the ``weight`` column."""
    assembler = VectorAssembler(inputCols=list(MODEL_FEATURES), outputCol="features")
    gbt = GBTClassifier(labelCol=label, featuresCol="features", weightCol="weight", maxIter=trees, maxDepth=depth,
                        stepSize=rate, subsamplingRate=sampling, featureSubsetStrategy=str(sampling),
                        lossType="logistic", seed=seed)
    return Pipeline(stages=[assembler, gbt]).fit(train)


def classification_report(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy and averages."""
    c = scored.groupBy(F.col(label).cast("int").alias("y"), F.col(prediction).cast("int").alias("p")).count().collect()
    counts = {(r["y"], r["p"]): r["count"] for r in c}
    classes = sorted({y for y, _ in counts} | {p for _, p in counts})
    total = sum(counts.values())
    rows = []
    for k in classes:
        tp = counts.get((k, k), 0)
        pred = sum(v for (y, p), v in counts.items() if p == k)
        sup = sum(v for (y, p), v in counts.items() if y == k)
        prec = tp / pred if pred else 0.0
        rec = tp / sup if sup else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        rows.append((str(k), prec, rec, f1, float(sup)))
    acc = sum(counts.get((k, k), 0) for k in classes) / total if total else 0.0
    rows.append(("accuracy", None, None, acc, float(total)))
    if rows[:-1]:
        per = rows[:-1]
        rows.append(("macro avg", sum(r[1] for r in per) / len(per), sum(r[2] for r in per) / len(per),
                     sum(r[3] for r in per) / len(per), float(total)))
        rows.append(("weighted avg", sum(r[1] * r[4] for r in per) / total, sum(r[2] * r[4] for r in per) / total,
                     sum(r[3] * r[4] for r in per) / total, float(total)))
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame(rows, "class string, precision double, recall double, f1 double, support double")


def train_fraud_classifier(rows: DataFrame, seed: int = 42, trees: int = 300) -> ClassifierRun:
    """Split, weight, train and evaluate; predictions are the held-out rows."""
    data = stratified_split(model_input(rows), seed=seed).persist()
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    _, weighted = class_weights(train)
    model = train_boosted(weighted.persist(), trees=trees, seed=seed)
    scored = model.transform(test.withColumn("weight", F.lit(1.0)))
    scored = scored.select(
        "row_id", F.col("label").cast("int"), F.col("prediction").cast("int"),
        vector_to_array("probability")[1].alias("probability"), "rawPrediction",
    ).persist()
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC", numBins=0).evaluate(scored)
    return ClassifierRun(model, scored.drop("rawPrediction"), classification_report(scored), auc)
