"""Backtests of threshold rule sets on labelled subscriber rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyrisk.operators.rules import RuleSet, feature_value, rule_columns


def _clean_features(rows: DataFrame) -> DataFrame:
    """Numbers with null and NaN as 0, and the upload ratio (0 where its divisor is)."""
    number = lambda c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))
    numeric = [f.name for f in rows.schema.fields if isinstance(f.dataType, T.NumericType) and f.name != "label"]
    ratio = F.coalesce(F.try_divide("total_upload_mb", F.col("total_download_mb") + 1), F.lit(0.0))
    return rows.select("label", *[number(c).alias(c) for c in numeric]).withColumn("upload_ratio", ratio)


def _share(part: str, whole: Column | str) -> Column:
    return F.coalesce(F.try_divide(F.col(part).cast("double"), whole), F.lit(0.0))


def evaluate_rule_sets(rows: DataFrame, rule_sets: Sequence[RuleSet]) -> DataFrame:
    """How much known fraud (label 1) each rule set catches: flagged, fraud_flagged, precision, recall, roc_auc.

    A row is flagged where at least one rule fires. The ROC-AUC is exact, with
    equal scores counting half. Rows are counted by score, of which a set can
    give no more than its rules have combinations, so the pairs that it stands
    for are never formed and no task sees more than those counts. It is null
    where all rows have one label.
    """
    rows = _clean_features(rows)
    results = []
    for rs in rule_sets:
        cols = rule_columns(rows, rs)
        results.append(F.struct(F.lit(rs.name).alias("rule_set"), cols["rule_raw"].alias("score"),
                                (F.size(cols["triggered_rules"]) > 0).alias("hit")))
    fraud = F.col("label") == 1
    by_score = rows.select((fraud).alias("fraud"), F.inline(F.array(*results))).groupBy("rule_set", "score").agg(
        F.count_if("fraud").alias("fraud"), F.count_if(~F.col("fraud")).alias("normal"),
        F.count_if("hit").alias("flagged"), F.count_if(F.col("hit") & F.col("fraud")).alias("fraud_flagged"))
    below = F.sum("normal").over(Window.partitionBy("rule_set").orderBy("score")) - F.col("normal")
    won = F.col("fraud").cast("double") * (below + F.col("normal") / 2)
    total = by_score.withColumn("won", won).groupBy("rule_set").agg(
        *[F.sum(c).alias(c) for c in ("flagged", "fraud_flagged", "fraud", "normal", "won")])
    return total.select(
        "rule_set", "flagged", "fraud_flagged", _share("fraud_flagged", "flagged").alias("precision"),
        _share("fraud_flagged", "fraud").alias("recall"),
        F.try_divide("won", F.col("fraud").cast("double") * F.col("normal")).alias("roc_auc"))


def rule_firings(rows: DataFrame, rule_sets: Sequence[RuleSet]) -> DataFrame:
    """Per rule of each set: how many labelled rows it fires on and what share of them are fraud."""
    rows = _clean_features(rows)
    fired = [F.struct(F.lit(rs.name).alias("rule_set"), F.lit(r.name).alias("rule"),
                      (feature_value(rows, r.feature) > r.upper_limit).alias("fired"))
             for rs in rule_sets for r in rs.ordered()]
    counts = rows.select("label", F.inline(F.array(*fired))).groupBy("rule_set", "rule").agg(
        F.count_if("fired").alias("firings"), F.count_if(F.col("fired") & (F.col("label") == 1)).alias("fraud"))
    return counts.select("rule_set", "rule", "firings", _share("fraud", "firings").alias("fraud_share"))
