"""Weighted combination of rule and anomaly scores into a decision.

``final = 0.4 * rule + 0.6 * ml`` in doubles, in that order, on the
unrounded scores; BLOCK from 0.75, REVIEW from 0.45, else ALLOW, decided
before rounding (so rule 0 with ml 0.75 gives 0.44999999999999996 and
ALLOW). A fired hard-block rule forces 1.0 and BLOCK.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrisk.functions.rounding import r4

RULE_WEIGHT = 0.4
ML_WEIGHT = 0.6
BLOCK_THRESHOLD = 0.75
REVIEW_THRESHOLD = 0.45


def final_raw(rule: Column, ml: Column) -> Column:
    return F.lit(RULE_WEIGHT) * rule + F.lit(ML_WEIGHT) * ml


def decision(final: Column, hard_block: Column | None = None) -> Column:
    d = (
        F.when(final >= F.lit(BLOCK_THRESHOLD), F.lit("BLOCK"))
        .when(final >= F.lit(REVIEW_THRESHOLD), F.lit("REVIEW"))
        .otherwise(F.lit("ALLOW"))
    )
    if hard_block is not None:
        d = F.when(F.coalesce(hard_block, F.lit(False)), F.lit("BLOCK")).otherwise(d)
    return d


def final_score(final: Column, hard_block: Column | None = None) -> Column:
    s = r4(final)
    if hard_block is not None:
        s = F.when(F.coalesce(hard_block, F.lit(False)), F.lit(1.0)).otherwise(s)
    return s


def ensemble_decision(log: DataFrame) -> DataFrame:
    """Re-derive final score and decision of logged predictions.

    ml is ``ml_score``, else ``fraud_score``, else 0. Logged rows carry no
    hard-block flag; a ``hard_block`` column is honoured where present.
    """
    ml = F.coalesce(F.col("ml_score"), F.col("fraud_score"), F.lit(0.0))
    fin = final_raw(F.col("rule_score"), ml)
    hb = F.col("hard_block") if "hard_block" in log.columns else None
    dec = decision(fin, hb)
    return log.select(
        "prediction_id",
        final_score(fin, hb).alias("final_score"),
        dec.alias("decision"),
        (dec != F.lit("ALLOW")).alias("is_fraud"),
    )
