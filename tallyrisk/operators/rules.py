"""Threshold rules: payload features, rule scores and rule calibration.

A rule fires when its feature is strictly above its upper limit; the rule
score is the fired points over the set's normaliser, capped at 1. Rule sets
are small configuration tables: they are read once per run and compiled
into column expressions (literals), so scoring is one projection with no
join and no Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyrisk.functions.rounding import r4
from tallyrisk.operators.quantiles import exact_quantiles


@dataclass(frozen=True)
class Rule:
    name: str
    feature: str
    upper_limit: float
    points: int
    hard_block: bool = False


@dataclass(frozen=True)
class RuleSet:
    name: str
    rules: tuple[Rule, ...]
    max_raw_score: float = 100.0

    def ordered(self) -> list[Rule]:
        """Rules in name order, the order fired rules are listed in."""
        return sorted(self.rules, key=lambda r: r.name)


# The shipped serving rules: (name, feature, upper limit, points); normaliser 115.
SHIPPED_RULES = RuleSet(
    "shipped",
    (
        Rule("rule_01", "total_usage_mb", 575.610489, 15),
        Rule("rule_02", "total_download_mb", 378.046620, 10),
        Rule("rule_03", "total_upload_mb", 158.931903, 10),
        Rule("rule_04", "avg_usage_mb", 127.762145, 20),
        Rule("rule_05", "max_usage_mb", 252.694410, 25),
        Rule("rule_06", "Number_of_sessions", 14.5, 15),
        Rule("rule_07", "upload_ratio", 5.144918, 5),
    ),
    115.0,
)

# Calibration: features tested by rule_01..rule_07 and the points each rule gets.
CALIBRATION_FEATURES = (
    "total_usage_mb", "total_download_mb", "total_upload_mb", "avg_usage_mb",
    "max_usage_mb", "Number_of_sessions", "upload_ratio",
)
CALIBRATION_POINTS = (15, 15, 10, 10, 10, 10, 10)
CALIBRATION_MAX_RAW_SCORE = 100.0
# The vote rule recorded with a calibrated set: fires at 3 or more detectors, 20 points.
VOTE_RULE_NAME = "rule_08"
VOTE_RULE_MINIMUM = 3
VOTE_RULE_POINTS = 20


def load_rule_sets(rules: DataFrame) -> dict[str, RuleSet]:
    """Rule sets from a rule table (rule_set, rule, feature, upper_limit, points,
    hard_block, max_raw_score). The table is configuration of fixed, small size."""
    by_set: dict[str, list] = {}
    norm: dict[str, float] = {}
    for row in rules.select("rule_set", "rule", "feature", "upper_limit", "points",
                            "hard_block", "max_raw_score").distinct().collect():
        by_set.setdefault(row["rule_set"], []).append(
            Rule(row["rule"], row["feature"], float(row["upper_limit"]), int(row["points"]),
                 bool(row["hard_block"]))
        )
        norm[row["rule_set"]] = float(row["max_raw_score"])
    return {name: RuleSet(name, tuple(rs), norm[name]) for name, rs in by_set.items()}


def rule_set_frame(spark: SparkSession, rule_set: RuleSet) -> DataFrame:
    """A rule set as a table in the rule-table layout."""
    rows = [(rule_set.name, r.name, r.feature, float(r.upper_limit), int(r.points), bool(r.hard_block),
             float(rule_set.max_raw_score)) for r in rule_set.ordered()]
    schema = "rule_set string, rule string, feature string, upper_limit double, points int, " \
             "hard_block boolean, max_raw_score double"
    return spark.createDataFrame(rows, schema)


def profile_payload(df: DataFrame) -> DataFrame:
    """Add the scoring payload of a profile-shaped frame, with the serving fallbacks.

    Download and upload default to 0, total to download + upload, average and
    maximum to total, sessions to 1, login hour to 0; ``usage_mb`` equals the
    total and ``upload_ratio = upload / (download + 1)``.
    """
    dl = F.coalesce(F.col("total_download_mb").cast("double"), F.lit(0.0))
    ul = F.coalesce(F.col("total_upload_mb").cast("double"), F.lit(0.0))
    total = F.coalesce(F.col("total_usage_mb").cast("double"), dl + ul)
    cols = {
        "p_download": dl,
        "p_upload": ul,
        "p_total": total,
    }
    df = df.withColumns(cols)
    login = F.coalesce(F.col("login_hour").cast("int"), F.lit(0)) if "login_hour" in df.columns else F.lit(0)
    return df.withColumns({
        "p_avg": F.coalesce(F.col("avg_usage_mb").cast("double"), F.col("p_total")),
        "p_max": F.coalesce(F.col("max_usage_mb").cast("double"), F.col("p_total")),
        "p_sessions": F.coalesce(F.col("Number_of_sessions").cast("long"), F.lit(1).cast("long")),
        "p_login_hour": login,
        "p_upload_ratio": F.try_divide(F.col("p_upload"), F.col("p_download") + F.lit(1.0)),
    })


PAYLOAD_FEATURES = {
    "total_download_mb": "p_download",
    "total_upload_mb": "p_upload",
    "total_usage_mb": "p_total",
    "usage_mb": "p_total",
    "avg_usage_mb": "p_avg",
    "max_usage_mb": "p_max",
    "Number_of_sessions": "p_sessions",
    "login_hour": "p_login_hour",
    "upload_ratio": "p_upload_ratio",
}


def feature_value(df: DataFrame, feature: str) -> Column:
    """The numeric value a rule tests; a feature the row lacks counts as 0."""
    if feature in PAYLOAD_FEATURES and PAYLOAD_FEATURES[feature] in df.columns:
        col = F.col(PAYLOAD_FEATURES[feature])
    elif feature in df.columns:
        col = F.col(feature)
    else:
        return F.lit(0.0)
    return F.coalesce(col.cast("double"), F.lit(0.0))


def rule_columns(df: DataFrame, rule_set: RuleSet) -> dict[str, Column]:
    """points, unrounded rule score, fired names (name order) and hard-block flag."""
    fired = [(r, feature_value(df, r.feature) > F.lit(float(r.upper_limit))) for r in rule_set.ordered()]
    points = F.lit(0)
    for r, f in fired:
        points = points + F.when(f, F.lit(int(r.points))).otherwise(F.lit(0))
    names = F.array_compact(F.array(*[F.when(f, F.lit(r.name)) for r, f in fired])) if fired \
        else F.array().cast(T.ArrayType(T.StringType()))
    block = F.lit(False)
    for r, f in fired:
        if r.hard_block:
            block = block | f
    raw = F.least(points.cast("double") / F.lit(float(rule_set.max_raw_score)), F.lit(1.0))
    return {"points": points.cast("int"), "rule_raw": raw, "triggered_rules": names, "hard_block": block}


def score_rules(df: DataFrame, rule_set: RuleSet) -> DataFrame:
    """Add ``points``, ``rule_raw`` (unrounded), ``rule_score`` (r4),
    ``triggered_rules`` and ``hard_block`` to a payload frame."""
    out = df.withColumns(rule_columns(df, rule_set))
    return out.withColumn("rule_score", r4(F.col("rule_raw")))


def score_rule_sets(df: DataFrame, rule_sets: Sequence[RuleSet]) -> DataFrame:
    """Score a payload frame under several rule sets in one pass: one struct per
    set, exploded into one row per (row, rule_set)."""
    structs = []
    for rs in rule_sets:
        cols = rule_columns(df, rs)
        structs.append(F.struct(
            F.lit(rs.name).alias("rule_set"),
            cols["points"].alias("points"),
            r4(cols["rule_raw"]).alias("rule_score"),
            cols["triggered_rules"].alias("triggered_rules"),
            cols["hard_block"].alias("hard_block"),
        ))
    return df.withColumn("_rs", F.explode(F.array(*structs))).select("*", "_rs.*").drop("_rs")


# ---------------------------------------------------------------- calibration

def iqr_limits(profiles: DataFrame, features: Sequence[str] = CALIBRATION_FEATURES, k: float = 1.5) -> list[dict]:
    """Quartiles, interquartile range and upper fence ``q3 + k * iqr`` per feature,
    over the subscribers with a non-null value. There is no lower fence."""
    qs = exact_quantiles(profiles, list(features), [0.25, 0.75])
    out = []
    for f in features:
        q1, q3 = qs[f][0.25], qs[f][0.75]
        iqr = None if q1 is None else q3 - q1
        out.append({"feature": f, "q1": q1, "q3": q3, "iqr": iqr,
                    "upper_limit": None if iqr is None else q3 + k * iqr})
    return out


IQR_SCHEMA = "feature string, q1 double, q3 double, iqr double, upper_limit double"


def iqr_limits_frame(spark: SparkSession, limits: list[dict]) -> DataFrame:
    return spark.createDataFrame([(d["feature"], d["q1"], d["q3"], d["iqr"], d["upper_limit"]) for d in limits],
                                 IQR_SCHEMA)


def calibrate_rules(limits: list[dict], points: Sequence[int] = CALIBRATION_POINTS,
                    name: str = "calibrated", max_raw_score: float = CALIBRATION_MAX_RAW_SCORE) -> RuleSet:
    """Number the calibrated features as rule_01.. with their fences and points."""
    rules = tuple(
        Rule(f"rule_{i + 1:02d}", d["feature"], float(d["upper_limit"]) if d["upper_limit"] is not None
             else float("inf"), int(p))
        for i, (d, p) in enumerate(zip(limits, points))
    )
    return RuleSet(name, rules, max_raw_score)


def rule_flags(profiles: DataFrame, limits: list[dict]) -> DataFrame:
    """One 0/1 column per feature (value strictly above its fence; null is 0) and their sum."""
    flags = {}
    for d in limits:
        lim = d["upper_limit"]
        c = F.col(d["feature"])
        flags[f"flag_{d['feature']}"] = (F.coalesce(c > F.lit(lim), F.lit(False)) if lim is not None
                                         else F.lit(False)).cast("int")
    total = None
    for name in flags:
        total = F.col(name) if total is None else total + F.col(name)
    return profiles.select("subscriber_id", *[v.alias(k) for k, v in flags.items()]).withColumn(
        "rule_count", total.cast("int"))
