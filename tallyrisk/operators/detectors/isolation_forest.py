"""Isolation Forest (Liu, Ting and Zhou, 2008) as Spark jobs.

Fit
    Each tree isolates ``m = min(256, n)`` rows drawn without replacement.
    Rows are drawn by a seeded hash of their key: a bounded pool of about
    ``trees * m`` rows is kept by hash (never the whole table), the pool is
    paired with the tree ids, and each tree keeps its ``m`` smallest hashes
    (a ``row_number() <= m`` window, limited per group before the shuffle).
    Trees grow in parallel, one ``applyInPandas`` group per tree, into a
    node table whose size is bounded by ``trees * (2m - 1)`` rows whatever
    the data size.

Score
    The node table is broadcast (bounded as above) and every row is scored
    in Arrow batches of its vector alone, walking all trees at once with
    NumPy. Path length is depth plus ``c(leaf size)``; the raw score is
    ``-2^(-mean path / c(m))``, lower is stranger.

Cut-off and bounds
    The cut-off is the exact interpolated ``contamination`` quantile of the
    training scores; ``label = 1`` when the score is below it. The min and
    max training scores map later scores to a 0-1 fraud score.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyrisk.config import cut_lineage, ship_code
from tallyrisk.operators.detectors.neighbours import matrix
from tallyrisk.operators.detectors.standardize import Scaler
from tallyrisk.operators.quantiles import exact_quantiles

EULER_GAMMA = 0.5772156649
MODEL_VERSION = "IsolationForest_v1"
#: Rows that walk the trees at once; their nodes stay in the processor's cache.
SCORE_ROWS = 256

NODE_SCHEMA = T.StructType([
    T.StructField("tree", T.IntegerType()),
    T.StructField("node", T.IntegerType()),
    T.StructField("feature", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("left", T.IntegerType()),
    T.StructField("right", T.IntegerType()),
    T.StructField("size", T.LongType()),
    T.StructField("depth", T.IntegerType()),
])


def average_path_length(n: np.ndarray | float) -> np.ndarray:
    """c(n): mean path length of an unsuccessful search in a binary search tree of n items."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    two = n == 2
    big = n > 2
    out[two] = 1.0
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    return out


def grow_tree(pdf: pd.DataFrame, seed: int, max_depth: int) -> pd.DataFrame:
    """Grow one isolation tree from its sample (columns tree, z)."""
    tree = int(pdf["tree"].iloc[0])
    X = np.asarray(pdf["z"].tolist(), dtype=float)
    rng = np.random.default_rng([seed, tree])
    rows = []
    stack = [(0, np.arange(len(X)), 0)]
    next_id = 1
    while stack:
        node, idx, depth = stack.pop()
        if depth >= max_depth or len(idx) <= 1:
            rows.append((tree, node, -1, 0.0, -1, -1, len(idx), depth))
            continue
        sub = X[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if len(candidates) == 0:
            rows.append((tree, node, -1, 0.0, -1, -1, len(idx), depth))
            continue
        f = int(rng.choice(candidates))
        thr = float(lo[f] + rng.random() * (hi[f] - lo[f]))
        if thr <= lo[f]:
            thr = float(np.nextafter(lo[f], hi[f]))
        go_left = sub[:, f] < thr
        left, right = next_id, next_id + 1
        next_id += 2
        rows.append((tree, node, f, thr, left, right, 0, depth))
        stack.append((right, idx[~go_left], depth + 1))
        stack.append((left, idx[go_left], depth + 1))
    return pd.DataFrame(rows, columns=[f.name for f in NODE_SCHEMA.fields])


@dataclass
class Forest:
    """Node arrays of a fitted forest, padded to [trees, nodes]."""
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    path: np.ndarray  # depth + c(leaf size) at leaves
    sample_size: int
    max_depth: int

    @staticmethod
    def from_nodes(nodes: pd.DataFrame, sample_size: int) -> "Forest":
        trees = int(nodes["tree"].max()) + 1
        width = int(nodes["node"].max()) + 1
        shape = (trees, width)
        feature = np.full(shape, -1, dtype=np.int64)
        threshold = np.zeros(shape)
        left = np.zeros(shape, dtype=np.int64)
        right = np.zeros(shape, dtype=np.int64)
        path = np.zeros(shape)
        t, n = nodes["tree"].to_numpy(), nodes["node"].to_numpy()
        feature[t, n] = nodes["feature"].to_numpy()
        threshold[t, n] = nodes["threshold"].to_numpy()
        left[t, n] = np.maximum(nodes["left"].to_numpy(), 0)
        right[t, n] = np.maximum(nodes["right"].to_numpy(), 0)
        path[t, n] = nodes["depth"].to_numpy() + average_path_length(nodes["size"].to_numpy())
        return Forest(feature, threshold, left, right, path, sample_size, int(nodes["depth"].max()))

    def to_arrays(self) -> dict:
        """Plain arrays for broadcasting (no class needed to unpickle)."""
        return {"feature": self.feature, "threshold": self.threshold, "left": self.left, "right": self.right,
                "path": self.path, "sample_size": self.sample_size, "max_depth": self.max_depth}

    @staticmethod
    def from_arrays(a: dict) -> "Forest":
        return Forest(a["feature"], a["threshold"], a["left"], a["right"], a["path"], a["sample_size"],
                      a["max_depth"])

    def score(self, X: np.ndarray) -> np.ndarray:
        """Raw scores ``-2^(-mean path / c(m))`` of the rows of X."""
        # Nodes are named by their place in the flattened arrays; leaves lead to themselves.
        here = np.arange(self.feature.size).reshape(self.feature.shape)
        inner, roots = self.feature >= 0, here[:, 0]
        left = np.where(inner, roots[:, None] + self.left, here)
        right = np.where(inner, roots[:, None] + self.right, here)
        feature = np.maximum(self.feature, 0)
        n = len(X)
        mean_path = np.zeros(n)
        for i in range(0, n, SCORE_ROWS):
            x = X[i:i + SCORE_ROWS]
            start = np.arange(len(x))[:, None] * x.shape[1]
            node = np.repeat(roots[None], len(x), axis=0)
            for _ in range(self.max_depth):
                go_left = x.take(start + feature.take(node)) < self.threshold.take(node)
                node = np.where(go_left, left.take(node), right.take(node))
            mean_path[i:i + SCORE_ROWS] = self.path.take(node).mean(axis=1)
        cm = float(average_path_length(np.array([self.sample_size]))[0])
        return -np.power(2.0, -mean_path / cm) if cm > 0 else -np.ones(n)


@dataclass
class IsolationModel:
    """Everything serving needs: feature scaler, forest, cut-off and score bounds."""
    scaler: Scaler
    nodes: pd.DataFrame
    sample_size: int
    cutoff: float
    lo: float
    hi: float
    contamination: float = 0.01
    version: str = MODEL_VERSION

    def forest(self) -> Forest:
        return Forest.from_nodes(self.nodes, self.sample_size)


def sample_trees(df: DataFrame, key: str, trees: int, m: int, n: int, seed: int) -> DataFrame:
    """Each tree's ``m`` rows, drawn without replacement by seeded hash ranks.

    A tree's sample is its ``m`` rows with the smallest 31-bit hash of (seed,
    tree, key). Every row draws its own trees: those where its hash is not far
    above the expected ``m``-th smallest. A tree left with fewer than ``m``
    candidates is redrawn from all rows, so the sample is exact whatever the
    data size.
    """
    from pyspark.sql import Window

    def draw(tree):
        return F.xxhash64(F.lit(seed), tree, F.col(key)).bitwiseAND(F.lit(0x7FFFFFFF))

    def paired(keep: float) -> DataFrame:
        own = F.filter(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: draw(t) < F.lit(int(keep * 2147483648.0)))
        return df.select(key, "z", F.explode(own).alias("tree")).withColumn("_u", draw(F.col("tree")))

    keep = min(1.0, 4.0 * m / max(n, 1))
    # Below 1.0 there are about 4 m candidates for a tree, whatever the table size.
    candidates = cut_lineage(paired(keep)) if keep < 1.0 else paired(keep)
    if keep < 1.0 and candidates.groupBy("tree").count().where(F.col("count") >= F.lit(m)).count() < trees:
        candidates = paired(1.0)
    w = Window.partitionBy("tree").orderBy("_u", key)
    return candidates.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= m).drop("_r", "_u")


def fit_forest(df: DataFrame, key: str = "subscriber_id", trees: int = 200, max_samples: int = 256,
               seed: int = 42) -> tuple[pd.DataFrame, int]:
    """Grow the forest on the standardised vectors ``z``; returns (node table, m).

    Without rows the forest is one leaf of size 0."""
    n = df.count()
    if n == 0:
        return pd.DataFrame([(0, 0, -1, 0.0, -1, -1, 0, 0)], columns=[f.name for f in NODE_SCHEMA.fields]), 0
    m = min(max_samples, n)
    max_depth = int(math.ceil(math.log2(m))) if m > 1 else 0
    ship_code()
    samples = sample_trees(df, key, trees, m, n, seed)
    nodes = (
        samples.select("tree", "z")
        .groupBy("tree")
        .applyInPandas(lambda pdf: grow_tree(pdf, seed, max_depth), NODE_SCHEMA)
        .toPandas()
    )
    return nodes, m


def raw_scores(spark: SparkSession, df: DataFrame, forest: Forest, vector_col: str = "z",
               out: str = "raw_score") -> DataFrame:
    """Add the raw isolation score of each row. Only the vectors pass through Python, in Arrow batches."""
    ship_code()
    bc = spark.sparkContext.broadcast(forest.to_arrays())

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        f = Forest.from_arrays(bc.value)
        for z in batches:
            yield pa.array(f.score(matrix(z)) if len(z) else [], pa.float64())

    return df.withColumn(out, F.arrow_udf(score, "double")(F.col(vector_col)))


def fit_isolation_model(spark: SparkSession, df: DataFrame, scaler: Scaler, key: str = "subscriber_id",
                        trees: int = 200, max_samples: int = 256, contamination: float = 0.01,
                        seed: int = 42) -> tuple[IsolationModel, DataFrame]:
    """Fit the forest on ``z`` and derive the cut-off and score bounds from the
    training scores. Returns the model and the scored training rows.

    A model fitted on no rows calls every row ordinary: fraud score 0, no flag."""
    nodes, m = fit_forest(df, key, trees, max_samples, seed)
    forest = Forest.from_nodes(nodes, m)
    scored = raw_scores(spark, df, forest)
    scored = scored.persist()
    if m == 0:
        return IsolationModel(scaler, nodes, m, -2.0, -2.0, -1.0, contamination), scored
    q = exact_quantiles(scored, ["raw_score"], [contamination])["raw_score"]
    model = IsolationModel(scaler, nodes, m, float(q[contamination]), float(q["min"]), float(q["max"]),
                           contamination)
    return model, scored


def with_isolation_scores(df: DataFrame, model: IsolationModel) -> DataFrame:
    """Add margin, label and the 0-1 fraud score from a scored frame's raw_score."""
    rng = model.hi - model.lo
    rng = rng if rng != 0 else 1.0
    ml = F.least(F.greatest(F.lit(1.0) - (F.col("raw_score") - F.lit(model.lo)) / F.lit(rng), F.lit(0.0)), F.lit(1.0))
    return df.withColumns({
        "margin": F.col("raw_score") - F.lit(model.cutoff),
        "label": (F.col("raw_score") < F.lit(model.cutoff)).cast("int"),
        "ml_raw": ml,
    })


def save_model(spark: SparkSession, model: IsolationModel, path: str) -> None:
    """Store scaler, node table and bounds as Parquet parameter tables under ``path``
    (which must not exist yet; a fitted model is never overwritten)."""
    model.scaler.to_frame(spark).write.parquet(os.path.join(path, "scaler"))
    spark.createDataFrame(model.nodes, NODE_SCHEMA).write.parquet(os.path.join(path, "forest"))
    spark.createDataFrame(
        [(model.sample_size, model.cutoff, model.lo, model.hi, model.contamination, model.version)],
        "sample_size long, cutoff double, lo double, hi double, contamination double, version string",
    ).write.parquet(os.path.join(path, "bounds"))


def load_model(spark: SparkSession, path: str) -> IsolationModel:
    """Read a model written by :func:`save_model`."""
    scaler = Scaler.from_frame(spark.read.parquet(os.path.join(path, "scaler")))
    nodes = spark.read.parquet(os.path.join(path, "forest")).toPandas()
    b = spark.read.parquet(os.path.join(path, "bounds")).first()
    return IsolationModel(scaler, nodes, int(b["sample_size"]), b["cutoff"], b["lo"], b["hi"],
                          b["contamination"], b["version"])
