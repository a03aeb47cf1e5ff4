"""Hard negatives: rows of other labels that score close to an anchor's positives.

The anchors of a block form a minimum spanning tree. A row's score at an anchor
differs from its score at the parent by no more than the edge's length times
the row's norm, so the parent's scores bound the child's. Only rows whose bounds
reach into a wanted window of scores are scored again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrisk.llm.batches import kept_for_reuse, prepare
from tallyrisk.llm.vectors import distinct_enough, matrix, search_blocks, usable

FOUND = "anchor_id long, window long, vec_id long, score long"


def spanning_tree(points: np.ndarray) -> list[tuple[int, int, float]]:
    """(point, parent, distance) of a minimum spanning tree, parents first; the first point is its own parent."""
    near, parent = np.full(len(points), np.inf), np.zeros(len(points), int)
    near[:1], open_, out = 0, np.ones(len(points), bool), []
    for _ in range(len(points)):
        at = int(np.where(open_, near, np.inf).argmin())
        out.append((at, int(parent[at]), float(near[at])))
        open_[at] = False
        away = np.sqrt(((points - points[at]) ** 2).sum(1))
        closer = open_ & (away < near)
        near[closer], parent[closer] = away[closer], at
    return out


def bounded_scores(rows: np.ndarray, anchors: np.ndarray, allowed: np.ndarray, windows: list[list[tuple[int, int]]],
                   k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(anchor, positions, scores): rows that may be among the ``k`` best in one of the anchor's windows.

    Rows and anchors hold whole numbers, and scores are exact. ``allowed`` says
    which rows (columns) an anchor (row) may have.
    """
    x, centers = rows.astype(np.float64), anchors.astype(np.float64)
    norms, tree = np.sqrt((x**2).sum(1)), spanning_tree(centers)
    if np.abs(x).max() * np.abs(centers).max() * x.shape[1] < 2**53:
        rows, anchors = x, centers  # products of doubles are exact, and faster
    children = np.bincount([parent for _, parent, _ in tree], minlength=len(tree))
    bounds = {}
    for at, parent, distance in tree:
        if at == parent:
            low, high = np.full(len(x), -np.inf), np.full(len(x), np.inf)
            needed = np.ones(len(x), bool)
        else:
            low, high = bounds[parent]
            reach = distance * norms
            reach += 1e-12 * (np.abs(low) + np.abs(high) + reach) + 1e-6  # for rounding
            low, high, needed = low - reach, high + reach, np.zeros(len(x), bool)
        for least, most in windows[at]:
            inside = low[allowed[at] & (low >= least) & (high <= most)]
            floor = max(least, np.partition(inside, -k)[-k]) if len(inside) >= k else least
            needed |= allowed[at] & (high >= floor) & (low <= most)
        hit = np.flatnonzero(needed)
        scores = rows[hit] @ anchors[at]
        low[hit] = high[hit] = scores
        bounds[at] = low, high
        children[parent] -= 1
        for done in {at, parent}:
            if not children[done]:
                bounds.pop(done, None)
        mine = allowed[at][hit]
        yield at, hit[mine], scores[mine].astype(np.int64)


def _search(rows: DataFrame, anchors: DataFrame, k: int, same_label: bool, low: int = 0, high: int = 0) -> DataFrame:
    """The ``k`` best rows of the anchor's label, or of other labels in the window below each of its ``windows``."""

    def run(block: pa.Table, asked: pa.Table) -> pa.Table:
        out = [np.empty((4, 0), np.int64)]
        if block.num_rows and asked.num_rows:
            ids, anchor_ids = block["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
            alike = asked["label"].to_numpy()[:, None] == block["label"].to_numpy()
            allowed = alike & (anchor_ids[:, None] != ids) if same_label else ~alike
            names = asked["windows"].to_pylist()
            spans = [[(-(2**63), 2**63) if same_label else (-(-low * p // 100), high * p // 100) for p in w] for w in names]
            for at, hit, scores in bounded_scores(matrix(block["vector"], np.int64), matrix(asked["vector"], np.int64),
                                                  allowed, spans, k):
                for name, (least, most) in zip(names[at], spans[at], strict=True):
                    inside = np.flatnonzero((scores >= least) & (scores <= most))
                    best = inside[np.lexsort((ids[hit[inside]], -scores[inside]))[:k]]
                    out.append(np.stack([np.full(len(best), anchor_ids[at]), np.full(len(best), name), ids[hit[best]],
                                         scores[best]]))
        found = np.concatenate(out, axis=1)
        return pa.table({c: pa.array(v) for c, v in zip(("anchor_id", "window", "vec_id", "score"), found, strict=True)})

    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
    return search_blocks(rows, anchors, run, FOUND).withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30,
                   high: int = 90, scale: float = 256.0) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    ``vectors`` and ``anchors`` have ``vec_id``, ``embedding`` and a whole
    number ``label``; components count as ``floor(scale * x)``, and a row's
    score is its inner product with the anchor, which must fit 64 bits. An
    anchor's positives are the ``positives`` best other rows of its label. Of
    the rows of other labels that score between ``low`` and ``high`` percent of
    a positive's score, the ``negatives`` best are returned: (anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score). Ties go to
    the smaller id. A positive that scores below zero has no such rows.

    Rows without a label and rows that can't be compared (see ``usable``) take
    no part; repeated rows count once.
    """
    prepare()
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    ready = lambda df: usable(df.where("label is not null"), keep=("label",)).select(
        "vec_id", whole.alias("vector"), F.col("label").cast("long").alias("label"))
    rows = kept_for_reuse(distinct_enough(ready(vectors), max(positives, negatives), "label"))
    asked = kept_for_reuse(ready(anchors).dropDuplicates())
    found = kept_for_reuse(_search(rows, asked.withColumn("windows", F.array(F.lit(0).cast("long"))), positives, True))
    scores = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("windows"))
    near = _search(rows, asked.join(scores, "vec_id"), negatives, False, low, high)
    return found.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("window")).join(
        near, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), F.col("window").alias("positive_score"),
        F.col("score").alias("negative_score"))
