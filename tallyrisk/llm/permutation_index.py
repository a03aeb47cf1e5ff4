"""Approximate nearest neighbours by a permutation index.

Near vectors see the same landmarks in a similar order. Every vector is
represented by its nearest pivots in order, and posted under each of them with
its position. A query reads the lists of its own pivots, ranks vectors by the
footrule distance between the two orders, and measures the true distance of the
best ranked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrisk.llm.batches import prepare
from tallyrisk.llm.vectors import best, distinct_enough, found_table, matrix, search_blocks, usable


SAMPLE = 2048


def spread_out(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` distinct vectors, each the farthest from those before it.

    Landmarks that crowd together tell few vectors apart.
    """
    if not len(sample):
        return np.zeros((1, 1))
    chosen, away = [0], ((sample - sample[0]) ** 2).sum(1)
    while len(chosen) < count and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, ((sample - sample[chosen[-1]]) ** 2).sum(1))
    return sample[chosen]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    """Numbers of the ``length`` nearest pivots of each vector, nearest first."""
    far = (pivots**2).sum(1) - 2 * vectors @ pivots.T
    return np.argsort(far, axis=1, kind="stable")[:, :length]


class InvertedFiles:
    """Postings of one block of vectors: under each pivot, which vectors have it at which position."""

    def __init__(self, orders: np.ndarray, pivots: int):
        rows, self.length = orders.shape
        flat = orders.ravel()
        by_pivot = np.argsort(flat, kind="stable")
        self.row = (by_pivot // self.length).astype(np.int32)
        self.credit = (self.length - by_pivot % self.length).astype(np.int32)
        self.start = np.searchsorted(flat[by_pivot], np.arange(pivots + 1))
        self.rows = rows

    def closeness(self, order: np.ndarray) -> np.ndarray:
        """Falls as the footrule distance to ``order`` rises; a pivot missing on one side counts as just past its end.

        The distance is a constant less twice the sum, over shared pivots, of
        how far the later of the two positions is from the end.
        """
        total = np.zeros(self.rows, np.int32)
        for position, pivot in enumerate(order.tolist()):
            a, b = self.start[pivot], self.start[pivot + 1]
            total[self.row[a:b]] += np.minimum(self.credit[a:b], self.length - position)
        return total


def needed_share(sample: np.ndarray, landmarks: np.ndarray, length: int, k: int, recall: float) -> float:
    """Share of the best ranked rows that held ``recall`` of the true ``k`` nearest ones, tried within the sample."""
    if len(sample) <= k:
        return 1.0
    orders, places = nearest_pivots(sample, landmarks, length), []
    files = InvertedFiles(orders, len(landmarks))
    for i in range(0, len(sample), max(1, len(sample) // 64)):
        away = ((sample - sample[i]) ** 2).sum(1)
        away[i] = np.inf
        place = np.empty(len(sample))
        place[np.argsort(-files.closeness(orders[i]), kind="stable")] = np.arange(len(sample))
        places.append(place[np.argpartition(away, k)[:k]])
    return float(np.quantile(np.concatenate(places), recall) + 1) / len(sample)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, pivots: int = 256, length: int = 128,
            recall: float = 0.98, least: int = 300) -> DataFrame:
    """The ``k`` nearest rows found for each query: (query_id, rank, vec_id, score).

    ``vectors`` and ``queries`` have ``vec_id`` and ``embedding``; a row is no
    candidate for its own id. The score is the Euclidean distance in double
    precision; ties go to the smaller id. Every usable row is indexed; only the
    landmarks come from a sample, of at most ``SAMPLE`` rows. In each block of
    rows the best ranked are measured, but at least ``least``. How many it takes
    for ``recall`` of the true neighbours is found by brute force within the
    sample, so vectors that permutations tell apart badly get more of them
    measured. With ``recall=1`` every row is measured and the result is exact.
    Rows and queries that can't be compared (see ``usable``) and all-zero
    vectors take no part; repeated rows count once.
    """
    prepare()
    rows = usable(vectors, zero=False)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()["vector"]
    sample = np.array(sample.tolist(), np.float64)
    landmarks = spread_out(sample, pivots)
    length = min(length, len(landmarks))
    share = 1.0 if recall >= 1 else needed_share(sample, landmarks, length, k, recall)

    def search(block: pa.Table, wanted: pa.Table) -> pa.Table:
        if not block.num_rows or not wanted.num_rows:
            return found_table([], [], [])
        x, ids = matrix(block["vector"]), block["vec_id"].to_numpy()
        q, query_ids = matrix(wanted["vector"]), wanted["vec_id"].to_numpy()
        files = InvertedFiles(nearest_pivots(x, landmarks, length), len(landmarks))
        measured = min(len(x), max(least, int(np.ceil(share * len(x))), k + 1))
        out = []
        for query, query_id, order in zip(q, query_ids, nearest_pivots(q, landmarks, length), strict=True):
            near = np.argpartition(-files.closeness(order), measured - 1)[:measured]
            near = near[ids[near] != query_id]
            score = np.sqrt(((x[near] - query) ** 2).sum(1))
            top = np.lexsort((ids[near], score))[:k]
            out.append((np.full(len(top), query_id), ids[near][top], score[top]))
        return found_table(*map(np.concatenate, zip(*out, strict=True)))

    return best(search_blocks(distinct_enough(rows, k), usable(queries, zero=False).dropDuplicates(), search), k,
                largest=False)
