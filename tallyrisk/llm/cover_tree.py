"""Exact top-k inner products by a dual traversal of cover trees.

Queries and rows are indexed alike, in trees whose nodes cover their members
within a radius. A pair of nodes is skipped when no inner product across it can
reach the worst k-th score among the node's queries.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrisk.llm.batches import prepare
from tallyrisk.llm.vectors import FOUND, best, distinct_enough, found_table, matrix, search_blocks, usable

LEAF = 256
SAMPLE = 512
#: The score of no row.
NONE = np.iinfo(np.int64).min


@dataclass
class Node:
    """Rows within ``radius`` of ``center``, and the nodes that cover them more closely."""

    members: np.ndarray
    center: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def build(points: np.ndarray, members: np.ndarray | None = None, leaf: int = LEAF) -> Node:
    """A cover tree: the members of each child lie within half the parent's radius of its center."""
    root = None
    open_ = [(None, np.arange(len(points)) if members is None else members)]
    while open_:
        parent, inside = open_.pop()
        center = points[inside[0]]
        distance = np.sqrt(((points[inside] - center) ** 2).sum(1))
        node = Node(inside, center, float(distance.max()))
        if parent is None:
            root = node
        else:
            parent.children.append(node)
        if len(inside) <= leaf or node.radius == 0:
            continue
        groups, left = [], inside
        while len(left) and len(groups) < 32:
            near = ((points[left] - points[left[0]]) ** 2).sum(1) <= (node.radius / 2) ** 2
            groups.append(left[near])
            left = left[~near]
        if len(left):  # points too far apart to be covered by few balls: plain shares of them
            groups += np.array_split(left, -(-len(left) // leaf))
        if len(groups) > len(inside) // 16:
            groups = np.array_split(inside, -(-len(inside) // leaf))
        open_ += [(node, g) for g in groups]
    return root


def bound(a: Node, b: Node) -> float:
    """No inner product between members of two nodes is larger; rounding errors included."""
    na, nb = np.sqrt(a.center @ a.center), np.sqrt(b.center @ b.center)
    return float(a.center @ b.center + a.radius * nb + b.radius * na + a.radius * b.radius) * (1 + 1e-12) + 1e-6


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, as 64-bit integers."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] >= 2**53:
        return a.astype(np.int64) @ b.astype(np.int64).T
    return (a @ b.T).astype(np.int64)


def top_products(rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray]:
    """(scores, ids) of the ``k`` best rows of each query; id -1 where there are fewer.

    ``floor`` is a score that each query's k-th result is known to reach.
    """
    scores = np.full((len(queries), k), NONE)
    found = np.full((len(queries), k), -1, np.int64)
    worst = floor.copy()
    top, other = build(queries), build(rows)
    heap, turn = [(-bound(top, other), 0, top, other)], 0
    while heap:
        most, _, a, b = heapq.heappop(heap)
        if -most < worst[a.members].min():
            continue
        if not a.children and not b.children:
            new = products(queries[a.members], rows[b.members])
            new[query_ids[a.members][:, None] == ids[b.members]] = NONE
            all_scores = np.hstack([scores[a.members], new])
            all_ids = np.hstack([found[a.members], np.broadcast_to(ids[b.members], new.shape)])
            order = np.lexsort((all_ids, ~all_scores), axis=1)[:, :k]
            scores[a.members] = np.take_along_axis(all_scores, order, 1)
            found[a.members] = np.take_along_axis(all_ids, order, 1)
            worst[a.members] = np.maximum(worst[a.members], scores[a.members][:, -1])
            continue
        split = b if b.children and (not a.children or b.radius >= a.radius) else a
        for child in split.children:
            pair = (a, child) if split is b else (child, b)
            turn += 1
            heapq.heappush(heap, (-bound(*pair), turn, *pair))
    found[scores == NONE] = -1
    return scores, found


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0) -> DataFrame:
    """The ``k`` rows of highest inner product for each query: (query_id, rank, vec_id, score long).

    ``vectors`` and ``queries`` have ``vec_id`` and ``embedding``; components
    count as ``floor(scale * x)``. A row is no candidate for its own id; ties
go to the smaller id. Scores must fit 64 bits. Repeated rows count once. Rows that can't be compared (see ``usable``) take no
    part. A fixed sample of the longest rows gives each query a first bound.
    """
    prepare()
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = distinct_enough(usable(vectors).withColumn("vector", whole), k)
    wanted = usable(queries).withColumn("vector", whole).dropDuplicates()
    length = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    first = rows.orderBy(length.desc(), "vec_id").limit(SAMPLE).toPandas()
    first_ids = first["vec_id"].to_numpy()
    first_rows = np.array(first["vector"].tolist(), np.float64)

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        if not block.num_rows or not asked.num_rows:
            return found_table([], [], np.empty(0, np.int64))
        x, q, query_ids = matrix(block["vector"]), matrix(asked["vector"]), asked["vec_id"].to_numpy()
        known = products(q, first_rows)
        known[query_ids[:, None] == first_ids] = NONE
        floor = np.sort(known, 1)[:, -k] if known.shape[1] >= k else np.full(len(q), NONE)
        scores, ids = top_products(x, block["vec_id"].to_numpy(), q, query_ids, floor, k)
        query, place = np.nonzero(ids >= 0)
        return found_table(query_ids[query], ids[query, place], scores[query, place])

    return best(search_blocks(rows, wanted, search, FOUND.replace("double", "long")), k, largest=True)
