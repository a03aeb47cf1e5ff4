"""Exact neighbour searches over standardised vectors without pairing all rows.

A k-d tree cuts the space into cells: each cut halves its part along the widest
dimension. The cuts come from a bounded sample, but every row is placed, and
every cell knows the box around its rows. Rows with equal vectors are searched
as one. A search first looks through the own cell. Only cells whose box lies
within the distance found there are visited as well, and only rows within it
come back. Inside a cell, a smaller tree of the same kind keeps the comparisons
few.

Distances are Euclidean, summed in the order of the dimensions; ties go to the
smaller id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrisk.config import cut_lineage, ship_code
from tallyrisk.operators.joins import with_entry

#: Rows a cell is to hold, most levels of cuts, and about how many rows place the cuts.
CELL_ROWS, LEVELS, SAMPLE = 8192, 14, 200_000
#: Rows that are compared at once inside a cell.
LEAF_ROWS = 64
#: Visitors that are compared with one cell's rows in a task, and distances computed at once.
VISITORS, STEP = 50_000, 2**20


class Cells:
    """A k-d tree of ``levels`` cuts; children of node i are 2i + 1 and 2i + 2, the last level are the cells."""

    def __init__(self, sample: np.ndarray, levels: int):
        self.levels, self.inner = levels, 2**levels - 1
        self.axis, self.cut = np.zeros(self.inner, int), np.full(self.inner, np.inf)
        self.low = self.high = np.zeros((0, sample.shape[1]))  # no boxes without rows
        parts = [sample]
        for node in range(self.inner):
            inside, parts[node] = parts[node], None
            wide = np.ptp(inside, axis=0) if len(inside) else np.zeros(1)
            if wide.max() > 0:
                axis = int(wide.argmax())
                values = np.sort(inside[:, axis])
                cut = values[(len(values) - 1) // 2]
                self.axis[node] = axis
                self.cut[node] = cut if cut < values[-1] else values[values < cut][-1]
            left = inside[:, self.axis[node]] <= self.cut[node]
            parts += [inside[left], inside[~left]]

    def cell_of(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), int)
        for _ in range(self.levels):
            node = 2 * node + 1 + (x[np.arange(len(x)), self.axis[node]] > self.cut[node])
        return node - self.inner

    def set_boxes(self, cell: np.ndarray, low: np.ndarray, high: np.ndarray, rows: np.ndarray) -> None:
        """Take the boxes and sizes of the cells; a part covers its halves. Empty ones are never near."""
        self.low, self.high = self.lifted(cell, low, np.inf, np.minimum), self.lifted(cell, high, -np.inf, np.maximum)
        self.rows = self.lifted(cell, rows, 0, np.add)

    def lifted(self, cell: np.ndarray, values: np.ndarray, missing: float, join: np.ufunc) -> np.ndarray:
        """Values of all nodes from those of the cells; ``join`` combines the halves of a part."""
        out = np.full((2 * self.inner + 1, *values.shape[1:]), missing, values.dtype)
        out[cell + self.inner] = values
        for level in range(self.levels - 1, -1, -1):
            nodes = np.arange(2**level - 1, 2 ** (level + 1) - 1)
            out[nodes] = join(out[2 * nodes + 1], out[2 * nodes + 2])
        return out

    def farthest(self, x: np.ndarray, node: np.ndarray) -> np.ndarray:
        """No row of the node is farther from ``x`` than this."""
        return np.sqrt((np.maximum(np.abs(self.high[node] - x), np.abs(x - self.low[node])) ** 2).sum(1)) * (1 + 1e-9)

    def bound(self, x: np.ndarray, k: int) -> np.ndarray:
        """A distance within which each row has ``k`` placed rows, if there are so many."""
        if not len(self.low) or self.rows[0] < k:
            return np.full(len(x), np.inf)
        node = self.cell_of(x) + self.inner
        while (few := self.rows[node] < k).any():
            node[few] = (node[few] - 1) // 2
        return self.farthest(x, node)

    def near(self, x: np.ndarray, reach: np.ndarray,
             settled: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(row, cell) for every cell whose box lies within ``reach`` of the row.

        ``settled`` is asked on the way down, with rows, nodes and whether the
        node lies wholly within reach; parts of nodes that it names are left out.
        """
        row, node, level = np.arange(len(x) if len(self.low) else 0), np.zeros(len(x) if len(self.low) else 0, int), 0
        while True:
            gap = np.maximum(np.maximum(self.low[node] - x[row], x[row] - self.high[node]), 0)
            close = np.sqrt((gap**2).sum(1)) <= reach[row] * (1 + 1e-9)
            row, node = row[close], node[close]
            if settled:
                left = ~settled(row, node, self.farthest(x[row], node) <= reach[row])
                row, node = row[left], node[left]
            if level == self.levels:
                return row, node - self.inner
            row, node, level = np.repeat(row, 2), np.repeat(2 * node + 1, 2), level + 1
            node[1::2] += 1


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as a matrix."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(flat.flatten(), float).reshape(len(flat), -1) if len(flat) else np.zeros((0, 1))


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Distance of every row of ``x`` to every row of ``y``."""
    total = np.zeros((len(x), len(y)))
    for a, b in zip(x.T, y.T, strict=True):
        total += (a[:, None] - b) ** 2
    return np.sqrt(total)


def nearest(x: np.ndarray, reach: np.ndarray, y: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, at, distance) of the ``k`` nearest rows of ``y`` within ``reach`` of each row of ``x``, nearest first.

    Ties go to the row of ``y`` that comes first.
    """
    tree = Cells(y, max(0, int(np.ceil(np.log2(len(y) / LEAF_ROWS)))))
    leaf = tree.cell_of(y)
    order = np.argsort(leaf, kind="stable")
    used, starts, sizes = np.unique(leaf[order], return_index=True, return_counts=True)
    members = np.split(order, starts[1:])
    low, high = np.minimum.reduceat(y[order], starts), np.maximum.reduceat(y[order], starts)
    home = np.searchsorted(used, tree.cell_of(x)).clip(max=len(used) - 1)
    turn, found = np.argsort(home, kind="stable"), []
    ends = np.flatnonzero(np.diff(home[turn], append=-1)) + 1
    for start, end in zip(np.r_[0, ends[:-1]], ends, strict=True):
        own = members[home[turn[start]]]
        for i in range(start, end, 4 * LEAF_ROWS):
            rows = turn[i:min(end, i + 4 * LEAF_ROWS)]
            z, within = x[rows], reach[rows]
            if len(own) >= k:
                within = np.minimum(within, np.partition(distances(z, y[own]), k - 1, axis=1)[:, k - 1])
            gap = np.maximum(np.maximum(low - z[:, None], z[:, None] - high), 0)
            close = (np.sqrt((gap**2).sum(2)) <= within[:, None] * (1 + 1e-9)).any(0)
            if not close.any():
                continue
            among = np.sort(np.concatenate([members[m] for m in np.flatnonzero(close)]))
            step = max(1, STEP // len(among))
            for j in range(0, len(rows), step):
                far, most = distances(z[j:j + step], y[among]), within[j:j + step]
                if len(among) > k:
                    most = np.minimum(most, np.partition(far, k - 1, axis=1)[:, k - 1])
                row, at = np.nonzero(far <= most[:, None])
                away = far[row, at]
                best = np.lexsort((at, away, row))
                row, at, away = row[best], at[best], away[best]
                first = np.arange(len(row)) - np.searchsorted(row, row) < k
                found.append((rows[j + row[first]], among[at[first]], away[first]))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True)) if found else (
        np.empty(0, int), np.empty(0, int), np.empty(0))


@dataclass
class Placed:
    """Rows with a vector ``z``, each in its ``cell``."""
    rows: DataFrame
    cells: Cells

    @staticmethod
    def of(rows: DataFrame, cell_rows: int | None = None, weight: str | None = None) -> Placed:
        """Place ``rows``; each counts as many times as its column ``weight`` says."""
        ship_code()
        count, vector = rows.count(), F.col("z")
        draw = F.pmod(F.xxhash64("z"), F.lit(max(1, count // SAMPLE))) == 0
        sample = matrix(rows.where(draw).select("z").distinct().toArrow()["z"])
        sample = sample[np.lexsort(sample.T)] if len(sample) else np.zeros((0, 1))
        cells = Cells(sample, min(LEVELS, max(0, int(np.ceil(np.log2(max(count, 1) / (cell_rows or CELL_ROWS)))))))
        placed = cut_lineage(rows.withColumn("cell", cell_column(cells)))
        dims = range(sample.shape[1])
        boxes = placed.groupBy("cell").agg(
            F.array(*[F.min(vector[i]) for i in dims]).alias("low"), F.array(*[F.max(vector[i]) for i in dims]).alias("high"),
            F.sum(F.col(weight) if weight else F.lit(1)).alias("rows"))
        boxes = boxes.toArrow()  # one row per cell
        if len(boxes):
            cells.set_boxes(boxes["cell"].to_numpy(), matrix(boxes["low"]), matrix(boxes["high"]), boxes["rows"].to_numpy())
        return Placed(placed, cells)


def cell_column(cells: Cells) -> Column:
    @F.arrow_udf("int")
    def cell(z: pa.Array) -> pa.Array:
        return pa.array(cells.cell_of(matrix(z)) if len(z) else [], pa.int32())
    return cell(F.col("z"))


def in_steps(batches: Iterator[pa.RecordBatch], cells: Cells) -> Iterator[pa.RecordBatch]:
    """Parts of the batches so small that even rows near every cell fit in memory."""
    step = int(np.clip(2**21 // (cells.inner + 1), 1, 2048))
    for batch in batches:
        for i in range(0, batch.num_rows, step):
            yield batch.slice(i, step)


def visits(asked: DataFrame, cells: Cells,
           near: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Each row of ``asked`` once for every cell that ``near`` names for it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_steps(batches, cells):
            row, cell = near(part)
            yield pa.RecordBatch.from_arrays([*part.take(pa.array(row)).columns, pa.array(cell, pa.int32())], [*names, "cell"])

    names = [c for c in asked.columns if c != "cell"]
    schema = ", ".join([f"{c} {asked.schema[c].dataType.simpleString()}" for c in names] + ["cell int"])
    return cut_lineage(asked.select(*names).mapInArrow(run, schema))


def compare(placed: DataFrame, visitors: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table],
            schema: str) -> DataFrame:
    """Run ``search`` on every cell's rows with its visitors; a much visited cell is sent to several tasks."""
    crowds = visitors.groupBy("cell").agg(F.ceil(F.count("*") / VISITORS).cast("int").alias("parts"))
    crowds = F.broadcast(crowds)  # one row per cell
    left = placed.join(crowds, "cell").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    right = visitors.join(crowds, "cell").withColumn("part", F.pmod(F.xxhash64("z"), F.col("parts")).cast("int")).drop("parts")
    right = right.select(*[F.col(c).alias(c) for c in right.columns])  # tells its columns from those of the same table on the left
    return left.groupBy("cell", "part").cogroup(right.groupBy("cell", "part")).applyInArrow(search, schema)


def nearest_rows(asked: DataFrame, placed: Placed, k: int, carried: Sequence[str] = ()) -> DataFrame:
    """(q, near) of each vector ``z``, named ``q``: its ``k`` nearest placed rows, nearest first.

    ``near`` holds dist, nid and the ``carried`` columns (doubles) of these rows.
    """
    cells, names = placed.cells, ["dist", "nid", *carried]

    def lists(data: pa.Table, visitors: pa.Table) -> tuple[np.ndarray, list[pa.Array], np.ndarray]:
        """Rows found for each visitor, their columns as lists, and the distance that bounds the search from now on."""
        reach = visitors["reach"].to_numpy().copy()
        data = data.sort_by("nid") if len(data) else data
        row, at, away = nearest(matrix(visitors["z"]), reach, matrix(data["z"]), k) if len(data) and len(visitors) else (
            np.empty(0, int), np.empty(0, int), np.empty(0))
        order = np.argsort(row, kind="stable")
        row, at, away = row[order], at[order], away[order]
        count = np.bincount(row, minlength=len(visitors))
        ends = np.cumsum(count)
        reach[count == k] = away[ends[count == k] - 1]
        columns = [pa.array(away), *[data[c].take(pa.array(at)).combine_chunks() for c in names[1:]]]
        return count, [pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), c) for c in columns], reach

    def at_home(data: pa.Table, visitors: pa.Table) -> pa.Table:
        _, columns, reach = lists(data, visitors)
        return pa.table([visitors["q"], visitors["z"], pa.array(reach), *columns], ["q", "z", "reach", *names])

    def elsewhere(data: pa.Table, visitors: pa.Table) -> pa.Table:
        count, columns, _ = lists(data, visitors)
        return pa.table([visitors["q"], *columns], ["q", *names]).filter(pa.array(count > 0))

    def others(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        z = matrix(part["z"])
        row, cell = cells.near(z, part["reach"].to_numpy(zero_copy_only=False))
        away = cells.cell_of(z)[row] != cell
        return row[away], cell[away]

    @F.arrow_udf("double")
    def bound(z: pa.Array) -> pa.Array:
        return pa.array(cells.bound(matrix(z), k) if len(z) else [], pa.float64())

    kinds = {c: placed.rows.schema[c].dataType.simpleString() for c in names[1:]} | {"dist": "double"}
    schema = ", ".join([f"q {asked.schema['q'].dataType.simpleString()}", *[f"{c} array<{kinds[c]}>" for c in names]])
    first = asked.select("q", "z", bound("z").alias("reach"), cell_column(cells).alias("cell"))
    home = cut_lineage(compare(placed.rows, first, at_home, f"z array<double>, reach double, {schema}"))
    visitors = visits(home.select("q", "z", "reach"), cells, others)
    parts = home.select("q", *names).unionByName(compare(placed.rows, visitors, elsewhere, schema))
    parts = parts.groupBy("q").agg(F.collect_list(F.struct(*names)).alias("parts"))  # one from each visited cell
    rows = F.flatten(F.transform("parts", lambda p: F.transform(p["dist"], lambda _, i: F.struct(
        *[F.get(p[c], i).alias(c) for c in names]))))
    return parts.select("q", F.slice(F.array_sort(rows), 1, k).alias("near"))


def distinct_vectors(rows: DataFrame) -> DataFrame:
    """(z, n, q) of every distinct vector: ``n`` rows have it, and ``q`` is a number of its own."""
    return cut_lineage(rows.groupBy("z").agg(F.count("*").alias("n")).withColumn("q", F.monotonically_increasing_id()))


def first_copies(rows: DataFrame, most: int) -> DataFrame:
    """Of rows with equal vectors, those with the ``most`` smallest ids ``nid``; no others can be among the nearest."""
    rank = F.row_number().over(Window.partitionBy("z").orderBy("nid"))
    return rows.withColumn("_n", rank).where(F.col("_n") <= most).drop("_n")


def knn(queries: DataFrame, data: DataFrame, k: int, key: str = "subscriber_id", vector_col: str = "z",
        exclude_self: bool = True) -> DataFrame:
    """The ``k`` nearest data rows of every query row: (key, nid, dist, nrank).

    ``nid`` is the neighbour's key, ``nrank`` its 1-based position by (distance,
    id). With ``exclude_self`` a data row with the query's key is skipped.
    """
    most = k + exclude_self
    placed = Placed.of(first_copies(data.select(F.col(key).alias("nid"), F.col(vector_col).alias("z")), most))
    asked = queries.select(key, F.col(vector_col).alias("z"))
    vectors = distinct_vectors(asked)
    entries = cut_lineage(vectors.join(nearest_rows(vectors, placed, most), "q").select("z", "n", "near"))
    others = F.filter("near", lambda x: x["nid"] != F.col(key)) if exclude_self else F.col("near")
    return with_entry(asked, entries, "z").select(key, F.posexplode(F.slice(others, 1, k))).select(
        key, "col.nid", "col.dist", (F.col("pos") + 1).alias("nrank"))
