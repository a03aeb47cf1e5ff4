"""Steps that the vector searches share: usable rows, blocks, and merging of results."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS, QUERY_ROWS = 4096, 1024
FOUND = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame, vector: str = "embedding", ident: str = "vec_id", zero: bool = True,
           keep: tuple[str, ...] = ()) -> DataFrame:
    """(vec_id, vector) of rows that can be compared, and the columns to ``keep``.

    Left out are null ids and vectors, vectors with a null, NaN or infinite
    component, those of another length than most, and with ``zero=False`` all
    zeros.
    """
    x = F.col(vector)
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.select(F.col(ident).cast("long").alias("vec_id"), x.alias("vector"), *keep).where(
        F.col("vec_id").isNotNull() & (F.size(x) > 0) & sound)
    if not zero:
        rows = rows.where(F.exists("vector", lambda v: v != 0))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (common.n if common else 0))


def distinct_enough(rows: DataFrame, k: int, *same: str) -> DataFrame:
    """Of rows with equal vectors (and equal in ``same``) the ``k`` + 1 smallest ids: no answer of ``k`` rows needs more.

    Rows that repeat an id with its vector count once.
    """
    order = Window.partitionBy("vector", *same).orderBy("vec_id")
    few = rows.withColumn("_n", F.dense_rank().over(order)).where(F.col("_n") <= k + 1).drop("_n")
    return few.dropDuplicates(["vector", *same, "vec_id"])


def matrix(column: pa.ChunkedArray, kind: type = np.float64) -> np.ndarray:
    """A column of equally long vectors as a matrix, of doubles if not said otherwise."""
    flat = column.combine_chunks()
    return np.asarray(flat.flatten(), kind).reshape(len(flat), -1)


def search_blocks(rows: DataFrame, queries: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table],
                  schema: str = FOUND) -> DataFrame:
    """Run ``search`` on every block of rows with every block of queries; the best found come from ``best``."""
    blocks = lambda df, n: max(1, -(-df.count() // n))
    row_blocks, query_blocks = blocks(rows, BLOCK_ROWS), blocks(queries, QUERY_ROWS)
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.withColumn("_row_block", own(row_blocks)).withColumn("_query_block", every(query_blocks))
    right = queries.withColumn("_query_block", own(query_blocks)).withColumn("_row_block", every(row_blocks))
    keys = ["_row_block", "_query_block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, schema)


def found_table(query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.Table:
    return pa.table({"query_id": pa.array(query_ids, pa.int64()), "vec_id": pa.array(ids, pa.int64()),
                     "score": pa.array(scores, None if isinstance(scores, np.ndarray) else pa.float64())})


def best(found: DataFrame, k: int, largest: bool) -> DataFrame:
    """The ``k`` best of each query, ranked from 1; ties go to the smaller ``vec_id``."""
    score = F.desc("score") if largest else F.asc("score")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(score, "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
