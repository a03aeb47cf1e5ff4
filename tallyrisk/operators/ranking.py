"""Row numbers within groups that stay balanced when one group is huge.

* With a limit ``n`` the rank is ``row_number() <= n`` over the group; Spark
  applies the limit per group inside every map task before the shuffle, so a
  hot group sends at most ``n`` rows per task.
* Without a limit and without groups, rows are dealt to partitions by range
  (:func:`number_rows`), whose number follows the table.
* Without a limit but with groups every row needs its rank in its group. The first order column is cut
  into quantile buckets (edges from one approximate-quantile pass), rows are
  numbered within (group, bucket), and each bucket adds the row counts of
  the group's earlier buckets (a small count table with a running sum). A
  hot group is thereby spread over as many tasks as there are buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrisk.config import cut_lineage

DEFAULT_BUCKETS = 64


def _order(order: Sequence[tuple[str, bool]]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if asc else F.col(c).desc_nulls_last() for c, asc in order]


def rank_rows(df: DataFrame, group_cols: Sequence[str], order: Sequence[tuple[str, bool]],
              n: int | None = None, rank_col: str = "rank", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``rank_col`` (1-based) within ``group_cols`` by ``order`` (column,
    ascending) pairs; keep ranks ``<= n`` when ``n`` is given. The order must
    be total (end it with a unique column)."""
    group_cols = list(group_cols)
    if n:
        w = Window.partitionBy(*group_cols).orderBy(*_order(order)) if group_cols else \
            Window.orderBy(*_order(order))
        return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(n))
    if not group_cols:
        return number_rows(df, *_order(order), into=rank_col)
    first, asc = order[0]
    key = F.col(first)
    probs = [i / buckets for i in range(1, buckets)]
    edges = df.agg(F.percentile_approx(key, probs, 10000).alias("e")).first()["e"] or []
    edges = sorted(set(e for e in edges if e is not None))
    b = F.lit(0)
    for e in edges:
        b = b + (key >= F.lit(e)).cast("int")
    if not asc:
        b = F.lit(len(edges)) - b
    null_bucket = -1 if asc else len(edges) + 1
    bucketed = df.withColumn("_b", F.coalesce(b, F.lit(null_bucket)))
    local = bucketed.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*group_cols, "_b").orderBy(*_order(order))))
    counts = bucketed.groupBy(*group_cols, "_b").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0))).drop("_c")
    keys = group_cols + ["_b"]
    offsets = offsets.select(*[F.col(k).alias(f"_o{i}") for i, k in enumerate(keys)], "_off")
    cond = None
    for i, k in enumerate(keys):
        c = local[k].eqNullSafe(offsets[f"_o{i}"])
        cond = c if cond is None else cond & c
    joined = local.join(offsets, cond, "inner")
    return joined.withColumn(rank_col, (F.col("_local") + F.col("_off")).cast("long")).drop(
        "_b", "_local", "_off", *[f"_o{i}" for i in range(len(keys))])


def number_rows(df: DataFrame, *order: Column, into: str = "rank") -> DataFrame:
    """Number all rows 1, 2, 3 and so on by a total order, without bringing them into one task.

    Rows are dealt to partitions by range and sorted there; each partition adds
    the rows of those before it. The table of row counts that is broadcast has
    one row per partition.
    """
    within = F.monotonically_increasing_id()  # the partition, then 33 bits for the row's place in it
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", within)
    # The ranges come from a sample, so a task that runs again must find the same ones.
    ranged = cut_lineage(ranged).withColumn("_range", F.shiftright("_row", 33))
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")
    place = F.col("_row").bitwiseAND(F.lit(2**33 - 1)) + F.col("_before") + 1
    return ranged.join(F.broadcast(counts.select("_range", before.alias("_before"))), "_range").withColumn(
        into, place).drop("_row", "_range", "_before")
