"""Sharding by a k-d tree over document metadata.

Documents with equal texts stay together as one point whose weight is their
bytes. Starting from one cell with all points, every cell is split at the
weighted median along its widest dimension until each holds one shard's share
of the bytes. Medians come from weighted histograms that Spark refines over
the whole table; the driver sees one row per cell and pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrisk.llm.batches import kept_for_reuse
from tallyrisk.operators.joins import with_entry
from tallyrisk.operators.ranking import number_rows

#: A coordinate has 24 bits for the value, then 36 of the text's hash, which order points of equal value.
VALUE_BITS, HASH_BITS, PASS_BITS = 24, 36, 12
BLOCK_ROWS = 50_000


def with_size(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``size``, the UTF-8 bytes of the text plus 1, and ``text_crc32``; null counts as the empty text."""
    data = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumns({"size": F.octet_length(data).cast("long") + 1, "text_crc32": F.crc32(data.cast("binary")),
                             "text_hash": F.xxhash64(data)})


def _numbered(points: DataFrame, column: str) -> DataFrame:
    """Replace a metadata value by its place among all distinct ones, from 1; a null value counts as the empty one."""
    points = points.withColumn(column, F.coalesce(F.col(column), F.lit("")))
    values = points.groupBy(column).agg(F.count("*").alias("n"))
    places = kept_for_reuse(number_rows(values, F.asc(column), into="_place"))
    return with_entry(points, places, column).drop(column).withColumn(column, F.col("_place").cast("double")).drop("_place")


def _medians(cells: DataFrame, wanted: dict[int, float]) -> dict[int, int]:
    """For each cell the first coordinate beyond its weighted quantile.

    ``cells`` has (cell, at, weight); ``wanted`` the weight to leave below.
    Each pass splits the interval that holds the quantile into 4,096.
    """
    low, left = dict.fromkeys(wanted, 0), dict(wanted)
    for shift in range(VALUE_BITS + HASH_BITS - PASS_BITS, -1, -PASS_BITS):
        known = F.create_map(*(F.lit(x) for c in low for x in (c, low[c])))
        goal = F.create_map(*(F.lit(x) for c in left for x in (c, float(left[c]))))
        bin_ = F.shiftright(F.col("at") - known[F.col("cell")], shift)
        sums = cells.select("cell", "weight", bin_.alias("bin")).where(
            F.col("bin").between(0, 2**PASS_BITS - 1)).groupBy("cell", "bin").agg(F.sum("weight").alias("weight"))
        up_to = F.sum("weight").over(Window.partitionBy("cell").orderBy("bin"))
        found = sums.select("*", up_to.alias("up_to")).where(F.col("up_to") >= goal[F.col("cell")]).groupBy(
            "cell").agg(F.min(F.struct("bin", "weight", "up_to")).alias("hit")).collect()
        for row in found:
            low[row.cell] += row.hit.bin << shift
            left[row.cell] -= row.hit.up_to - row.hit.weight
            if not shift and left[row.cell] * 2 > row.hit.weight:
                low[row.cell] += 1  # the last point is mostly below
    return low


def with_cells(points: DataFrame, dimensions: list[str], shards: int) -> DataFrame:
    """Add ``cell``, the shard of each point. Every level of the tree is written before the next one is cut."""
    sizes = {0: shards}  # cells by their first shard, with how many shards they are to become
    points = points.withColumn("cell", F.lit(0))
    of_cell = lambda known: F.create_map(*(F.lit(x) for pair in known.items() for x in pair))[F.col("cell")]
    while any(n > 1 for n in sizes.values()):
        split = {c: n for c, n in sizes.items() if n > 1}
        placed = points.where(F.col("cell").isin(*split))
        spread = placed.groupBy("cell").agg(F.sum("weight").alias("weight"), *(
            (F.max(d) - F.min(d)).alias(d) for d in dimensions)).collect()
        if not spread:
            break
        widest = {r.cell: max(range(len(dimensions)), key=lambda d, r=r: r[dimensions[d]] >> HASH_BITS) for r in spread}
        at = F.array(*dimensions)[of_cell(widest)]
        cuts = _medians(placed.select("cell", "weight", at.alias("at")),
                        {r.cell: r.weight * (split[r.cell] // 2) / split[r.cell] for r in spread})
        beyond = at >= of_cell(cuts)
        cell = F.when(beyond, F.col("cell") + of_cell({c: n // 2 for c, n in split.items()})).otherwise(F.col("cell"))
        points = kept_for_reuse(points.withColumn("cell", cell))
        for c, n in split.items():
            sizes[c], sizes[c + n // 2] = n // 2, n - n // 2
    return points


def shard(docs: DataFrame, shards: int = 16, text: str = "text", order: str = "doc_id",
          metadata: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """Give every document a ``shard`` of nearly equal bytes and a gapless ``slot`` in it.

    Dimensions are the text's size, ``order`` and the ``metadata`` columns; of
    equal texts, the smallest value counts for all. A null or missing value
    sorts first. Equal texts share a shard, so a text whose copies hold more
    than a shard's bytes fills one alone. Returns all columns but the text,
    with ``size`` and ``text_crc32``.
    """
    metadata = tuple(c for c in metadata if c in docs.columns)
    sized = kept_for_reuse(with_size(docs, text).drop(text, "shard", "slot"))
    same = ["text_hash", "text_crc32", "size"]
    points = sized.groupBy(*same).agg(
        F.sum("size").alias("weight"), F.min(F.coalesce(F.col(order).cast("double"), F.lit(0.0))).alias("d_order"),
        *(F.min(F.col(c).cast("string")).alias(f"d_{c}") for c in metadata)).withColumn("d_size", F.log2("size"))
    for c in metadata:
        points = _numbered(kept_for_reuse(points), f"d_{c}")
    dimensions = [*(f"d_{c}" for c in metadata), "d_size", "d_order"]
    points = kept_for_reuse(_with_coordinates(points, same, dimensions))
    placed = with_cells(points, dimensions, shards).select(*same, F.col("cell").cast("int").alias("shard"))
    return number(sized.join(placed, same).drop("text_hash"), order)


def _with_coordinates(points: DataFrame, keys: list[str], dimensions: list[str]) -> DataFrame:
    """Scale every dimension over the table to whole numbers of ``VALUE_BITS``, and append the text's hash."""
    scaled = {c: F.col(c) for c in keys}
    bounds = points.agg(*(F.min(d).alias(f"min_{d}") for d in dimensions), *(F.max(d).alias(f"max_{d}") for d in dimensions)).first()
    tail = F.shiftrightunsigned("text_hash", 64 - HASH_BITS)
    for d in dimensions:
        low, high = bounds[f"min_{d}"] or 0.0, bounds[f"max_{d}"] or 0.0
        value = (F.col(d) - low) / ((high - low) or 1.0) * (2**VALUE_BITS - 1)
        scaled[d] = F.shiftleft(F.floor(value).cast("long"), HASH_BITS) + tail
    return points.select("weight", *(c.alias(n) for n, c in scaled.items()))


def number(placed: DataFrame, order: str = "doc_id") -> DataFrame:
    """Add ``slot``, 0 and up without gaps in each shard, numbered in blocks of about 50,000 rows."""
    rows = placed.groupBy("shard").count().agg(F.max("count")).first()[0] or 0
    placed = placed.withColumn("_block", F.pmod(F.xxhash64(order), F.lit(max(1, rows // BLOCK_ROWS))))
    blocks = placed.groupBy("shard", "_block").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("shard").orderBy("_block")) - F.col("_n")
    slot = F.col("_before") + F.row_number().over(Window.partitionBy("shard", "_block").orderBy(order)) - 1
    return placed.join(blocks.select("shard", "_block", before.alias("_before")), ["shard", "_block"]).withColumn(
        "slot", slot).drop("_block", "_before")
