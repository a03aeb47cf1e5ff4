"""Mixing sources to target word counts by entropy balancing.

Each source has a target. Among all rates of 0 to 2 copies per document that
meet the targets, the balanced ones stay closest to one copy each in relative
entropy, in which a document counts by its words over their logarithm. Their
odds are exponentially tilted: ``rate / (2 - rate) = exp(dual * log(1 + words))``,
so a source that is to grow takes more of its long documents, and one that is to
shrink gives them up first. The duals solve a convex problem by Newton steps,
each of which sums rates over all documents. The rates are then rounded into
whole copies. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrisk.llm.batches import WORD, kept_for_reuse

NEWTON_STEPS = 40
#: A dual moves by no more than this in one step, and is settled within the second number.
LONGEST_STEP, SETTLED = 0.5, 1e-9
#: Rows of one size are numbered in so many independent parts.
PARTS = 64


def with_words(docs: DataFrame, text: str = "text", into: str = "size") -> DataFrame:
    """Add the number of words of each text (null: 0)."""
    return docs.withColumn(into, F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long"))


def source_targets(sized: DataFrame, source: str = "source", size: str = "size", share: float = 1.5,
                   weights: tuple[float, ...] = (5.0, 2.0, 1.0), most: float = 2.0) -> DataFrame:
    """Target words of each source: (key, source_size, target).

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``share`` times all words. No target exceeds ``most`` times its source's
    words; what it would have had beyond goes to the others by weight. The
    table has one row per source.
    """
    totals = sized.groupBy(F.col(source).alias("key")).agg(F.sum(size).alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("key").isNull(), "key")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    room = (F.lit(most) * F.col("source_size")).alias("room")
    ranked = totals.select("*", weight.alias("weight"), room)
    # Sources fill up in order of room by weight: the level is where what is left, spread by weight, fits.
    order = Window.orderBy(F.col("room") / F.col("weight"), F.col("key").isNull(), "key")
    all_rows = Window.partitionBy()
    left = F.lit(share) * F.sum("source_size").over(all_rows) - (F.sum("room").over(order) - F.col("room"))
    open_weight = F.sum("weight").over(all_rows) - (F.sum("weight").over(order) - F.col("weight"))
    level = ranked.select("*", (left / open_weight).alias("level"))
    fits = F.min(F.when(F.col("level") <= F.col("room") / F.col("weight"), F.struct(
        (F.col("room") / F.col("weight")).alias("at"), "level"))).over(all_rows)["level"]
    target = F.least(F.col("room"), F.coalesce(fits * F.col("weight"), F.col("room")))
    return level.select("key", "source_size", target.cast("double").alias("target"))


def _key(source: str) -> Column:
    """A source's name that is never null."""
    return F.to_json(F.struct(F.col(source).alias("s"))).alias("_key")


def balanced_duals(counts: DataFrame, targets: DataFrame, most: float = 2.0) -> DataFrame:
    """(_key, dual) of every source with words to take and room to spare.

    ``counts`` has the number ``_n`` of documents by ``_key`` and ``_size``, and
    ``targets`` the ``target`` by ``_key``. The dual of a source is where the
    words of its tilted documents add up to its target.
    """
    room = counts.groupBy("_key").agg(F.sum(F.col("_size") * F.col("_n")).alias("words"))
    duals = targets.join(room, "_key").where((F.col("target") > 0) & (F.col("target") < most * F.col("words") * (1 - 1e-9)))
    duals = kept_for_reuse(duals.select("_key", "target", F.lit(0.0).alias("dual"), F.lit(1.0).alias("step")))
    feature = F.log1p("_size")
    share = 1 / (1 + F.exp(-F.col("dual") * feature))
    words = most * F.col("_size") * F.col("_n") * share
    for _ in range(NEWTON_STEPS):
        sums = counts.join(duals, "_key").groupBy("_key", "target", "dual").agg(
            F.sum(words).alias("taken"), F.sum(words * (1 - share) * feature).alias("slope"))
        step = F.greatest(F.least((F.col("target") - F.col("taken")) / F.col("slope"), F.lit(LONGEST_STEP)), F.lit(-LONGEST_STEP))
        duals = kept_for_reuse(sums.select("_key", "target", (F.col("dual") + step).alias("dual"), step.alias("step")))
        if not (duals.agg(F.max(F.abs("step"))).first()[0] or 0) > SETTLED:
            break
    return duals.select("_key", F.round("dual", 7).alias("dual"))


def mix(sized: DataFrame, targets: DataFrame, source: str = "source", size: str = "size",
        order: str = "doc_id", most: float = 2.0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, how often the mix takes each document.

    A document gets its tilted rate rounded down or up. Rounding carries what is
    left from one document of a source to the next in order of size, longest
    first, so that a source misses its target by no more than about its longest
    document. Documents without words are taken once; ties in size go by
    ``order``. Equal rows get copies of their own.
    """
    part = F.pmod(F.xxhash64(F.col(order)), F.lit(PARTS))
    cell = ["_key", "_size", "_part"]
    keyed = lambda df: df.select("*", _key(source), F.col(size).alias("_size"), part.alias("_part"))
    counts = kept_for_reuse(keyed(sized.select(source, size, order)).where("_size > 0").groupBy(*cell).agg(
        F.count("*").alias("_n")))
    sizes = kept_for_reuse(counts.groupBy("_key", "_size").agg(F.sum("_n").alias("_n")))
    targets = targets.select(_key("key"), "source_size", "target")
    duals = balanced_duals(sizes, targets.select("_key", "target"), most)
    tilted = most / (1 + F.exp(-F.col("dual") * F.log1p("_size")))
    full = F.when(F.col("target") > 0, F.lit(most)).otherwise(F.lit(0.0))
    rates = sizes.join(targets.select("_key", "target"), "_key").join(duals, "_key", "left").withColumn(
        "_rate", F.coalesce(tilted, full))
    before = F.sum("_n").over(Window.partitionBy("_key", "_size").orderBy("_part")) - F.col("_n")
    within = counts.select(*cell, before.alias("_within"))
    owed = F.col("_n") * F.col("_rate")
    carried = F.sum(owed).over(Window.partitionBy("_key").orderBy(F.desc("_size"))) - owed
    starts = within.join(rates.select("_key", "_size", "_rate", carried.alias("_carried")), ["_key", "_size"])
    placed = keyed(sized.drop("source_size", "target", "copies")).join(starts, cell, "left").join(targets, "_key")
    rank = F.col("_within") + F.row_number().over(Window.partitionBy(*cell).orderBy(order))
    upto = lambda n: F.floor(F.col("_carried") + n * F.col("_rate") + 0.5)
    copies = F.coalesce(upto(F.col("_rank")) - upto(F.col("_rank") - 1), F.lit(1)).cast("int")
    return placed.withColumn("_rank", rank).withColumn("copies", copies).drop(
        *cell, "_within", "_carried", "_rank", "_rate")
