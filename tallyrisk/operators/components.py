"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrisk.config import cut_lineage


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Move the larger (or the smaller) neighbours of every node to its smallest one."""
    both = links.union(links.select("b", "a")).toDF("u", "v") if larger else links.select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = both.join(least, "u")
    moved = moved.where("v > u").select("v", "m") if larger else moved.select("v", "m").union(least.select("u", "m"))
    return moved.toDF("a", "b").where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) of all ids in ``links`` (columns a and b); the component's smallest id names it.

    Alternates two star operations until nothing moves, which takes about as
    many steps as the logarithm of the longest path. Hot nodes are never
    gathered: only their smallest neighbour is.
    """
    links = cut_lineage(links.where("a != b").select("a", "b"))
    before = None
    while True:
        links = cut_lineage(_stars(_stars(links, larger=True), larger=False))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("component_id")).union(
                links.select(F.least("a", "b"), F.least("a", "b"))).distinct()
        before = state
