"""Joins that stay balanced when a few keys hold many of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_entry(rows: DataFrame, entries: DataFrame, key: str) -> DataFrame:
    """Join each row with its key's only entry, whose column ``n`` says how many rows have the key.

    Fewer than a thousand keys can each have over a thousandth of all rows.
    Their entries are broadcast, so that no such key fills a task.
    """
    total = entries.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") * 1000 > total
    hot = F.broadcast(entries.where(frequent).drop("n"))
    others = rows.join(hot.select(key), key, "left_anti").join(entries.where(~frequent).drop("n"), key)
    return rows.join(hot, key).unionByName(others)
