"""Exact interpolated quantiles without holding a column in one task.

Spark's exact ``percentile`` keeps every distinct value of a column in one
buffer, which does not survive a table with hundreds of millions of
subscribers. Here the order statistics at ``floor`` and ``ceil`` of
``p * (n - 1)`` are narrowed down in rounds of two aggregates:

1. ``percentile_approx`` over the values still in question proposes the value
   at each wanted rank and one on either side of it;
2. counting the rows below and up to each proposed value shows which of them
   has the wanted rank, or between which two it lies.

A round leaves less than a thousandth of the values in question, so two or
three rounds serve any table, and the driver sees a few numbers for each rank.
Quantiles interpolate linearly, as Spark's ``percentile`` and DuckDB's
``quantile_cont`` do.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10000


@dataclass(frozen=True)
class _Range:
    """The values strictly between ``low`` and ``high`` (None: no bound), which have ranks ``start`` to ``stop - 1``."""
    low: float | None
    high: float | None
    start: int
    stop: int

    def only(self, x: Column) -> Column:
        inside = F.lit(True)
        if self.low is not None:
            inside = inside & (x > F.lit(self.low))
        if self.high is not None:
            inside = inside & (x < F.lit(self.high))
        return F.when(inside, x)


def _proposals(df: DataFrame, wanted: dict[tuple[str, int], _Range], accuracy: int) -> dict[str, list]:
    """Values near the wanted ranks, by column and in order."""
    groups: dict[tuple[str, _Range], set[int]] = {}
    for (c, k), among in wanted.items():
        groups.setdefault((c, among), set()).add(k)
    exprs = []
    for i, ((c, among), ranks) in enumerate(groups.items()):
        shares = set()
        for k in ranks:
            share = (k - among.start + 0.5) / (among.stop - among.start)
            shares.add(share)
            if k - 1 not in ranks:
                shares.add(max(0.0, share - 3 / accuracy))
            if k + 1 not in ranks:
                shares.add(min(1.0, share + 3 / accuracy))
        exprs.append(F.percentile_approx(among.only(F.col(c)), F.array(*map(F.lit, sorted(shares))), accuracy).alias(f"v{i}"))
    row = df.agg(*exprs).first()
    found: dict[str, set] = {}
    for i, (c, _) in enumerate(groups):
        found.setdefault(c, set()).update(row[f"v{i}"])
    return {c: sorted(values) for c, values in found.items()}


def order_statistics(df: DataFrame, cols: Sequence[str], ranks: dict[str, Sequence[int]],
                     counts: dict[str, int], accuracy: int = DEFAULT_ACCURACY) -> dict[tuple[str, int], float]:
    """Exact k-th smallest non-null values (0-based ``k``) of several columns with ``counts`` such values."""
    out: dict[tuple[str, int], float] = {}
    wanted = {(c, k): _Range(None, None, 0, counts[c]) for c in cols for k in ranks.get(c, ()) if 0 <= k < counts.get(c, 0)}
    while wanted:
        values = _proposals(df, wanted, accuracy)
        row = df.agg(*(
            count.alias(f"{name}{i}_{j}") for i, c in enumerate(values) for j, v in enumerate(values[c])
            for name, count in (("below", F.count_if(F.col(c) < F.lit(v))), ("upto", F.count_if(F.col(c) <= F.lit(v))))
        )).first()
        placed = {c: [(v, row[f"below{i}_{j}"], row[f"upto{i}_{j}"]) for j, v in enumerate(values[c])]
                  for i, c in enumerate(values)}
        left = {}
        for (c, k), among in wanted.items():
            for v, below, upto in placed[c]:
                if below <= k < upto:
                    out[(c, k)] = float(v)
                    break
                if among.start < upto <= k:
                    among = _Range(v, among.high, upto, among.stop)
                elif k < below < among.stop:
                    among = _Range(among.low, v, among.start, below)
            else:
                left[(c, k)] = among
        wanted = left
    return out


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                    accuracy: int = DEFAULT_ACCURACY) -> dict[str, dict]:
    """Linearly interpolated quantiles at ``p * (n - 1)`` over non-null values.

    Returns ``{col: {"count": n, "min": .., "max": .., p: value, ...}}``;
    quantiles are ``None`` for a column without values. ``df`` is read several
    times, so persist it if it is costly.
    """
    stats = df.agg(*(f(F.col(c)).alias(f"{name}{i}") for i, c in enumerate(cols)
                     for name, f in (("n", F.count), ("min", F.min), ("max", F.max)))).first()
    counts = {c: int(stats[f"n{i}"]) for i, c in enumerate(cols)}
    ends = {(c, k): float(stats[f"{name}{i}"]) for i, c in enumerate(cols) if counts[c]
            for name, k in (("min", 0), ("max", counts[c] - 1))}
    around = {(c, p): (math.floor(p * (n - 1)), math.ceil(p * (n - 1))) for c, n in counts.items() if n for p in probs}
    ranks = {c: {k for p in probs for k in around[(c, p)] if (c, k) not in ends} for c in cols if counts[c]}
    order = ends | order_statistics(df, cols, ranks, counts, accuracy)
    result: dict[str, dict] = {}
    for i, c in enumerate(cols):
        result[c] = {"count": counts[c], "min": stats[f"min{i}"], "max": stats[f"max{i}"]}
        for p in probs:
            if not counts[c]:
                result[c][p] = None
                continue
            k0, k1 = around[(c, p)]
            v0, v1 = order[(c, k0)], order[(c, k1)]
            result[c][p] = v0 if k0 == k1 else v0 + (p * (counts[c] - 1) - k0) * (v1 - v0)
    return result
