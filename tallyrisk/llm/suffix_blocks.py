"""Blockwise suffix sorting with a difference cover.

Any two positions have a common distance, smaller than the cover's period, at
which both fall on sampled positions. So the sampled suffixes are ranked first;
then one bucket of suffixes at a time is sorted by its leading bytes, and ties
that last longer are settled by the ranks of the samples they both reach.
"""

from __future__ import annotations

import numpy as np

PERIOD = 32
WORDS = PERIOD // 8
BUCKET = 100_000


def difference_cover(period: int) -> list[int]:
    """Residues of which some two differ by every distance below ``period``; greedily chosen."""
    cover, open_ = [0], set(range(1, period))
    while open_:
        gain = lambda x: len(open_ & {d % period for c in cover for d in (x - c, c - x)})
        best = max(range(1, period), key=gain)
        open_ -= {d % period for c in cover for d in (best - c, c - best)}
        cover.append(best)
    return sorted(cover)


def shifts(cover: list[int], period: int) -> np.ndarray:
    """For residues i and j the smallest step that puts both on the cover."""
    inside = np.isin(np.arange(period), cover)
    out = np.zeros((period, period), np.int64)
    for i in range(period):
        for j in range(period):
            out[i, j] = next(d for d in range(period) if inside[(i + d) % period] and inside[(j + d) % period])
    return out


COVER = difference_cover(PERIOD)
SHIFTS = shifts(COVER, PERIOD)


def words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position as one number that sorts like them."""
    rows = np.lib.stride_tricks.as_strided(text, (len(text) - 7, 8), (1, 1))
    return np.ascontiguousarray(rows).view(">u8").ravel().astype(np.uint64)


def dense(order: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Ranks from 0, equal for equal keys, given the order that sorts them."""
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


def sample_ranks(words: np.ndarray, depth: int) -> np.ndarray:
    """Rank of each sampled suffix by at least ``depth`` bytes, -1 elsewhere.

    Ranks by one period come from its words; each doubling joins the ranks of
    two samples that lie next to each other.
    """
    at = np.flatnonzero(np.isin(np.arange(len(words) - PERIOD) % PERIOD, COVER))
    columns = [words[at + 8 * k] for k in range(WORDS)]
    rank = np.full(len(words) + 2 * depth + PERIOD, -1, np.int64)
    rank[at] = dense(np.lexsort(columns[::-1]), *columns)
    known = PERIOD
    while known < depth:
        key = rank[at] << 32 | rank[at + known] + 1
        rank[at] = dense(np.argsort(key, kind="stable"), key)
        known *= 2
    return rank


def same_start(words: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Whether the suffixes at ``a`` and ``b`` share their first ``length`` bytes."""
    alive = np.arange(len(a))
    for k in [*range(0, length - 7, 8), length - 8]:
        alive = alive[words[a[alive] + k] == words[b[alive] + k]]
    out = np.zeros(len(a), bool)
    out[alive] = True
    return out


def settle(suffixes: np.ndarray, group: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Order within groups of suffixes that tie by one period.

    All groups are split side by side, each around its middle suffix, until
    every group is a single suffix or equal throughout.
    """
    out = np.arange(len(suffixes))
    open_ = out[np.r_[False, group[1:] == group[:-1]] | np.r_[group[1:] == group[:-1], False]]
    place = open_.copy()
    label = group[open_]
    while len(open_):
        first = np.flatnonzero(np.r_[True, label[1:] != label[:-1]])
        size = np.diff(np.r_[first, len(label)])
        own = suffixes[open_]
        pivot = np.repeat(own[first + size // 2], size)
        step = SHIFTS[own % PERIOD, pivot % PERIOD]
        side = np.sign(ranks[own + step] - ranks[pivot + step])
        number = np.repeat(np.arange(len(first)), size)
        key = number * 3 + side + 1
        order = np.argsort(key, kind="stable")
        open_, key, side = open_[order], key[order], side[order]
        out[place] = open_
        alone = np.r_[True, key[1:] != key[:-1]] & np.r_[key[1:] != key[:-1], True]
        again = (side != 0) & ~alone
        open_, label, place = open_[again], key[again], place[again]
    return suffixes[out]


def repeated(text: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """Which of the given suffixes share their first ``length`` bytes with another of them.

    ``text`` must go on for ``length`` bytes after the last suffix.
    """
    text = np.concatenate([text, np.zeros(2 * length + 2 * PERIOD, np.uint8)])
    words = words_at(text)
    ranks = sample_ranks(words, length)
    head = words[suffixes]
    by_head = np.argsort(head, kind="stable")
    head = head[by_head]
    edges = np.flatnonzero(np.r_[True, head[1:] != head[:-1], True])
    found = np.zeros(len(suffixes), bool)
    i = 0
    while i < len(suffixes):
        j = int(edges[max(np.searchsorted(edges, i + BUCKET, "right") - 1, np.searchsorted(edges, i, "right"))])
        index = by_head[i:j]
        bucket = suffixes[index]
        columns = [words[bucket + 8 * k] for k in range(WORDS)]
        order = np.lexsort(columns[::-1])
        group = dense(order, *columns)[order]
        sorted_ = settle(bucket[order], group, ranks)
        equal = same_start(words, sorted_[1:], sorted_[:-1], length)
        hit = sorted_[np.r_[False, equal] | np.r_[equal, False]]
        found[index] = np.isin(bucket, hit)
        i = j
    return found
