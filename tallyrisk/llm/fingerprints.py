"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint takes each bit from the majority of the hashes of a text's word
runs, so similar texts differ in few bits. A tree parts the fingerprints by
their Hamming distance from chosen ones. By the triangle inequality, two
fingerprints a few bits apart lie in the same branch or close to the border of
both, so a fingerprint is compared only in its own shard and in those whose
border is near.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrisk.llm.batches import kept_for_reuse, prepare, ragged, slices, text_bytes, word_spans
from tallyrisk.operators.components import components
from tallyrisk.operators.joins import with_entry

_BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Hashes per step, which bounds the memory for a text of any length.
STEP = 2**15
#: Fingerprints that a leaf of a tree is to hold, and the most levels of the tree that deals them to shards.
LEAF, LEVELS = 1000, 12
#: About so many fingerprints place the borders of the shards; all of them are dealt.
SAMPLE = 2**18
#: A shard of more rows is compared in parts.
BLOCK_ROWS = 100_000


def simhashes(data: np.ndarray, offsets: np.ndarray, width: int, seed: int) -> np.ndarray:
    """The 64-bit fingerprint of each text's runs of ``width`` words, repeats included.

    A text with fewer words has its whole sequence as one run; one without words has fingerprint 0.
    """
    data = _LOWER[data]
    starts, ends, first = word_spans(data, offsets, _BLANK)
    sizes, words = ends - starts, np.diff(first)
    joined = np.full(int(sizes.sum()) + len(sizes), 32, np.uint8)
    places = np.cumsum(sizes + 1) - sizes - 1
    joined[ragged(places, sizes)] = data[ragged(starts, sizes)]
    runs = np.where(words > 0, np.maximum(words - width + 1, 1), 0)
    owner = np.repeat(np.arange(len(words)), runs)
    begin = ragged(first[:-1], runs)
    last = np.minimum(begin + width, first[1:][owner]) - 1
    raw, votes = joined.tobytes(), np.zeros((len(words), 64), np.int64)
    begin, end = places[begin], places[last] + sizes[last]
    for i in range(0, len(owner), STEP):
        spans = zip(begin[i:i + STEP].tolist(), end[i:i + STEP].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(raw[a:b], seed) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        of = owner[i:i + STEP]
        new = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
        votes[of[new]] += np.add.reduceat(bits, new, axis=0, dtype=np.int64)
    return np.packbits(2 * votes > runs[:, None], axis=1, bitorder="little").view("<u8").ravel()


class Tree:
    """A vantage-point tree over fingerprints; leaves are numbered from the left.

    Children of node i are 2i + 1 (within the radius) and 2i + 2 (beyond it). A
    node whose fingerprints lie too close together to be told apart keeps all
    of them on its left.
    """

    def __init__(self, points: np.ndarray, levels: int, reach: int):
        self.levels, self.reach, inner = levels, reach, 2**levels - 1
        self.point, self.radius = np.zeros(inner, np.uint64), np.full(inner, 999, np.int16)
        groups = [points]
        for node in range(inner):
            inside, groups[node] = groups[node], None
            if len(inside) > 8:
                self.point[node], self.radius[node] = self._border(inside)
            near = np.bitwise_count(inside ^ self.point[node]) <= self.radius[node]
            groups += [inside[near], inside[~near]]

    def _border(self, inside: np.ndarray) -> tuple[np.uint64, int]:
        """The point and radius that leave the fewest comparisons; radius 999 if none saves a tenth of them."""
        best = (0.9 * len(inside) ** 2, inside[0], 999)
        for point in inside[::max(1, len(inside) // 8)][:8]:
            up_to = np.cumsum(np.bincount(np.bitwise_count(inside ^ point), minlength=65))
            padded = np.r_[np.zeros(self.reach, np.int64), up_to, np.full(self.reach, len(inside))]
            visits_left, misses_right = padded[2 * self.reach:], padded[:65]
            work = up_to * visits_left + (len(inside) - up_to) * (len(inside) - misses_right)
            best = min(best, (float(work.min()), point, int(work.argmin())))
        return best[1:]

    def leaves(self, points: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for every leaf that may hold a fingerprint within ``reach`` bits of the row's."""
        row, node = np.arange(len(points)), np.zeros(len(points), np.int64)
        for _ in range(self.levels):
            away = np.bitwise_count(points[row] ^ self.point[node]).astype(np.int16)
            left, right = away - reach <= self.radius[node], away + reach > self.radius[node]
            row, node = np.r_[row[left], row[right]], np.r_[2 * node[left] + 1, 2 * node[right] + 2]
        return row, node - (2**self.levels - 1)

    def visits(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, leaf, own): each row's own leaf and later ones with near fingerprints; of two leaves, one side suffices."""
        row, own = self.leaves(points, 0)
        home = np.empty(len(points), np.int64)
        home[row] = own
        row, leaf = self.leaves(points, self.reach)
        later = leaf >= home[row]
        return row[later], leaf[later], leaf[later] == home[row[later]]


def _levels(count: int) -> int:
    return max(0, int(np.ceil(np.log2(max(count, 1) / LEAF))))


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give both ends of every pair the same root, the smallest of theirs."""
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root[:] = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]


def linked(points: np.ndarray, own: np.ndarray, reach: int) -> np.ndarray:
    """For each distinct fingerprint the position of one in its group.

    Groups join fingerprints within ``reach`` bits of each other, where at
    least one of the two is an ``own`` one of the shard.
    """
    root = np.arange(len(points))
    members, guests = np.flatnonzero(own), np.flatnonzero(~own)
    tree = Tree(points[members], _levels(len(members)), reach)
    row, leaf, home = tree.visits(points[members])
    guest, at = tree.leaves(points[guests], reach)
    row, leaf, home = np.r_[members[row], guests[guest]], np.r_[leaf, at], np.r_[home, np.zeros(len(at), bool)]
    order = np.lexsort((~home, leaf))
    row, leaf, home = row[order], leaf[order], home[order]
    bounds = np.flatnonzero(np.r_[True, leaf[1:] != leaf[:-1], True]) if len(leaf) else np.zeros(1, int)
    for i, j in zip(bounds[:-1], bounds[1:], strict=True):
        inside, residents = row[i:j], int(home[i:j].sum())
        step = max(1, 2**21 // (j - i))
        for k in range(0, residents, step):
            part = inside[k:min(k + step, residents)]
            a, b = np.nonzero(np.bitwise_count(points[part][:, None] ^ points[inside]) <= reach)
            _join(root, part[a], inside[b])
    return root


def near_fingerprints(prints: DataFrame, bits: int = 2) -> DataFrame:
    """(id, component_id) of all fingerprints linked by steps of at most ``bits`` differing bits.

    ``prints`` has distinct values in a long column ``fingerprint``; those
    linked with no other are left out. A shard sends on a chain through each of
    its groups, never all pairs.
    """
    prepare()
    count = prints.count()
    chosen = F.pmod(F.xxhash64("fingerprint"), F.lit(max(1, count // SAMPLE))) == 0
    sample = np.sort(prints.where(chosen).toPandas()["fingerprint"].to_numpy(np.int64)).view(np.uint64)
    tree = Tree(np.random.default_rng(0).permutation(sample), min(_levels(count), LEVELS), bits)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for i in range(0, len(values), 4096):
                part = values[i:i + 4096]
                row, leaf, own = tree.visits(part.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(leaf), pa.array(part[row]), pa.array(own)],
                                                 ["shard", "fingerprint", "own"])

    def compare(group: pa.Table) -> pa.Table:
        values = group["fingerprint"].to_numpy()
        root = linked(values.view(np.uint64), group["own"].to_numpy(), bits)
        moved = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": pa.array(values[moved]), "b": pa.array(values[root[moved]])})

    dealt = kept_for_reuse(prints.select("fingerprint").mapInArrow(deal, "shard long, fingerprint long, own boolean"))
    parts = dealt.groupBy("shard").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts"))
    mine = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    blocks = dealt.join(F.broadcast(parts), "shard").select(  # one row for each of at most 2 ** LEVELS shards
        "*", mine.alias("mine"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    blocks = blocks.select("shard", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"),
                           "fingerprint", "own")
    return components(blocks.groupBy("shard", "low", "high").applyInArrow(compare, "a long, b long"))


def simhash_groups(docs: DataFrame, width: int = 3, bits: int = 2, seed: int = 42, text: str = "text",
                   ident: str = "doc_id") -> DataFrame:
    """(id, fingerprint long, component_id) of every document.

    Words are runs without white space, with A-Z in lower case; runs of
    ``width`` words are hashed by XXH64. Documents whose fingerprints differ in
    at most ``bits`` bits are linked; ``component_id`` is the smallest id
    reachable. Null, empty and blank texts have fingerprint 0 and are linked
    like any other. Repeated rows each come back; a null id names no component
    unless all ids of it are null.
    """
    prepare()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in slices(batch.column(1)):
                found = simhashes(data, offsets, width, seed).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), pa.array(found)], ["id", "fingerprint"])

    signed = kept_for_reuse(docs.select(F.col(ident).cast("long").alias("id"), text_bytes(text)).mapInArrow(
        run, "id long, fingerprint long"))
    prints = kept_for_reuse(signed.groupBy("fingerprint").agg(F.min("id").alias("first"), F.count("*").alias("n")))
    groups = near_fingerprints(prints, bits).withColumnRenamed("id", "fingerprint")
    placed = kept_for_reuse(prints.join(groups, "fingerprint", "left").withColumn(
        "component", F.coalesce("component_id", "fingerprint")).drop("component_id"))
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"), F.count("*").alias("n"))
    labels = with_entry(placed, kept_for_reuse(least), "component")
    return with_entry(signed, kept_for_reuse(labels.select("fingerprint", "component_id", "n")), "fingerprint")
