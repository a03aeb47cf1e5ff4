"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Documents with the same set of shingles are one from the start. Bands of the
signatures propose candidates; the signatures of a pair are compared batch by
batch, and the pair is dropped as soon as the posterior chance that its
similarity reaches the threshold falls below a chosen miss probability. What
survives is confirmed on the full sets.

Pairs within a band's bucket are not all written out. Every member is first
compared with the bucket's smallest id. A member that may still be similar to
one of another component is then compared with that whole component, until one
link is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrisk.llm.batches import binary_array, kept_for_reuse, prepare, ragged, slices, text_bytes
from tallyrisk.operators.components import components

BANDS, ROWS = 32, 5
HASHES = BANDS * ROWS
BATCH = 32
MISS = 1e-4
BLOCK_ROWS = 1000

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
_RANDOM = np.random.default_rng(7)
_CODES = _RANDOM.integers(1, 2**63, 256, np.uint64)[_LOWER.astype(int)]
_FACTORS = _RANDOM.integers(0, 2**63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 2**63, HASHES, np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def _stir(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's runs of ``width`` words.

    A text with fewer words has its whole sequence as one shingle; one without words has none.
    """
    blank = _BLANK[data]
    before = np.r_[True, blank[:-1]]
    before[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(~blank & before)
    after = np.r_[blank[1:], True]
    after[offsets[1:][offsets[1:] > 0] - 1] = True
    ends = np.flatnonzero(~blank & after) + 1
    sums = np.r_[np.uint64(0), np.cumsum(_CODES[data] * _powers(_BASE, len(data)), dtype=np.uint64)]
    word = _stir((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts] + (ends - starts).astype(np.uint64))
    first = np.searchsorted(starts, offsets)
    run = word.copy()
    for k in range(1, width):
        run = _stir(run[:-1] * _BASE + word[k:]) if len(run) > 1 else run[:0]
    out = []
    for i, j in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if j - i >= width:
            out.append(np.unique(run[i:j - width + 1]))
        elif j > i:
            whole = word[i:i + 1]
            for k in range(i + 1, j):
                whole = _stir(whole * _BASE + word[k:k + 1])
            out.append(whole)
        else:
            out.append(word[:0])
    return out


def minima(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of each hash function over a set."""
    out = np.full(HASHES, 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), 4096):
        part = _FACTORS[:, None] * shingles[None, i:i + 4096]
        part += _SHIFTS[:, None]
        np.minimum(out, part.min(1), out=out)
    return out


def signatures(docs: DataFrame, width: int, text: str = "text", ident: str = "doc_id") -> DataFrame:
    """(id, n_shingles, set_key, bands, signature) of every document; the last three are null without words."""
    schema = "id long, n_shingles long, set_key binary, bands array<long>, signature binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in slices(batch.column(1)):
                sets = shingle_sets(data, offsets, width)
                least = np.array([minima(s) for s in sets]).reshape(-1, BANDS, ROWS)
                bands = least[:, :, 0].copy()
                for k in range(1, ROWS):
                    bands = _stir(bands * _BASE + least[:, :, k])
                keys = np.array([[s.sum(dtype=np.uint64), _stir(s).sum(dtype=np.uint64)] for s in sets], np.uint64)
                empty = pa.array([not len(s) for s in sets])
                short = (_stir(least.reshape(-1, HASHES)) >> np.uint64(48)).astype("<u2")
                fixed = lambda x, size: binary_array(x.view(np.uint8).ravel(), np.arange(len(sets) + 1) * size)
                columns = [fixed(keys, 16), pa.ListArray.from_arrays(
                    pa.array(np.arange(len(sets) + 1) * BANDS, pa.int32()), pa.array(bands.ravel().view(np.int64))),
                    fixed(short, HASHES * 2)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.array([len(s) for s in sets], pa.int64()),
                     *(pc.if_else(empty, pa.scalar(None, c.type), c) for c in columns)],
                    ["id", "n_shingles", "set_key", "bands", "signature"])

    return docs.select(ident, text_bytes(text)).mapInArrow(run, schema)


def least_matches(threshold: float, miss: float = MISS) -> list[int]:
    """Per batch of compared hashes, the matches below which a pair reaches ``threshold`` with chance under ``miss``.

    The similarity is taken as evenly distributed before any hash is compared.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(BATCH, HASHES + 1, BATCH):
        for m in range(n + 1):
            density = m * np.log(grid) + (n - m) * np.log1p(-grid)
            density = np.exp(density - density.max())
            if density[grid >= threshold].sum() >= miss * density.sum():
                out.append(m)
                break
    return out


def may_be_similar(a: np.ndarray, b: np.ndarray, least: list[int]) -> np.ndarray:
    """Which rows of two signature matrices survive all batches."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for k, needed in enumerate(least):
        part = slice(k * BATCH, (k + 1) * BATCH)
        matches = matches + (a[alive, part] == b[alive, part]).sum(1)
        alive, matches = alive[matches >= needed], matches[matches >= needed]
    return alive


def _signature_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, HASHES)


def surviving(pairs: DataFrame, signed: DataFrame, least: list[int]) -> DataFrame:
    """Pairs (a, b) that their signatures don't rule out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                alive = may_be_similar(_signature_rows(batch.column(2)), _signature_rows(batch.column(3)), least)
                yield batch.select([0, 1]).take(pa.array(alive))

    side = lambda x: signed.select(F.col("id").alias(x), F.col("signature").alias(f"s_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "s_a", "s_b").mapInArrow(
        run, "a long, b long")


def confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets have ``100 * shared >= percent * all``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for i, j, a, a_at in slices(batch.column(2), 500_000):
                ours = shingle_sets(a, a_at, width)
                theirs = [s for _, _, b, b_at in slices(batch.column(3).slice(i, j - i)) for s in
                          shingle_sets(b, b_at, width)]
                for x, y in zip(ours, theirs, strict=True):
                    shared = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    side = lambda x: texts.select(F.col("id").alias(x), F.col("text").alias(f"t_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "t_a", "t_b").mapInArrow(
        run, "a long, b long")


def open_pairs(buckets: DataFrame, signed: DataFrame, labels: DataFrame, least: list[int]) -> DataFrame:
    """(id, target, size): documents that may be similar to a member of another component in their bucket.

    ``target`` names the larger component, of ``size`` members. A bucket of
    many members is cut into parts, and each pair of parts is a block of its own.
    """
    sizes = labels.groupBy("component_id").agg(F.count("*").alias("size"))
    labelled = buckets.join(labels.join(sizes, "component_id"), "id", "left").select(
        "bucket", "id", F.coalesce("component_id", "id").alias("label"), F.coalesce("size", F.lit(1)).alias("size"))
    split = labelled.groupBy("bucket").agg(F.count("*").alias("n"), F.min("label").alias("x"), F.max("label").alias("y"))
    split = split.where("n > 2 and x != y").select("bucket", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("parts"))
    rows = labelled.join(split, "bucket").withColumn("own", _part("id", "parts")).withColumn(
        "other", _every("parts")).join(signed.select("id", "signature"), "id")
    rows = rows.select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                       "own", "id", "label", "size", "signature")

    def run(group: pa.Table) -> pa.Table:
        ids, label, size, own = (group[c].to_numpy() for c in ("id", "label", "size", "own"))
        across = group["low"][0].as_py() != group["high"][0].as_py()
        matrix, out = _signature_rows(group["signature"]), [np.empty((0, 3), np.int64)]
        for i in range(len(ids) - 1):
            rest = np.arange(i + 1, len(ids))
            rest = rest[(label[rest] != label[i]) & ((own[rest] != own[i]) | (not across))]
            if len(rest):
                near = rest[may_be_similar(np.broadcast_to(matrix[i], (len(rest), HASHES)), matrix[rest], least)]
                larger = size[near] >= size[i]
                out.append(np.unique(np.stack([
                    np.where(larger, ids[i], ids[near]), np.where(larger, label[near], label[i]),
                    np.where(larger, size[near], size[i])], 1), axis=0))
        found = np.unique(np.concatenate(out), axis=0)
        return pa.table({c: pa.array(found[:, k]) for k, c in enumerate(("id", "target", "size"))})

    return rows.groupBy("bucket", "low", "high").applyInArrow(run, "id long, target long, size long").distinct()


def _part(ident: str, parts: str) -> Column:
    return F.pmod(F.xxhash64(ident), F.col(parts)).cast("int")


def _every(parts: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))


def linked_to(asked: DataFrame, labels: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """One confirmed link (a, b) from each asking document to its target component, if there is any.

    Every member of the component is compared on its full set; members and
    asking documents meet in blocks of bounded size.
    """
    blocks = asked.groupBy("target").agg(
        F.ceil(F.max("size") / BLOCK_ROWS).cast("int").alias("parts"),
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("turns"))
    members = labels.withColumnRenamed("component_id", "target").join(blocks, "target").join(texts, "id").select(
        "target", _part("id", "parts").alias("part"), _every("turns").alias("turn"), "id", "text")
    asking = asked.join(blocks, "target").join(texts, "id").select(
        F.col("target").alias("target"), _every("parts").alias("part"), _part("id", "turns").alias("turn"),
        F.col("id").alias("id"), F.col("text").alias("text"))  # aliases tell the two sides' columns apart

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, found = left["id"].to_numpy() if left.num_rows else np.empty(0, np.int64), {}
        ask = right["id"].to_pylist() if right.num_rows and len(ids) else []
        sets = [s for _, _, data, at in slices(right["text"].combine_chunks()) for s in
                shingle_sets(data, at, width)] if ask else []
        for i, _, data, at in slices(left["text"].combine_chunks(), 1_000_000) if ask else ():
            theirs = shingle_sets(data, at, width)
            sizes = np.array([len(x) for x in theirs])
            owner, every = np.repeat(np.arange(len(theirs)), sizes), np.concatenate(theirs)
            order = np.argsort(every)
            owner, every = owner[order], every[order]
            for x, own in zip(ask, sets, strict=True):
                if x not in found:
                    low, high = np.searchsorted(every, own, "left"), np.searchsorted(every, own, "right")
                    shared = np.bincount(owner[ragged(low, high - low)], minlength=len(theirs))
                    hit = np.flatnonzero(100 * shared >= percent * (len(own) + sizes - shared))
                    if len(hit):
                        found[x] = int(ids[i + hit[0]])
        return pa.table({"a": pa.array([*found], pa.int64()), "b": pa.array([*found.values()], pa.int64())})

    keys = ["target", "part", "turn"]
    return members.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, text: str = "text",
                    ident: str = "doc_id") -> DataFrame:
    """(id, n_shingles, component_id) of every document.

    Words are runs without white space, with A-Z in lower case. Documents are
    linked where their sets of ``width``-word shingles have a Jaccard
    similarity of ``percent`` or more; ``component_id`` is the smallest id
    reachable. Null and empty texts have no shingles and no links. Ids must be
    distinct and not null.
    """
    prepare()
    least = least_matches(percent / 100)
    signed = kept_for_reuse(signatures(docs, width, text, ident))
    copies = signed.where("n_shingles > 0").groupBy("n_shingles", "set_key").agg(F.min("id").alias("first"))
    copies = signed.where("n_shingles > 0").select("id", "n_shingles", "set_key").join(
        copies, ["n_shingles", "set_key"]).select("id", "first")
    copies = kept_for_reuse(copies.where("id != first"))
    single = signed.where("n_shingles > 0").join(copies, "id", "left_anti")
    bands = single.select("id", F.posexplode("bands")).select("id", F.xxhash64("pos", "col").alias("bucket"))
    shared = bands.groupBy("bucket").agg(F.count("*").alias("n"), F.min("id").alias("a")).where("n > 1")
    buckets = kept_for_reuse(bands.join(shared, "bucket").select("bucket", "id", "a"))
    texts = docs.select(F.col(ident).alias("id"), text_bytes(text).alias("text")).join(
        buckets.select("id").distinct(), "id", "left_semi")
    texts = kept_for_reuse(texts)
    stars = buckets.where("id != a").select("a", F.col("id").alias("b")).distinct()
    links = kept_for_reuse(confirmed(surviving(stars, signed, least), texts, width, percent))
    labels = components(links)
    asked = kept_for_reuse(open_pairs(buckets.select("bucket", "id"), signed, labels, least))
    pairs = asked.where("size = 1").select(F.least("id", "target").alias("a"), F.greatest("id", "target").alias("b"))
    more = confirmed(pairs.distinct(), texts, width, percent).union(
        linked_to(asked.where("size > 1"), labels, texts, width, percent))
    all_links = labels.select(F.col("component_id").alias("a"), F.col("id").alias("b")).union(more).union(
        copies.select("first", "id"))
    return signed.select("id", "n_shingles").join(components(all_links), "id", "left").select(
        "id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
