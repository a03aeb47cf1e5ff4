"""Removal of long passages that repeat anywhere in a corpus, by blockwise suffix sorting.

Every string of 200 bytes has an anchor: the smallest hash among the short
grams inside it. Equal strings have equal anchors, so positions with an anchor
that no other stretch of text has are settled without sorting. The others are
cut out, equal cuttings are merged, and each anchor's suffixes are sorted
together in blocks (see ``suffix_blocks``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyrisk.llm.batches import binary_array, flat, kept_for_reuse, prepare, ragged, slices, text_bytes
from tallyrisk.llm.suffix_blocks import repeated

GRAM = 32
SLICE = 300_000
BLOCK_BYTES = 1_000_000
#: An anchor with more bytes of different cuttings is not sorted in one task; its strings are matched one by one.
MANY_BYTES = 4_000_000
LEAST_ID = -(2**62)

_M, _N = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_CODES, _CHECKS = np.random.default_rng(11).integers(1, 2**63, (2, 256), np.uint64)
_INVERSE = np.uint64(pow(int(_M), -1, 2**64))
STRETCH = "id long, at int, span int, anchor long, cutting long, again boolean"


def _join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    h = a * _M
    h ^= h >> np.uint64(29)
    h += b
    h *= _N
    h ^= h >> np.uint64(32)
    return h


def _grams(data: np.ndarray) -> np.ndarray:
    """Hash of the 32 bytes from each position."""
    rows = np.lib.stride_tricks.as_strided(data, (len(data) - 7, 8), (1, 1))
    h = np.ascontiguousarray(rows).view("<u8").ravel()
    h = _join(h[:-8], h[8:])
    return _join(h[:-16], h[16:])


def _window_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours."""
    rows = -(-len(x) // width)
    padded = np.full(rows * width, 2**64 - 1, np.uint64)
    padded[:len(x)] = x
    padded = padded.reshape(rows, width)
    left = np.minimum.accumulate(padded, 1).ravel()
    right = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(right[:len(x) - width + 1], left[width - 1:len(x)])


def _prefix_sums(data: np.ndarray, codes: np.ndarray = _CODES) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which the hash of any stretch follows, and the factors that shift them."""
    power = lambda base, n: np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, base, np.uint64)])
    sums = np.cumsum(codes[data] * power(_M, len(data) - 1), dtype=np.uint64)
    return np.r_[np.uint64(0), sums], power(_INVERSE, len(data))


def _more_than_once(grams: np.ndarray, anchor: np.ndarray, width: int, first: np.ndarray, span: np.ndarray
                    ) -> np.ndarray:
    """Whether a stretch has its anchor at several places."""
    edge = np.full(width - 1, 2**64 - 1, np.uint64)
    chosen = np.flatnonzero(grams == ~_window_minimum(np.r_[edge, ~anchor, edge], width))
    low, high = np.searchsorted(chosen, first), np.searchsorted(chosen, first + span + width - 1)
    owner = np.repeat(np.arange(len(first)), high - low)
    hit = grams[chosen[ragged(low, high - low)]] == anchor[first][owner]
    return np.bincount(owner[hit], minlength=len(first)) > 1


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(text, first start, starts, anchor, hash of the cutting, anchor at several places) of each stretch.

    A stretch is a run of neighbouring starts with one anchor.
    """
    if len(data) < length:
        return tuple(np.empty(0, t) for t in (int, int, int, np.int64, np.int64, bool))
    grams = _grams(data)
    every = _window_minimum(grams, length - GRAM + 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.maximum(np.diff(offsets) - length + 1, 0))
    start = ragged(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))
    anchor = every[start]
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]) if len(start) else start
    span = np.diff(np.r_[new, len(start)])
    first = start[new]
    sums, back = _prefix_sums(data)
    cutting = _join((sums[first + span + length - 1] - sums[first]) * back[first], span.astype(np.uint64))
    return text[new], first - offsets[text[new]], span, anchor[new].view(np.int64), cutting.view(np.int64), \
        _more_than_once(grams, every, length - GRAM + 1, first, span)


def _pieces(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut one very long text into pieces that overlap by all but one start: (position, bytes, offsets)."""
    if len(data) <= 4 * SLICE or len(offsets) > 2:
        yield 0, data, offsets
        return
    for a in range(0, len(data) - length + 1, SLICE):
        part = data[a:a + SLICE + length - 1]
        yield a, part, np.array([0, len(part)])


def find_stretches(docs: DataFrame, length: int) -> DataFrame:
    """All stretches of the binary column ``text`` with their anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for i, _, data, offsets in slices(batch.column(1), SLICE):
                for moved, part, at in _pieces(data, offsets, length):
                    text, first, span, anchor, cutting, again = stretches(part, at, length)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(ids[i + text]), pa.array(first + moved, pa.int32()), pa.array(span, pa.int32()),
                        pa.array(anchor), pa.array(cutting), pa.array(again)],
                        ["id", "at", "span", "anchor", "cutting", "again"])

    return docs.select("id", "text").mapInArrow(run, STRETCH)


def cut_out(texts: DataFrame, wanted: DataFrame, length: int, single: bool) -> DataFrame:
    """Bytes of the ``wanted`` stretches, or with ``single`` a 128-bit hash of each string in them.

    ``wanted`` has (id, at, span, anchor, cutting, copies).
    """
    fields = ["at", "span", "anchor", "cutting", "copies"]
    lists = wanted.groupBy("id").agg(F.collect_list(F.struct(*fields)).alias("wanted"))
    lists = lists.select("id", *(F.col(f"wanted.{f}").alias(f) for f in fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat(batch.column(0))
            for row in range(batch.num_rows):
                text = data[offsets[row]:offsets[row + 1]]
                at, span, anchor, cutting, copies = (
                    batch.column(k + 1)[row].values.to_numpy() for k in range(len(fields)))
                if single:
                    start = ragged(at, span)
                    which = np.repeat(np.arange(len(at)), span)
                    halves = []
                    for codes in (_CODES, _CHECKS):
                        sums, back = _prefix_sums(text, codes)
                        half = _join((sums[start + length] - sums[start]) * back[start], np.uint64(length))
                        halves.append(half.view(np.int64))
                    columns = [anchor[which], cutting[which], copies[which], start - at[which], *halves]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns)],
                                                     ["anchor", "cutting", "copies", "low", "string", "check"])
                else:
                    sizes = span + length - 1
                    cut = binary_array(text[ragged(at, sizes)], np.r_[0, np.cumsum(sizes)])
                    yield pa.RecordBatch.from_arrays([*map(pa.array, (anchor, cutting, copies)), cut],
                                                     ["anchor", "cutting", "copies", "bytes"])

    schema = "anchor long, cutting long, copies long, " + ("low long, string long, check long" if single else "bytes binary")
    return texts.join(lists, "id").select("text", *fields).mapInArrow(run, schema)


def sort_blocks(cuttings: DataFrame, length: int) -> DataFrame:
    """(anchor, cutting, low, high): starts low to high - 1 of a cutting occur elsewhere too.

    A block holds all cuttings of its anchors, so equal strings always meet.
    """
    def block(rows: pa.Table) -> pa.RecordBatch:
        data, offsets = flat(rows["bytes"].combine_chunks())
        spans = np.diff(offsets) - length + 1
        starts = ragged(offsets[:-1], spans)
        owner = np.repeat(np.arange(len(spans)), spans)
        again = repeated(data, starts, length) | (rows["copies"].to_numpy() > 1)[owner]
        edge = np.r_[True, owner[1:] != owner[:-1]]
        opens = np.flatnonzero(again & (edge | ~np.r_[False, again[:-1]]))
        closes = np.flatnonzero(again & (np.r_[edge[1:], True] | ~np.r_[again[1:], False]))
        which = owner[opens]
        low, high = starts[opens] - offsets[which], starts[closes] - offsets[which] + 1
        return pa.RecordBatch.from_arrays(
            [pa.array(rows["anchor"].to_numpy()[which]), pa.array(rows["cutting"].to_numpy()[which]), pa.array(low),
             pa.array(high)], ["anchor", "cutting", "low", "high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.column(3).nbytes for b in waiting) >= BLOCK_BYTES:
                rows = pa.Table.from_batches(waiting)
                anchors = rows["anchor"].to_numpy()
                sizes = np.cumsum(np.diff(flat(rows["bytes"].combine_chunks())[1]))
                i = 0
                for j in (np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist():
                    if sizes[j - 1] - (sizes[i - 1] if i else 0) >= BLOCK_BYTES:
                        yield block(rows.slice(i, j - i))
                        i = j
                waiting = rows.slice(i).combine_chunks().to_batches()
        if sum(b.num_rows for b in waiting):
            yield block(pa.Table.from_batches(waiting))

    return cuttings.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        run, "anchor long, cutting long, low long, high long")


def repeated_runs(texts: DataFrame, length: int) -> DataFrame:
    """(id, runs) with the runs of starts in each text whose next ``length`` bytes occur elsewhere too.

    ``texts`` has (id, text) with binary texts.
    """
    found = kept_for_reuse(find_stretches(texts, length))
    shared = found.groupBy("anchor").agg(F.count("*").alias("n"), F.max("again").alias("again"))
    found = kept_for_reuse(found.drop("again").join(shared.where("n > 1 or again").select("anchor"), "anchor"))
    cuttings = found.groupBy("anchor", "cutting").agg(
        F.min(F.struct("id", "at", "span")).alias("first"), F.count("*").alias("copies"))
    many = cuttings.groupBy("anchor").agg((F.sum(F.col("first.span") + length) > MANY_BYTES).alias("many"))
    cuttings = kept_for_reuse(cuttings.join(many, "anchor").select("first.*", "anchor", "cutting", "copies", "many"))
    runs = sort_blocks(cut_out(texts, cuttings.where("not many").drop("many"), length, single=False), length)
    strings = cut_out(texts, cuttings.where("many").drop("many"), length, single=True)
    twice = strings.groupBy("string", "check").agg(F.sum("copies").alias("n")).where("n > 1").drop("n")
    runs = runs.union(strings.join(twice, ["string", "check"]).select("anchor", "cutting", "low", (F.col("low") + 1).alias("high")))
    placed = found.select("id", "at", "anchor", "cutting").join(runs, ["anchor", "cutting"])
    return placed.groupBy("id").agg(F.collect_list(F.struct(
        (F.col("at") + F.col("low")).alias("low"), (F.col("at") + F.col("high")).alias("high"))).alias("runs"))


def covered(runs: np.ndarray, length: int) -> np.ndarray:
    """Merged byte spans (rows of from, to) that strings starting in ``runs`` cover."""
    if not len(runs):
        return np.empty((0, 2), np.int64)
    runs = runs[np.argsort(runs[:, 0], kind="stable")]
    end = np.maximum.accumulate(runs[:, 1] + length - 1)
    new = np.r_[True, runs[1:, 0] > end[:-1]]
    return np.stack([runs[new, 0], end[np.r_[new[1:], True]]], 1)


def remove_repeats(docs: DataFrame, length: int = 200, text: str = "text", ident: str = "doc_id") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Adds ``kept``, the remaining bytes, and ``spans``, the removed (from, to)
    runs; columns of these names are replaced. Strings never cross documents
    and are judged on the whole input. Null and empty texts stay empty. Ids
    must be distinct and not below -2 ** 62; the numbers there tell rows without
    an id apart, by their texts.
    """
    prepare()
    unnamed = F.lit(LEAST_ID - 1) - F.xxhash64(text).bitwiseAND(F.lit(2**61 - 1))
    number = F.coalesce(F.col(ident).cast("long"), unnamed).alias("id")
    texts = docs.select(number, text_bytes(text).alias("text"))
    others = [c for c in docs.columns if c not in ("kept", "spans", text)]
    runs = repeated_runs(texts, length)
    rest = docs.select(number, *(F.col(f"`{c}`").alias(f"_{k}") for k, c in enumerate(others) if c != ident),
                       text_bytes(text).alias("text"))
    rest = rest.join(runs, "id", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat(batch.column(len(others)))
            keep = np.ones(len(data), bool)
            spans = []
            for row, found in enumerate(batch.column(len(others) + 1)):
                pairs = found.values
                pairs = np.empty((0, 2), np.int64) if pairs is None else np.stack(
                    [pairs.field(0).to_numpy(), pairs.field(1).to_numpy()], 1)
                merged = covered(pairs, length)
                spans.append([{"from": a, "to": b} for a, b in merged.tolist()])
                for a, b in (merged + offsets[row]).tolist():
                    keep[a:b] = False
            left = np.r_[0, np.cumsum(keep)][offsets]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(others)], binary_array(data[keep], left),
                 pa.array(spans, pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())])))],
                [*others, "kept", "spans"])

    kinds = T._parse_datatype_string("kept binary, spans array<struct<from: bigint, to: bigint>>")
    schema = T.StructType([*(docs.schema[c] for c in others), *kinds])
    named = F.when(F.col("id") >= LEAST_ID, F.col("id")).cast(docs.schema[ident].dataType)
    columns = [named.alias("id") if c == ident else f"_{k}" for k, c in enumerate(others)]
    return rest.select(*columns, "text", "runs").mapInArrow(run, schema)
