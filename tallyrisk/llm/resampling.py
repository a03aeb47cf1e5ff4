"""Resampling towards a target distribution by hashed word features.

Documents whose features are more frequent in a set of target texts than in the
corpus get a higher weight, and a seeded Gumbel draw picks documents with
chances that follow the weights. Features are counted in buckets of their
CRC-32, which is computed for many features at once: the checksum is linear, so
it is the XOR of what every byte adds at its distance from the feature's end.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrisk.llm.batches import kept_for_reuse, prepare, ragged, slices, text_bytes, word_spans
from tallyrisk.operators.ranking import number_rows

#: Letters, digits and everything beyond ASCII make up words.
_BLANK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Spans of more bytes than this are checked in blocks.
BLOCK = 64
#: Blocks per step, which bounds the memory for a text of any length.
STEP = 2**15


def _position_table() -> np.ndarray:
    """What each byte (column) adds to the checksum when so many bytes (row) follow it."""
    last = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    rows = [last]
    while len(rows) < BLOCK:
        rows.append(rows[-1] >> np.uint32(8) ^ last[rows[-1] & np.uint32(255)])
    return np.array(rows)


_ADDS = _position_table()
#: What the length alone adds: the register's start value after so many zero bytes.
_LENGTHS = np.array([zlib.crc32(bytes(n)) ^ 0xFFFFFFFF for n in range(BLOCK + 1)], np.uint32)


def _moved(register: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Registers after as many zero bytes as ``table`` stands for."""
    return np.bitwise_xor.reduce([table[k][register >> np.uint32(8 * k) & np.uint32(255)] for k in range(4)])


def crc32_of_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of every stretch of ``data``; stretches may overlap but not be empty."""
    count = -(-lengths // BLOCK)
    owner = np.repeat(np.arange(len(starts)), count)
    first = np.cumsum(count) - count
    after = np.repeat(first + count - 1, count) - np.arange(len(owner))  # whole blocks behind this one
    at = starts[owner] + np.maximum(lengths[owner] - (after + 1) * BLOCK, 0)
    size = starts[owner] + lengths[owner] - after * BLOCK - at
    value = np.empty(len(owner), np.uint32)
    for i in range(0, len(owner), STEP):
        part = slice(i, i + STEP)
        ends = np.cumsum(size[part])
        behind = np.repeat(ends, size[part]) - 1 - np.arange(ends[-1])
        adds = _ADDS.ravel()[behind * 256 + data[ragged(at[part], size[part])]]
        value[part] = np.bitwise_xor.reduceat(adds, ends - size[part])
    value[first] ^= _LENGTHS[size[first]]
    # Neighbouring blocks fold into one until each span has one left.
    table = _ADDS[[BLOCK - 1, BLOCK - 2, BLOCK - 3, BLOCK - 4]]
    while len(value) > len(starts):
        odd = after % 2 == 1
        value[odd] = _moved(value[odd], table)
        after = after // 2
        joint = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (after[1:] != after[:-1])])
        value, owner, after = np.bitwise_xor.reduceat(value, joint), owner[joint], after[joint]
        table = _moved(table, table)
    return value ^ np.uint32(0xFFFFFFFF)


def features(data: np.ndarray, offsets: np.ndarray, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, bucket, words): each feature's text and bucket, and the number of words of each text."""
    data = _LOWER[data]
    starts, ends, first = word_spans(data, offsets, _BLANK)
    words, sizes = np.diff(first), ends - starts
    if longest > 1:  # one space between words, whatever stood there
        joined = np.full(int(sizes.sum()) + len(sizes), 32, np.uint8)
        places = np.cumsum(sizes + 1) - sizes - 1
        joined[ragged(places, sizes)] = data[ragged(starts, sizes)]
        data, starts, ends = joined, places, places + sizes
    owner, text, bucket = np.repeat(np.arange(len(words)), words), [], []
    for run in range(1, longest + 1):
        from_ = np.flatnonzero(owner[:max(0, len(owner) - run + 1)] == owner[run - 1:])
        text.append(owner[from_])
        bucket.append(crc32_of_spans(data, starts[from_], ends[from_ + run - 1] - starts[from_]) % buckets)
    return np.concatenate(text), np.concatenate(bucket).astype(np.int64), words


def bucket_counts(texts: DataFrame, text: str = "text", longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many features of all texts fall into each bucket. Each task sends one row per bucket at most."""
    prepare()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0)):
                total += np.bincount(features(data, offsets, longest, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    sums = texts.select(text_bytes(text)).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in sums.collect():
        out[row.bucket] = row.n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and in the corpus."""
    buckets, s, t = len(corpus), corpus.astype(np.float64), target.astype(np.float64)
    ratio = (t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, text: str = "text", longest: int = 1) -> DataFrame:
    """Replace the text by ``n_words``, ``n_features`` and ``weight``, the features' mean gain rounded down."""
    prepare()
    rest = docs.drop(text, "n_words", "n_features", "weight")
    added = "n_words long, n_features long, weight long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((3, 0), np.int64)]
            for _, _, data, offsets in slices(batch.column(batch.num_columns - 1)):
                of, bucket, words = features(data, offsets, longest, len(gain))
                count = np.bincount(of, minlength=len(words))
                total = np.zeros(len(words), np.int64)
                np.add.at(total, of, gain[bucket])
                found.append(np.stack([words, count, total // np.maximum(count, 1)]))
            columns = [*batch.columns[:-1], *(pa.array(x) for x in np.concatenate(found, axis=1))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "n_words", "n_features", "weight"])

    kept = [docs[c] for c in rest.columns]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema] + [added])
    return docs.select(*kept, text_bytes(docs[text]).alias("_text")).mapInArrow(run, schema)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
             text: str = "text", ident: str = "doc_id", longest: int = 1, buckets: int = 10_000) -> DataFrame:
    """Draw ``percent`` of the documents so that they resemble the ``target`` texts.

    Features are all runs of 1 to ``longest`` words. Every document comes back
    without its text, with ``n_words``, ``n_features``, ``weight``, ``score``
    (the weight with Gumbel noise that depends on ``seed`` and the id alone) and
    ``rank``, which is 1 for the highest score drawn and null for documents that
    are not drawn. Those with fewer than ``least_words`` words are never drawn.
    Null texts have no features and weight 0. Ties go to the smaller id; a null
    id counts as an empty one and comes first. Repeated rows are drawn one by one.
    """
    gain = gains(*(bucket_counts(texts, text, longest, buckets) for texts in (docs, target)))
    weighed = weigh(docs.drop("score", "rank"), gain, text, longest)
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(ident).cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(key.cast("binary"), 256), 1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    long_enough = F.col("n_words") >= least_words
    scored = kept_for_reuse(weighed.withColumn("score", F.col("weight") + noise))
    drawn = scored.where(long_enough).count() * percent // 100
    numbered = number_rows(scored, F.desc(long_enough), F.desc("score"), F.asc(ident))
    return numbered.withColumn("rank", F.when(long_enough & (F.col("rank") <= drawn), F.col("rank")))
