"""Arrow batches of texts as flat byte arrays, and steps the operators share.

Python tasks of this package see a column of texts as one flat ``uint8`` array
with row offsets and work on slices of bounded size, so memory does not follow
the number of rows in an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk import config

SLICE_BYTES = 2_000_000
#: Spark cuts Arrow batches by rows; without a limit on bytes, 10,000 long texts travel in one.
BATCH_BYTES, BATCH_CONF = "8m", "spark.sql.execution.arrow.maxBytesPerBatch"
#: Words are runs of characters other than space and the controls 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"


def prepare() -> None:
    """Let Python workers run this package's functions without installing it.

    Also bounds the bytes of an Arrow batch, unless the session has a bound of its own.
    """
    config.ship_code()
    conf = SparkSession.active().conf
    if conf.get(BATCH_CONF, None) is None:
        conf.set(BATCH_CONF, BATCH_BYTES)


def text_bytes(column: str | Column) -> Column:
    """The text as UTF-8 bytes; null counts as the empty text."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("string"), F.lit("")).cast("binary")


def kept_for_reuse(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from there."""
    return config.cut_lineage(df)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and int64 row offsets of a binary column without nulls."""
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of stretches of about ``limit`` bytes.

    A longer row comes alone.
    """
    data, at = flat(column)
    i = 0
    while i < len(column):
        j = min(max(i + 1, int(np.searchsorted(at, at[i] + limit, "right")) - 1), len(column))
        yield i, j, data[at[i]:at[j]], at[i:j + 1] - at[i]
        i = j


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start+1, ... of every stretch, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column from flat bytes and row offsets."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(offsets, np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def word_spans(data: np.ndarray, offsets: np.ndarray, blank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first): the words of flat texts, and each text's first word with their number at the end.

    ``blank`` says of each of the 256 bytes whether it parts words.
    """
    apart = blank[data]
    before, after = np.r_[True, apart[:-1]], np.r_[apart[1:], True]
    before[offsets[:-1][offsets[:-1] < len(data)]] = True
    after[offsets[1:][offsets[1:] > 0] - 1] = True
    starts, ends = np.flatnonzero(~apart & before[:len(data)]), np.flatnonzero(~apart & after[:len(data)]) + 1
    return starts, ends, np.searchsorted(starts, offsets)
