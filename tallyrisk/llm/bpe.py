"""Byte-level BPE encoding and decoding in batched NumPy merge rounds.

The distinct pieces of many documents lie in one flat array of symbols. Each
round looks up the merge rank of every adjacent pair by binary search over the
sorted pair keys and merges, in every piece, its lowest-ranked pair; pieces
without a pair left are done. Ids equal those of the ``tokenizers`` library
for the same file, without added special tokens; special strings inside a text
become their own ids, as is that library's default.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyrisk.llm.batches import binary_array, flat, prepare, ragged, slices, text_bytes

OTHER, LETTER, NUMBER, SPACE = range(4)
NO_MERGE = np.int32(2**31 - 1)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other."""
    table = np.zeros(0x110000, np.uint8)
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, text):
            a, b = m.span()
            table[ord(text[a]):ord(text[b - 1]) + 1] = kind
    return table


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte position and code point of every character of valid UTF-8."""
    at = np.flatnonzero((data & 0xC0) != 0x80).astype(np.int32)
    lead = data[at]
    code = lead.astype(np.int32)
    padded = None
    for width, low, mask in ((2, 0xC0, 0x1F), (3, 0xE0, 0x0F), (4, 0xF0, 0x07)):
        wide = np.flatnonzero((lead >= low) & (lead < (0xE0, 0xF0, 0x100)[width - 2]))
        if len(wide):
            padded = np.append(data, np.zeros(3, np.uint8)) if padded is None else padded
            value = (lead[wide] & mask).astype(np.int32)
            for k in range(1, width):
                value = (value << 6) | (padded[at[wide] + k] & 0x3F)
            code[wide] = value
    return at, code


def special_spans(data: np.ndarray, offsets: np.ndarray, specials: list[bytes]) -> list[tuple[int, int]]:
    """Byte spans of special strings, leftmost first, none crossing a document."""
    if not specials:
        return []
    blob = data.tobytes()
    if not any(s in blob for s in specials):
        return []
    pattern = regex.compile(b"|".join(regex.escape(s) for s in sorted(specials, key=len, reverse=True)))
    return [(a + m.start(), a + m.end()) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
            for m in pattern.finditer(blob[a:b])]


def piece_starts(data: np.ndarray, offsets: np.ndarray, specials: list[bytes]) -> np.ndarray:
    """Byte positions where the pieces of byte-level pre-tokenisation begin.

    A piece is a contraction ending, or a run of letters, numbers or other
    marks with at most one space before it; of white space before a word, the
    last character stands apart.
    """
    if not len(data):
        return np.empty(0, np.int32)
    at, code = code_points(data)
    n = len(at)
    kind = character_classes()[code]
    spans = special_spans(data, offsets, specials)
    first = np.zeros(n + 1, bool)
    edges = np.concatenate([offsets[:-1], np.array(spans, np.int64).ravel()]) if spans else offsets[:-1]
    first[np.searchsorted(at, edges)] = True
    first = first[:n]
    cut = first.copy()
    cut[1:] |= kind[1:] != kind[:-1]
    after = np.flatnonzero((kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~first[1:]) + 1
    cut[after - 1] = True
    cut[after] = code[after - 1] != 32
    mark = np.flatnonzero((code[:-1] == 39) & cut[:-1] & ~first[1:])
    if len(mark):
        follow = np.concatenate([code, np.zeros(2, np.int32)])
        begins = np.concatenate([first, np.ones(2, bool)])
        one, two = follow[mark + 1], np.where(begins[mark + 2], 0, follow[mark + 2])
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        cut[mark[short | long] + 1] = False
        ends = np.concatenate([mark[short] + 2, mark[long] + 3])
        cut[ends[ends < n]] = True
    if spans:
        for a, b in spans:
            i, j = np.searchsorted(at, [a, b])
            cut[i + 1:j] = False
    return at[cut]


class Vocabulary:
    """Merge table and token bytes of a byte-level BPE file of the ``tokenizers`` format."""

    def __init__(self, content: str):
        spec = json.loads(content)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in printable]
        letters = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}
        ids = spec["model"]["vocab"]
        self.token_bytes = [b""] * (1 + max([*ids.values(), *(a["id"] for a in spec["added_tokens"])]))
        for token, i in ids.items():
            self.token_bytes[i] = bytes(letters[c] for c in token)
        self.special = {a["content"].encode(): a["id"] for a in spec["added_tokens"]}
        for token, i in self.special.items():
            self.token_bytes[i] = token
        self.byte_ids = np.zeros(256, np.int64)
        for c, b in letters.items():
            self.byte_ids[b] = ids[c]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        left, right = (np.array([ids[m[k]] for m in merges], np.int64) for k in (0, 1))
        keys = left << 32 | right
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self.parts = np.stack([left, right], 1)
        lengths = np.array([len(t) for t in self.token_bytes], np.int64)
        self.flat_bytes = np.frombuffer(b"".join(self.token_bytes), np.uint8)
        self.byte_starts, self.byte_lengths = np.cumsum(lengths) - lengths, lengths

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, ``NO_MERGE`` where there is none."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_MERGE)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of non-empty pieces given as flat bytes: (ids, offsets by piece)."""
        count = len(offsets) - 1
        symbol = self.byte_ids[data]
        piece = np.repeat(np.arange(count), np.diff(offsets))
        rank = np.full(len(symbol), NO_MERGE, np.int32)
        inner = np.flatnonzero(piece[1:] == piece[:-1])
        rank[inner] = self.pair_ranks(symbol[inner], symbol[inner + 1])
        done_ids, done_piece = [], []
        while len(symbol):
            begins = np.flatnonzero(np.r_[True, piece[1:] != piece[:-1]])
            lowest = np.minimum.reduceat(rank, begins)
            sizes = np.diff(np.r_[begins, len(symbol)])
            open_ = lowest != NO_MERGE
            if not open_.all():
                live = np.repeat(open_, sizes)
                done_ids.append(symbol[~live])
                done_piece.append(piece[~live])
                symbol, piece, rank = symbol[live], piece[live], rank[live]
                lowest, sizes = lowest[open_], sizes[open_]
                if not len(symbol):
                    break
            hit = np.flatnonzero(rank == np.repeat(lowest, sizes))
            # In a run of overlapping equal pairs, every second one merges, from the left.
            joined = np.r_[False, (hit[1:] == hit[:-1] + 1) & (piece[hit[1:]] == piece[hit[:-1]])]
            if joined.any():
                index = np.arange(len(hit))
                hit = hit[(index - np.maximum.accumulate(np.where(joined, 0, index))) % 2 == 0]
            symbol[hit] = self.merged[rank[hit]]
            keep = np.ones(len(symbol), bool)
            keep[hit + 1] = False
            now = hit - np.arange(len(hit))
            symbol, piece, rank = symbol[keep], piece[keep], rank[keep]
            for near in (now, now[now > 0] - 1):
                last = np.r_[piece[1:] != piece[:-1], True][near] if len(near) else np.empty(0, bool)
                rank[near[last]] = NO_MERGE
                near = near[~last]
                rank[near] = self.pair_ranks(symbol[near], symbol[near + 1])
        ids = np.concatenate([*done_ids, np.empty(0, np.int64)])
        piece = np.concatenate([*done_piece, np.empty(0, np.int64)])
        order = np.argsort(piece, kind="stable")
        return ids[order], np.r_[0, np.cumsum(np.bincount(piece, minlength=count))]

    def encode_texts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts given as flat UTF-8 bytes: (ids, offsets by text)."""
        starts = piece_starts(data, offsets, list(self.special))
        if not len(starts):
            return np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
        coded = binary_array(data, np.r_[starts, len(data)]).dictionary_encode()
        ids, at = self.encode(*flat(coded.dictionary))
        for token, special_id in self.special.items():
            k = coded.dictionary.index(token).as_py()
            if k >= 0:
                ids[at[k]], ids[at[k] + 1:at[k + 1]] = special_id, -1
        which = coded.indices.to_numpy()
        counts = np.diff(at)[which]
        out = ids[ragged(at[:-1][which], counts)]
        ends = np.r_[0, np.cumsum(counts)][np.searchsorted(starts, offsets)]
        if len(self.special) and (out < 0).any():
            kept = np.r_[0, np.cumsum(out >= 0)]
            out, ends = out[out >= 0], kept[ends]
        return out, ends

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of id sequences: (bytes, offsets by sequence)."""
        lengths = self.byte_lengths[ids]
        out = self.flat_bytes[ragged(self.byte_starts[ids], lengths)]
        return out, np.r_[0, np.cumsum(lengths)][offsets]


@lru_cache(maxsize=4)
def _loaded(name: str) -> Vocabulary:
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return Vocabulary(file.read())


def share_tokenizer(spark: SparkSession, path: str) -> str:
    """Send the tokenizer file at ``path`` to all executors; returns its name there."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]


def encode(docs: DataFrame, tokenizer: str, text: str = "text", into: str = "ids") -> DataFrame:
    """Add the token ids of every whole text as packed little-endian uint32 values.

    ``tokenizer`` is the path of a byte-level BPE file. A null or empty text
    has no ids (an empty value). A column of the name ``into`` is replaced;
    all others stay as they are.
    """
    prepare()
    name = share_tokenizer(docs.sparkSession, tokenizer)
    docs = docs.drop(into) if into != text else docs
    others = [c for c in docs.columns if c != into]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _loaded(name)
        for batch in batches:
            for i, j, data, offsets in slices(batch.column(batch.num_columns - 1)):
                ids, at = vocabulary.encode_texts(data, offsets)
                packed = binary_array(ids.astype("<u4").view(np.uint8), at * 4)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).slice(i, j - i) for k in range(len(others))), packed], [*others, into])

    schema = T.StructType([*(docs.schema[c] for c in others), T.StructField(into, T.BinaryType())])
    return docs.select(*(F.col(f"`{c}`") for c in others), text_bytes(F.col(f"`{text}`"))).mapInArrow(run, schema)


def decode(coded: DataFrame, tokenizer: str, ids: str = "ids", into: str = "text") -> DataFrame:
    """Add the text of packed token ids, special tokens included.

    Null ids give the empty text; bytes that are no valid UTF-8 (possible only
    where ids were cut inside a character) become replacement characters.
    """
    prepare()
    name = share_tokenizer(coded.sparkSession, tokenizer)
    others = [c for c in coded.columns if c != into]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _loaded(name)
        for batch in batches:
            for i, j, data, offsets in slices(batch.column(batch.num_columns - 1)):
                packed = np.frombuffer(data.tobytes(), "<u4").astype(np.int64)
                raw, at = vocabulary.decode(packed, offsets // 4)
                texts = binary_array(raw, at)
                try:
                    texts = texts.cast(pa.string())
                except pa.ArrowInvalid:
                    texts = pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).slice(i, j - i) for k in range(len(others))), texts], [*others, into])

    schema = T.StructType([*(coded.schema[c] for c in others), T.StructField(into, T.StringType())])
    packed = F.coalesce(F.col(f"`{ids}`"), F.lit(b""))
    return coded.select(*(F.col(f"`{c}`") for c in others), packed).mapInArrow(run, schema)
