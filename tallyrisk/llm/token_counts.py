"""Token counts from a byte-level BPE tokenizer compiled to finite-state transducers.

Two deterministic transducers read a text. The first runs over character
classes and marks where pieces begin. Texts are cut into short chunks; each
chunk yields a map from entry state to exit state, the maps compose by a
parallel prefix scan, and so all chunks know their entry state without being
read in order. The second runs over the bytes of each distinct piece, and its
transitions carry the number of tokens they add.

After a prefix of a piece, BPE's last token depends only on the last tokens of
those earlier prefixes from which a token could still be spelled. That list is
the second transducer's state. States and transitions are compiled when a text
first needs them, and dropped when a fixed number is reached.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyrisk.llm.batches import binary_array, flat, prepare, slices, text_bytes
from tallyrisk.llm.bpe import LETTER, NUMBER, SPACE, Vocabulary, character_classes, code_points, share_tokenizer, \
    special_spans

CHUNK = 32
MAX_STATES = 200_000
PIECE_BYTES = 200_000
#: Longer pieces, such as encoded data, are read one by one.
LONG_PIECE = 5_000

# Input classes of the piece transducer; the second half reads a text's first character.
L, STMD, R, V, LL, E, N, O, QUOTE, BLANK, WHITE = range(11)
CLASSES = 11
# Its states: before a piece, inside runs, after white space ending in a blank or not, inside a contraction.
FRESH, IN_L, IN_N, IN_O, IN_BLANK, IN_WHITE, AP, AP_R, AP_V, AP_L = range(10)
STATES = 10
HERE, BEFORE = 1, 2  # output: a piece begins at this character, at the one before


def _piece_step(state: int, c: int) -> tuple[int, int]:
    """Next state and output of the piece transducer within one text."""
    letter = c <= E
    opened = IN_L if letter else {N: IN_N, O: IN_O, QUOTE: AP, BLANK: IN_BLANK, WHITE: IN_WHITE}[c]
    plain = IN_O if c == QUOTE else opened
    if state == AP and (letter and c in (STMD, R, V, LL) or c in (O, QUOTE)):
        return {STMD: FRESH, R: AP_R, V: AP_V, LL: AP_L, O: IN_O, QUOTE: IN_O}[c], 0
    if (state, c) in ((AP_R, E), (AP_V, E), (AP_L, LL)):
        return FRESH, 0
    if state in (AP_R, AP_V, AP_L):
        return (IN_L, BEFORE) if letter else (opened, HERE | BEFORE)
    if state in (IN_BLANK, IN_WHITE):
        if c in (BLANK, WHITE):
            return opened, 0
        return (plain, BEFORE) if state == IN_BLANK else (opened, HERE | BEFORE)
    same = state == IN_L and letter or state == IN_N and c == N or state == IN_O and c in (O, QUOTE)
    return (state, 0) if same else (opened, HERE)


@lru_cache(maxsize=1)
def piece_transducer() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(next state, output, class of each code point) tables."""
    after, out = np.zeros((2, 2 * CLASSES, STATES), np.uint8)
    for state in range(STATES):
        for c in range(CLASSES):
            after[c, state], out[c, state] = _piece_step(state, c)
            # A new text: the old one may end within a contraction that was not completed.
            after[CLASSES + c, state] = _piece_step(FRESH, c)[0]
            out[CLASSES + c, state] = HERE | (BEFORE if state in (AP_R, AP_V, AP_L) else 0)
    kinds = np.full(0x110000, O, np.uint8)
    for kind, c in ((LETTER, L), (NUMBER, N), (SPACE, WHITE)):
        kinds[character_classes() == kind] = c
    for letters, c in (("stmd", STMD), ("r", R), ("v", V), ("l", LL), ("e", E), ("'", QUOTE), (" ", BLANK)):
        kinds[[ord(x) for x in letters]] = c
    return after, out, kinds


def entry_states(classes: np.ndarray, after: np.ndarray) -> np.ndarray:
    """State before each chunk: chunk maps composed by a parallel prefix scan.

    ``classes`` has a row for each position of a chunk and a column for each chunk.
    """
    chunks = classes.shape[1]
    table = after.ravel()
    maps = np.tile(np.arange(STATES, dtype=np.uint8), (chunks, 1))
    for row in classes:
        maps = table[(row.astype(np.int16) * STATES)[:, None] + maps]
    step = 1
    while step < chunks:
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step], 1)
        step *= 2
    return np.r_[np.uint8(FRESH), maps[:-1, FRESH]]


def piece_starts(data: np.ndarray, offsets: np.ndarray, specials: list[bytes]) -> np.ndarray:
    """Byte positions where pieces begin, by the piece transducer."""
    if not len(data):
        return np.empty(0, np.int32)
    after, out, kinds = piece_transducer()
    at, code = code_points(data)
    spans = special_spans(data, offsets, specials)
    classes = kinds[code]
    edges = np.searchsorted(at, np.concatenate([offsets[:-1], np.array(spans, np.int64).ravel()]))
    classes[np.unique(edges[edges < len(at)])] += CLASSES
    n = len(at)
    # One more text of one letter ends the last one, and fills the last chunk.
    padded = np.full(-(-(n + 1) // CHUNK) * CHUNK, CLASSES + L, np.uint8)
    padded[:n] = classes
    columns = np.ascontiguousarray(padded.reshape(-1, CHUNK).T)
    state = entry_states(columns, after)
    marks = np.empty(columns.shape, np.uint8)
    next_, output = after.ravel(), out.ravel()
    for k, row in enumerate(columns):
        index = row.astype(np.int16) * STATES + state
        marks[k], state = output[index], next_[index]
    marks = marks.T.ravel()
    cut = (marks[:n] & HERE | marks[1:n + 1] & BEFORE) > 0
    for a, b in spans:
        i, j = np.searchsorted(at, [a, b])
        cut[i + 1:j] = False
    return at[cut]


class CountingTransducer:
    """Bytes of one piece in, the number of its BPE tokens out."""

    def __init__(self, vocabulary: Vocabulary, max_states: int = MAX_STATES):
        self.max_states = max_states
        special = set(vocabulary.special.values())
        self.tokens = {t: i for i, t in enumerate(vocabulary.token_bytes) if t and i not in special}
        self.beginnings = {t[:k] for t in self.tokens for k in range(1, len(t))}
        self.merge = {(a, b): r for r, (a, b) in enumerate(vocabulary.parts.tolist())}
        self.made = {int(i): r for r, i in reversed(list(enumerate(vocabulary.merged.tolist())))}
        self.parts = vocabulary.parts.tolist()
        self.fits: dict[tuple[int, int], bool] = {}
        self.reset()

    def reset(self) -> None:
        """Forget all states but the first.

        ``moves`` has next state * 256 + added tokens + 128 by byte and state, 0 if not yet compiled.
        Its memory is taken up only where it is written.
        """
        # A state lists, for every prefix from which a token can still grow, the bytes since then,
        # the last token before them, and how many tokens the whole prefix has beyond that point.
        self.states = [((b"", -1, 0),)]
        self.known = {self.states[0]: 0}
        self.moves = np.zeros((256, self.max_states + PIECE_BYTES), np.int32)

    def make_room(self, new: int) -> None:
        """Keep a place for ``new`` more states; start afresh beyond ``max_states``."""
        if len(self.states) > self.max_states:
            self.reset()
        room = len(self.states) + new
        if room > self.moves.shape[1]:
            wider = np.zeros((256, room), np.int32)
            wider[:, :len(self.states)] = self.moves[:, :len(self.states)]
            self.moves = wider

    def edge(self, token: int, side: int) -> list[tuple[int, int, float]]:
        """Symbols at one edge of a token with the ranks at which each appears and is merged away."""
        out, gone = [], float("inf")
        while True:
            born = self.made.get(token, -1)
            out.append((token, born, gone))
            if born < 0:
                return out
            token, gone = self.parts[born][side], born

    def fit(self, left: int, right: int) -> bool:
        """Whether BPE leaves the border between two tokens standing.

        It falls if two symbols that meet there at some time form a pair that
        merges before either joins its other neighbour; the left pair goes
        first where ranks are equal.
        """
        if left < 0:
            return True
        known = self.fits.get((left, right))
        if known is None:
            ours, theirs = self.edge(left, 1), self.edge(right, 0)
            known = not any(
                max(born, since) < rank < gone and rank <= until
                for a, born, gone in ours for b, since, until in theirs
                if (rank := self.merge.get((a, b))) is not None)
            if len(self.fits) > 2_000_000:
                self.fits.clear()
            self.fits[left, right] = known
        return known

    def compile(self, state: int, byte: int) -> None:
        """Work out one transition."""
        step = bytes([byte])
        grown = [(spelled + step, last, extra) for spelled, last, extra in self.states[state]]
        token, extra = next((t, extra) for spelled, last, extra in grown
                            if (t := self.tokens.get(spelled)) is not None and self.fit(last, t))
        added = 1 - extra
        target = (*((s, last, e + added) for s, last, e in grown if s in self.beginnings), (b"", token, 0))
        self.moves[byte, state] = self.number(target) << 8 | added + 128

    def number(self, state: tuple) -> int:
        """The number of a state, a new one if it isn't known."""
        known = self.known.setdefault(state, len(self.states))
        if known == len(self.states):
            self.states.append(state)
        return known

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each non-empty piece; many pieces are read side by side."""
        out, i = np.empty(len(offsets) - 1, np.int64), 0
        long = np.flatnonzero(np.diff(offsets) > LONG_PIECE)
        for k in long.tolist():
            out[k] = self.read_long(data[offsets[k]:offsets[k + 1]].tobytes())
        if len(long):
            short = np.diff(offsets) <= LONG_PIECE
            sizes = np.diff(offsets)[short]
            out[short] = self.count(data[np.repeat(short, np.diff(offsets))], np.r_[0, np.cumsum(sizes)])
            return out
        while i < len(out):
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + PIECE_BYTES, "right")) - 1)
            self.make_room(int(offsets[j] - offsets[i]))
            out[i:j] = self.read(data, offsets[i:j + 1])
            i = j
        return out

    def read_long(self, piece: bytes) -> int:
        """Tokens of one long piece. States may be dropped on the way; the one it is in moves along."""
        total, state = 0, self.states[0]
        for i in range(0, len(piece), PIECE_BYTES):
            self.make_room(PIECE_BYTES)
            at, moves = self.number(state), self.moves
            for byte in piece[i:i + PIECE_BYTES]:
                move = int(moves[byte, at])
                if not move:
                    self.compile(at, byte)
                    move = int(moves[byte, at])
                total += (move & 255) - 128
                at = move >> 8
            state = self.states[at]
        return total

    def read(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of pieces, longest first, one byte of each at a time."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        begins = offsets[:-1][order]
        live_at = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
        state, total = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        width, moves = self.moves.shape[1], self.moves.ravel()
        for k, live in enumerate(live_at.tolist()):
            index = data[begins[:live] + k] * np.int64(width) + state[:live]
            move = moves[index]
            missing = np.flatnonzero(move == 0)
            if len(missing):
                for i in np.unique(index[missing]).tolist():
                    self.compile(i % width, i // width)
                move = moves[index]
            total[:live] += (move & 255) - 128
            state[:live] = move >> 8
        out = np.empty(len(order), np.int64)
        out[order] = total
        return out

    def count_texts(self, data: np.ndarray, offsets: np.ndarray, special: list[bytes]) -> np.ndarray:
        """Tokens of each whole text."""
        starts = piece_starts(data, offsets, special)
        if not len(starts):
            return np.zeros(len(offsets) - 1, np.int64)
        coded = binary_array(data, np.r_[starts, len(data)]).dictionary_encode()
        counts = self.count(*flat(coded.dictionary))
        for token in special:
            k = coded.dictionary.index(token).as_py()
            if k >= 0:
                counts[k] = 1
        running = np.r_[0, np.cumsum(counts[coded.indices.to_numpy()])]
        return np.diff(running[np.searchsorted(starts, offsets)])


@lru_cache(maxsize=4)
def _compiled(name: str) -> tuple[CountingTransducer, list[bytes]]:
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        vocabulary = Vocabulary(file.read())
    return CountingTransducer(vocabulary), list(vocabulary.special)


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of every whole text; 0 for a null or empty one.

    ``tokenizer`` is the path of a byte-level BPE file of the ``tokenizers``
    format. A column of the name ``into`` is replaced.
    """
    prepare()
    name = share_tokenizer(docs.sparkSession, tokenizer)
    others = [c for c in docs.columns if c != into]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer, special = _compiled(name)
        for batch in batches:
            counts = [transducer.count_texts(data, offsets, special)
                      for _, _, data, offsets in slices(batch.column(batch.num_columns - 1))]
            counts = pa.array(np.concatenate([*counts, np.empty(0, np.int64)]), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], counts], [*others, into])

    schema = T.StructType([*(docs.schema[c] for c in others), T.StructField(into, T.LongType())])
    return docs.select(*(F.col(f"`{c}`") for c in others), text_bytes(F.col(f"`{text}`"))).mapInArrow(run, schema)
