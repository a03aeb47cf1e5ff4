"""Language identification by words first, then by shorter and shorter n-grams.

A known word counts by its log frequency in each language. An unseen one counts
by its longest n-grams that are known, from ``LONGEST`` characters down to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyrisk.llm.batches import binary_array, flat, prepare, ragged, slices, text_bytes
from tallyrisk.llm.bpe import LETTER, character_classes, code_points

LONGEST = 5
UNKNOWN = "und"


@dataclass
class Model:
    """Evidence tables: a row for each word or n-gram, a column for each language."""

    languages: list[str]
    words: pa.Array
    word_evidence: np.ndarray
    grams: list[np.ndarray]  # sorted keys by length - 1
    gram_evidence: list[np.ndarray]


def evidence(counts: np.ndarray) -> np.ndarray:
    """Log share of each language, given equal chances before; rows add up to 1 before the log.

    What a language never showed has the same low rate in all of them, so that
    one with few words gains nothing by what it lacks.
    """
    total = counts.sum(0) + 0.1 * max(len(counts), 1)
    rate = counts / total + 0.1 / total.max(initial=1)
    return np.log(rate / rate.sum(1, keepdims=True)).astype(np.float32)


def grams(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(word number, key) of all n-grams of ``length`` characters; a blank stands at both ends of a word.

    A key is a hash of the characters.
    """
    data, offsets = flat(words)
    place, code = code_points(data) if len(data) else (np.empty(0, np.int64), np.empty(0, np.int64))
    at = np.searchsorted(place, offsets)
    sizes = np.diff(at)
    starts = at[:-1] + 2 * np.arange(len(sizes))
    padded = np.full(len(code) + 2 * len(sizes) + length, 32, np.uint64)
    padded[ragged(starts + 1, sizes)] = code
    counts = np.maximum(sizes + 3 - length, 0)
    place = ragged(starts, counts)
    key = np.zeros(len(place), np.uint64)
    for k in range(length):
        key = (key ^ padded[place + k]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return np.repeat(np.arange(len(sizes)), counts), key


def telling(seen: np.ndarray) -> np.ndarray:
    """Which rows of counts were seen more than once, or count for as much in a language with far fewer words."""
    total = np.maximum(seen.sum(0), 1)
    return (seen.sum(1) > 1) | ((seen / total).max(1, initial=0) >= 2 / total.max(initial=1))


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", order: str = "doc_id",
        rows_per_language: int = 2000) -> Model:
    """Learn from at most about ``rows_per_language`` texts of each language, chosen by a hash of ``order``.

    All their words are counted, and n-grams over the same words. Words and
    n-grams seen once are left to shorter n-grams, unless their language has far
    fewer words than the largest.
    Rows without text or language are left out.
    """
    labelled = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    known = {r[0]: r[1] for r in labelled.groupBy(lang).count().collect()}
    nothing = Model([], pa.array([], pa.binary()), np.zeros((0, 0), np.float32), [], [])
    if not known:
        return nothing
    share = F.create_map(*(F.lit(x) for k, n in known.items() for x in (k, min(1.0, rows_per_language / n))))
    chosen = labelled.where(F.pmod(F.xxhash64(order), F.lit(2**20)) < share[F.col(lang)] * 2**20)
    word = F.explode(F.split(F.lower(text), r"[^\p{L}]+")).alias("word")
    counts = chosen.select(F.col(lang).alias("lang"), word).where("word != ''").groupBy("word", "lang").agg(
        F.count("*").alias("n"))
    table = counts.groupBy("word").agg(F.collect_list(F.struct("lang", "n")).alias("seen")).orderBy("word").toArrow()
    words = table["word"].combine_chunks().cast(pa.binary())
    if not len(words):
        return nothing
    cells = table["seen"].combine_chunks()
    seen = np.zeros((len(words), len(known)))
    column = pc.index_in(cells.flatten().field("lang"), value_set=pa.array(sorted(known), pa.string()))
    seen[pc.list_parent_indices(cells).to_numpy(), column.to_numpy()] = cells.flatten().field("n").to_numpy()
    keys, tables = [], []
    for length in range(1, LONGEST + 1):
        which, key = grams(words, length)
        unique, place = np.unique(key, return_inverse=True)
        sums = np.stack([np.bincount(place, column[which], len(unique)) for column in seen.T], 1)
        kept = telling(sums)
        keys.append(unique[kept])
        tables.append(evidence(sums[kept]))
    often = telling(seen)
    return Model(sorted(known), words.filter(pa.array(often)), evidence(seen[often]), keys, tables)


def word_scores(model: Model, words: pa.Array) -> np.ndarray:
    """Evidence of each word for each language."""
    out = np.zeros((len(words), len(model.languages)), np.float32)
    at = pc.index_in(words, value_set=model.words).fill_null(-1).to_numpy(zero_copy_only=False)
    out[at >= 0] = model.word_evidence[at[at >= 0]]
    open_ = np.flatnonzero(at < 0)
    for length in range(LONGEST, 0, -1):
        if not len(open_) or not len(model.grams[length - 1]):
            break
        which, key = grams(words.take(pa.array(open_)), length)
        known = model.grams[length - 1]
        place = np.minimum(np.searchsorted(known, key), len(known) - 1)
        hit = known[place] == key
        number = np.bincount(which[hit], minlength=len(open_))
        found = number > 0
        rows = model.gram_evidence[length - 1][place[hit]]
        for k in range(len(model.languages)):
            sums = np.bincount(which[hit], rows[:, k], len(open_))
            out[open_[found], k] = sums[found] / number[found]
        open_ = open_[~found]
    return out


def score_texts(model: Model, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the best language or -1, score from 0 to 1) of lower-case texts given as flat bytes."""
    count = len(offsets) - 1
    best, score = np.full(count, -1), np.zeros(count)
    if not len(data) or not model.languages:
        return best, score
    at, code = code_points(data)
    letter = character_classes()[code] == LETTER
    cut = np.r_[True, letter[1:] != letter[:-1]]
    cut[np.searchsorted(at, offsets[:-1][offsets[:-1] < len(data)])] = True
    starts, is_word = at[cut], letter[cut]
    coded = binary_array(data, np.r_[starts, len(data)]).filter(pa.array(is_word)).dictionary_encode()
    if not len(coded):
        return best, score
    which = coded.indices.to_numpy()
    text = np.searchsorted(offsets, starts[is_word], "right") - 1
    scores = word_scores(model, coded.dictionary)
    total = np.stack([np.bincount(text, column[which], count) for column in scores.T], 1)
    words = np.bincount(text, minlength=count)
    # The evidence of neighbouring words is not independent: the root of their number tempers it.
    total /= np.sqrt(np.maximum(words, 1))[:, None]
    share = np.exp(total - total.max(1, keepdims=True))
    share /= share.sum(1, keepdims=True)
    return np.where(words > 0, share.argmax(1), -1), np.where(words > 0, share.max(1), 0.0)


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` for every whole text.

    A null text, one without letters, or any text under an empty model gets
    ``und`` and 0. Columns of these names are replaced.
    """
    prepare()
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the limits of fit()
    others = [c for c in docs.columns if c not in ("lang_pred", "score")]
    names = pa.array([*model.languages, UNKNOWN], pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [score_texts(shared.value, data, offsets)
                     for _, _, data, offsets in slices(batch.column(batch.num_columns - 1))]
            best = np.concatenate([*(b for b, _ in found), np.empty(0, np.int64)]).astype(np.int64)
            score = np.concatenate([*(s for _, s in found), np.empty(0)])
            best[best < 0] = len(names) - 1
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], names.take(pa.array(best)), pa.array(score)],
                                             [*others, "lang_pred", "score"])

    schema = T.StructType([*(docs.schema[c] for c in others), T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return docs.select(*(F.col(f"`{c}`") for c in others), text_bytes(F.lower(F.col(f"`{text}`")))).mapInArrow(
        run, schema)
