"""Every result column of the queries, on small tables made up here, and all queries on empty tables."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyrisk.llm import queries

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}
QUERIES = ["without_repeats", "bpe_round_trip", "mixed_sources", "nearest_vectors", "document_groups",
           "document_languages", "top_inner_products", "balanced_shards", "document_token_counts", "page_texts",
           "labelled_hard_negatives", "resampled_documents", "fingerprint_groups"]


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(3000)]
    text = lambda n: " ".join(rng.choice(words, n))
    shared, long = text(50), text(20_000)
    return [None, "", " \n", "12 +", text(30) + " " + shared, shared + " " + text(30) + " " + shared, long, long,
            long + " é 日本", "One two", "one TWO", *(text(40) for _ in range(20))]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, [None, "xx", "yy"][i % 3], ["a", "b", None][i % 3], len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, TABLES["documents"]).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def found(spark, folder):
    return lambda name: {r.doc_id: r for r in getattr(queries, name)(spark, folder).collect()}


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_repeated_bytes(found, texts):
    data = [(t or "").encode() for t in texts]
    seen = {}
    for text in data:
        for at in range(len(text) - 199):
            key = hash(text[at:at + 200])
            seen[key] = seen.get(key, 0) + 1
    got = found("without_repeats")
    assert len(got) == len(data)
    for i, text in enumerate(data):
        gone = np.zeros(len(text) + 1, bool)
        for at in range(len(text) - 199):
            if seen[hash(text[at:at + 200])] > 1:
                gone[at:at + 200] = True
        kept = bytes(b for b, g in zip(text, gone, strict=False) if not g)
        runs = int((gone[1:] < gone[:-1]).sum())
        assert tuple(got[i]) == (i, len(text), int(gone.sum()), runs, sha256(kept))


def test_tokens(found, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coded, counted = found("bpe_round_trip"), found("document_token_counts")
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert tuple(coded[i]) == (i, len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256(decoded.encode()))
        assert tuple(counted[i]) == (i, len((text or "").encode()), len(ids), len(ids) > 1024)


def test_groups_of_word_pairs(found, texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append(set(zip(words, words[1:], strict=False)) or ({tuple(words)} if words else set()))
    first = [min(j for j, b in enumerate(sets) if i == j or 100 * len(a & b) >= 80 * len(a | b) > 0)
             for i, a in enumerate(sets)]
    got = found("document_groups")
    assert [tuple(got[i]) for i in range(len(sets))] == [(i, len(s), first[i], first[i] == i) for i, s in enumerate(sets)]


def test_languages_and_shards(found, texts):
    languages, shards = found("document_languages"), found("balanced_shards")
    for i, text in enumerate(texts):
        row, letters = languages[i], re.search(r"[^\W\d_]", text or "")
        assert row.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= row.score <= 1
        assert row.lang_pred in (("xx", "yy") if letters else ("und",))
        data = (text or "").encode()
        assert shards[i][1:4] == (len(data) + 1, zlib.crc32(data), "bytes") and shards[i].grown_shard is None
    for shard in range(16):
        slots = sorted(r.slot for r in shards.values() if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert {r.shard for r in shards.values()} <= set(range(16))


def test_words_taken_from_each_source(found, texts):
    got = found("mixed_sources")
    sizes = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    for i, size in enumerate(sizes):
        assert got[i].size == size and got[i].source_size == sum(sizes[i % 3::3])
        assert 0 <= got[i].taken <= 2 * size and got[i].target <= 2 * got[i].source_size


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(spark, tmp_path, name):
    for table, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{table}.parquet")
    assert getattr(queries, name)(spark, str(tmp_path)).collect() == []
