import re

import numpy as np
import xxhash

from tallyrisk.llm import fingerprints


def fingerprint(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(prints, bits):
    label = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= bits and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "LEAF", 10)
    rng = np.random.default_rng(5)
    base = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "One", "one", "A b", "a B c", "é 日本 x y", "w " * 400_000]
    for _ in range(250):
        words = list(base)
        for at in rng.choice(400, int(rng.integers(0, 12)), replace=False):
            words[at] = f"X{rng.integers(1000)}"
        texts.append(" ".join(words))
    texts += texts[20:60]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    prints = [fingerprint(t) for t in texts]
    for block in (100_000, 20):  # the smaller one cuts shards into parts
        monkeypatch.setattr(fingerprints, "BLOCK_ROWS", block)
        got = {r.id: r for r in fingerprints.simhash_groups(docs.repartition(4)).collect()}
        assert [got[i].fingerprint % 2**64 for i in range(len(texts))] == prints
        assert [got[i].component_id for i in range(len(texts))] == grouped(prints, 2)
    assert fingerprints.simhash_groups(docs.limit(0)).count() == 0


def test_trees_miss_no_near_fingerprint(monkeypatch):
    rng = np.random.default_rng(0)
    flip = lambda x: x ^ np.uint64(1) << rng.integers(0, 64, len(x)).astype(np.uint64)
    base = rng.integers(0, 2**63, 1500).astype(np.uint64)
    crowd = np.full(700, base[0])  # all within five bits of one
    for _ in range(5):
        crowd = flip(crowd)
    points = rng.permutation(np.unique(np.r_[base, flip(flip(base[:800])), crowd]))
    monkeypatch.setattr(fingerprints, "LEAF", 50)
    want = np.arange(len(points))
    fingerprints._join(want, *np.nonzero(np.bitwise_count(points[:, None] ^ points) <= 2))
    assert (fingerprints.linked(points, np.ones(len(points), bool), 2) == want).all()
