import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from tallyrisk.llm import resampling


def test_checksums_equal_zlib():
    rng = np.random.default_rng(0)
    data = rng.integers(0, 256, 50_000).astype(np.uint8)
    lengths = np.r_[rng.integers(1, 70, 500), [64, 65, 127, 128, 129, 192, 4096, 40_000]]
    starts = rng.integers(0, 10_000, len(lengths))
    got = resampling.crc32_of_spans(data, starts, lengths)
    assert got.tolist() == [zlib.crc32(data[a:a + n].tobytes()) for a, n in zip(starts, lengths, strict=True)]


def expected(texts, target, longest, buckets, least_words, percent):
    """The rule stated document by document."""
    def features(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        return words, [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets for n in range(1, longest + 1)
                       for i in range(len(words) - n + 1)]
    s, t = (Counter(b for text in some for b in features(text)[1]) for some in (texts, target))
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total_s + buckets) / ((s[b] + 1) * (total_t + buckets))))
    rows = []
    for i, text in enumerate(texts):
        words, found = features(text)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found)) // len(found) if found else 0
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([i, len(found), weight, score, None, len(words)])
    able = sorted((r for r in rows if r[5] >= least_words), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:percent * len(able) // 100]):
        row[4] = rank + 1
    return [tuple(r[:5]) for r in rows]


def test_draw_equals_the_rule(spark):
    rng = np.random.default_rng(1)
    words = ["Alpha", "beta", "Ünder", "42", "日本語" * 40, "x" * 300, "gamma"]
    texts = [None, "", "...", "one", "a-b_c", "ÉTÉ été"]
    texts += [" ".join(rng.choice(words, int(rng.integers(1, 40)), p=[.2, .2, .2, .2, .05, .05, .1])) for _ in range(150)]
    texts.append("long " * 300_000)
    target = ["beta beta gamma", None, "42 été"]
    docs = spark.createDataFrame([(i, t, "x", "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, rank string, weight string").repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for longest in (1, 3):
        out = resampling.resample(docs, wanted, percent=30, least_words=5, longest=longest, buckets=500)
        got = sorted(tuple(r) for r in out.select("doc_id", "n_features", "weight", "score", "rank").collect())
        assert got == expected(texts, target, longest, 500, 5, 30)
    assert resampling.resample(docs.limit(0), wanted.limit(0)).count() == 0
