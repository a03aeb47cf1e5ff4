import html
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tallyrisk.llm import bpe, html_text, language_id, mixing, near_duplicates, repeats, sharding, suffix_blocks, \
    token_counts

# Made-up texts with empty, repeated, very long and unusual ones.
ODD = [None, "", " ", "a", "it's we'll 'r  x\n\n y", "<|endoftext|>x<|endoftext|>", "ab" * 3000, "é́ 🙂🙂 １２ 日本語",
       "the same text", "the same text"]
SCHEMA = "doc_id long, text string, ids string, spans string, size string, id string"


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "x", "x", "x", "x") for i, t in enumerate(ODD)], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_counts_and_texts_equal_the_library(odd, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    coded = bpe.encode(odd, tokenizer)
    decoded = {r.doc_id: r for r in bpe.decode(coded.drop("text"), tokenizer).collect()}
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(odd, tokenizer).collect()}
    for i, text in enumerate(ODD):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(decoded[i].ids, "<u4").tolist() == ids
        assert decoded[i].text == (text or "") and counts[i] == len(ids)
    assert bpe.encode(odd.limit(0), tokenizer).count() == 0


def test_repeats_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = "".join(rng.choice(list("abcdef "), 900))
    texts = [base, base[100:500] + "x" + base[500:800], "ab" * 300, None, "", base[:199], "y" * 199, base + "é" + base[::-1]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    data = [(t or "").encode() for t in texts]
    seen = {}
    for d in data:
        for i in range(len(d) - 199):
            seen[d[i:i + 200]] = seen.get(d[i:i + 200], 0) + 1
    for row in repeats.remove_repeats(docs, 200).collect():
        d, keep = data[row.doc_id], np.ones(len(data[row.doc_id]), bool)
        for i in range(len(d) - 199):
            if seen[d[i:i + 200]] > 1:
                keep[i:i + 200] = False
        assert bytes(row.kept) == np.frombuffer(d, np.uint8)[keep].tobytes()
        assert sum(s["to"] - s["from"] for s in row.spans) == (~keep).sum()


def test_strings_of_crowded_anchors_are_still_found(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MANY_BYTES", 300)
    rng = np.random.default_rng(4)
    part = "".join(rng.choice(list("abcdef "), 260))
    texts = ["".join(rng.choice(list("ghijkl "), 50)) + "ABCDEF"[i] + part + str(i) * 30 for i in range(6)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(r.spans[0]["to"] - r.spans[0]["from"] == 260 for r in repeats.remove_repeats(docs, 200).collect())


def test_suffix_blocks_equal_brute_force(monkeypatch):
    rng = np.random.default_rng(0)
    for length, letters, bucket in ((9, 1, 50), (20, 2, 7), (40, 3, 400), (33, 2, 1)):
        monkeypatch.setattr(suffix_blocks, "BUCKET", bucket)
        text = rng.integers(97, 97 + letters, 700).astype(np.uint8)
        text = np.concatenate([text, text[100:400]])
        starts = np.arange(len(text) - length + 1)
        strings = [text[i:i + length].tobytes() for i in starts]
        assert suffix_blocks.repeated(text, starts, length).tolist() == [strings.count(s) > 1 for s in strings]


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 7)
    rng = np.random.default_rng(5)
    base, texts = [f"w{i}" for i in range(60)], [None, "", " \n", "One", "one", "A b", "a B"]
    for _ in range(60):  # edits of varying number: many pairs lie close to the threshold
        words = list(base)
        for at in rng.choice(60, int(rng.integers(0, 9)), replace=False):
            words[at] = f"x{rng.integers(1000)}"
        texts.append(" ".join(words))
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append(set(zip(words, words[1:], strict=False)) if len(words) > 1 else {tuple(words)} if words else set())
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.id: r for r in near_duplicates.near_duplicates(docs, width=2).collect()}
    assert [got[i].component_id for i in range(len(texts))] == label
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_mix_meets_targets(spark):
    rows = [(i, ["a", "b", "c", None][i % 4 if i < 300 else 0], 1 + i % 50) for i in range(1200)] + [(5000, "d", 0)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    targets = mixing.source_targets(sized)
    out = mixing.mix(sized, targets).toPandas()
    total = sum(r[2] for r in rows)
    assert len(out) == len(rows) and out["copies"].between(0, 2).all()
    wanted = {r.key: r for r in targets.collect()}
    assert sum(t.target for t in wanted.values()) == pytest.approx(1.5 * total)
    taken = (out["copies"] * out["size"]).groupby(out["source"].fillna("none")).sum()
    for key, t in wanted.items():
        assert t.target <= 2 * t.source_size and abs(taken[key or "none"] - t.target) <= 51
    assert mixing.mix(sized.limit(0), mixing.source_targets(sized.limit(0))).count() == 0


def test_rates_are_tilted_as_numpy_solves_them(spark):
    """The dual of each source by bisection, and every document's copies within one of its rate."""
    rng = np.random.default_rng(2)
    rows = [(i, "ab"[i % 2], int(n)) for i, n in enumerate(np.exp(rng.normal(4, 1, 3000)) + 1)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    total = {s: sum(r[2] for r in rows if r[1] == s) for s in "ab"}
    wanted = {"a": 1.4 * total["a"], "b": 0.5 * total["b"]}
    targets = spark.createDataFrame([(s, total[s], wanted[s]) for s in "ab"], "key string, source_size long, target double")
    out = mixing.mix(sized, targets).toPandas()
    for s in "ab":
        size = np.array([r[2] for r in rows if r[1] == s], float)
        low, high = -9.0, 9.0
        for _ in range(80):
            dual = (low + high) / 2
            rate = 2 / (1 + np.exp(-dual * np.log1p(size)))
            low, high = (dual, high) if (rate * size).sum() < wanted[s] else (low, dual)
        mine = out[out.source == s].sort_values("doc_id")
        assert np.abs(mine["copies"].to_numpy() - rate).max() < 1.001 and np.ptp(rate) > 0.1
        assert abs((mine["copies"] * mine["size"]).sum() - wanted[s]) <= size.max()
        for band in np.array_split(np.argsort(size), 5):  # the tilt survives the rounding
            assert mine["copies"].to_numpy()[band].sum() == pytest.approx(rate[band].sum(), abs=3)


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rows = [(i, None if i % 97 == 0 else f"text {i % 400} " * (1 + i % 7), f"s{i % 5}", None) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    out = sharding.shard(docs, 6).toPandas()
    size = out.groupby("shard")["size"].sum()
    assert len(out) == 2000 and len(size) == 6 and size.max() < 1.05 * size.mean()
    assert out.groupby(["text_crc32", "size"])["shard"].nunique().max() == 1
    assert all(sorted(g) == list(range(len(g))) for _, g in out.groupby("shard")["slot"])


def test_shards_follow_long_metadata_values(spark):
    """Sources that begin alike still part the tree, for many shards too."""
    rows = [(i * 7919 % 4000, f"text {i:04d}", f"https://host.example/{i % 4}", "xx") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    four = sharding.shard(docs.drop("doc_id").withColumn("doc_id", F.lit(1)), 4).toPandas()
    assert four["shard"].nunique() == 4
    assert four.groupby("source")["shard"].value_counts(normalize=True).groupby("source").max().min() > 0.95
    many = sharding.shard(docs, 256).toPandas()
    size = many.groupby("shard")["size"].sum()
    assert len(size) == 256 and size.max() < 1.3 * size.mean()
    assert sharding.shard(docs.limit(0), 16).count() == 0


def test_language_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    held_out = F.col("doc_id") % 4 == 2
    model = language_id.fit(docs.where(~held_out))
    rows = language_id.identify(docs.where(held_out & F.col("lang").isNotNull()), model).collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    odd = spark.createDataFrame([(None,), ("",), ("12 +",)], "text string")
    assert {(r.lang_pred, r.score) for r in language_id.identify(odd, model).collect()} == {("und", 0.0)}


def test_a_language_with_one_short_text_wins_nothing_else(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").where("lang is not null").select("doc_id", "text", "lang")
    rare = "zorvik plomu kestraal windu hathor blisk"  # made-up words of a made-up language
    docs = docs.union(spark.createDataFrame([(-1, rare, "xx"), (-2, "12", "yy")], docs.schema))
    model = language_id.fit(docs)
    rows = language_id.identify(docs.where("doc_id != -2"), model).collect()
    assert [r.doc_id for r in rows if r.lang_pred in ("xx", "yy")] == [-1]
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)


def test_unseen_words_are_judged_by_characters(spark):
    """Made-up words of two made-up languages in one script, told apart by their endings of several letters."""
    rng = np.random.default_rng(3)
    word = lambda end: "".join(rng.choice(list("абвгдежзик"), 4)) + end
    text = lambda end: " ".join(word(end) for _ in range(30))
    rows = [(i, text("ость" if i % 2 else "стоо"), "aa" if i % 2 else "bb") for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language_id.identify(docs.where("doc_id >= 40"), language_id.fit(docs.where("doc_id < 40"))).collect()
    assert all(r.lang == r.lang_pred for r in got)
    assert language_id.identify(docs.limit(0), language_id.fit(docs.limit(0))).count() == 0


def test_texts_stay_when_no_language_is_known(spark):
    texts = ["A clean text.", "Noch ein Text", None, "", "12 +"]
    for lang in (None, "en"):  # a label on a text without words teaches nothing either
        rows = [(i, t, lang if t == "12 +" else None, "s", 1) for i, t in enumerate(texts)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
        kept = corpus_pipeline.known_language(spark, docs, "").collect()
        assert sorted((r.doc_id, r.lang) for r in kept) == [(0, "und"), (1, "und")]


def test_main_text_without_its_surroundings(spark):
    page = ("<html><body><nav><a href='/'>Home</a></nav><div class='cookie-notice'>Accept</div><article><h1>A &amp; B</h1>"
            "<p>First<br>  line <b>bold</b><p>Second</p><div class='comments'><p>Nice!</p></div></article>"
            "<script>var t='</p>';</script><footer>&copy; x</footer></body></html>")
    pages = spark.createDataFrame([(1, "http://h.example/1", page), (2, "not a url", None), (3, None, "plain &lt; text")],
                                  "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.main_text(pages).collect()}
    assert got == {1: "A & B\n\nFirst line bold\n\nSecond", 2: "", 3: html.unescape("plain &lt; text")}


def test_main_text_of_pages_built_from_div_elements(spark):
    intro, body = "What this is about. " * 5, "A sentence of the story. " * 12
    post = f"<h1>{{}}</h1><div class=intro>{intro}</div><div class=body>{body}</div>"
    menu = "<div class=list><a href=/a>Another story</a> <a href=/b>One more story</a></div>"
    pages = [f"<body><div class=top>{menu}</div><div class=post>{post.format(title)}</div>{menu}</body>"
             for title in ("One", "<a href=/2>Two</a>")]
    pages.append(f"<body>{menu}<div class=post><h1><a href=/3>Three</a></h1><div class=body>{body}</div></div></body>")
    rows = [(i, f"http://h{i // 2}.example/{i}", page) for i, page in enumerate(pages)]
    got = {r.page_id: r.text for r in html_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    whole = f"{intro.strip()}\n\n{body.strip()}"
    assert got == {0: f"One\n\n{whole}", 1: f"Two\n\n{whole}", 2: f"Three\n\n{body.strip()}"}


def test_wrappers_named_after_surroundings_keep_their_article():
    text = "A sentence of the story. " * 12
    body, side = f"<p>{text}</p>", "<div class=sidebar><p>Read this too</p></div>"
    comments = "<div id=comments>" + "<div class=comment><p>I liked this a lot.</p></div>" * 40 + "</div>"
    pages = [
        f"<div class='content with-sidebar'>{body}{side}</div>",
        f"<div class=has-comments><article>{body}</article>{comments}</div>",
        f"<article><div class=elementor-widget><div class=elementor-widget-theme-post-content>{body}</div></div></article>",
        f"<div class=page><div class=post>{body}</div>{comments}</div>",
        f"<div class='page no-sidebar'><main>{body}</main></div>{comments}",
        f"<article>{body}</article><div class=comments><p>{'One long comment. ' * 50}</p></div>",
        f"<div class=post>{body}</div><div class=related>{'<article><p>A teaser.</p></article>' * 9}</div>",
    ]
    for page in pages:
        page = f"<html><body><nav>Home</nav>{page}<footer>End</footer></body></html>"
        assert html_text.read(page, html_text.proposal(html_text.blocks(page))[0]) == text.strip()


def own_text(body):
    page = f"<html><body>{body}</body></html>"
    return html_text.read(page, html_text.proposal(html_text.blocks(page))[0])


def test_articles_inside_a_form_are_kept():
    text = "A sentence of the story. " * 12
    search = "<form><label>Search this site</label><input name=q></form>"
    assert own_text(f"<form id=aspnet>{search}<div class=main-text><p>{text}</p></div></form>") == text.strip()
    assert own_text(f"{search}<article><p>{text}</p><form>Your address: <input></form></article>") == text.strip()


def test_class_words_about_the_text_hide_nothing():
    text = "A sentence of the story. " * 12
    code = "<pre>x = 1 <span class='hljs-comment'># the first value</span></pre>"
    for outer in ("article", "div"):
        got = own_text(f"<{outer}><p>{text}</p>{code}<p>Prices <em class=ad>fell</em> again.</p></{outer}>")
        assert got == f"{text.strip()}\n\nx = 1 # the first value\n\nPrices fell again."
    topic = "<div class=social><p>The social effects were large and lasting.</p></div>"
    share = "<div class=social><a href=/f>Share on one site</a> <a href=/t>Share on the other</a></div>"
    assert own_text(f"<article><p>{text}</p>{topic}{share}</article>") == (
        f"{text.strip()}\n\nThe social effects were large and lasting.")


def test_a_hosts_path_does_not_replace_a_longer_article(spark):
    text = "A sentence of the story. " * 12
    usual = f"<body><div class=lead><p>{text}</p></div></body>"
    other = f"<body><div class=lead><p>A short introduction.</p></div><div class=story><p>{text * 3}</p></div></body>"
    rows = [(i, "http://h.example/", usual if i < 4 else other) for i in range(5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.main_text(pages).collect()}
    assert got[0] == text.strip() and (text * 3).strip() in got[4]


def test_odd_pages(spark):
    """Empty tables, a very long page, unclosed tags, and a column named like the result."""
    schema = "page_id long, url string, html string, text string"
    long = "<article>" + "<p>One more paragraph of many.</p>" * 60_000 + "</article>"
    rows = [(1, None, long, "x"), (2, "::", "<div><p>Never closed <b>at all", "x"), (3, None, "", "x"), (3, None, "", "x")]
    pages = spark.createDataFrame(rows, schema)
    got = sorted((r.page_id, len(r.text)) for r in html_text.main_text(pages).collect())
    assert got == [(1, 60_000 * 29 - 2), (2, 19), (3, 0), (3, 0)]
    assert html_text.main_text(pages.limit(0)).count() == 0


def test_very_long_pieces_are_counted_in_bounded_memory(tokenizer, monkeypatch):
    """Made-up runs of letters without any blank, as encoded data has them."""
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = bpe.Vocabulary(file.read())
    monkeypatch.setattr(token_counts, "PIECE_BYTES", 20_000)
    transducer = token_counts.CountingTransducer(vocabulary, max_states=3000)
    rng, library = np.random.default_rng(0), Tokenizer.from_file(tokenizer)
    texts = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), n)) for n in (150_000, 7, 6000, 40)] + ["acgt" * 40_000]
    data = "".join(texts).encode()
    counts = transducer.count(np.frombuffer(data, np.uint8), np.r_[0, np.cumsum([len(t) for t in texts])])
    assert counts.tolist() == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert transducer.moves.shape[1] <= 3000 + 2 * 20_000


def test_repeats_in_rows_without_an_id(spark):
    part = "A passage of made-up words that comes again. " * 6
    rows = [(1, "one " + part), (None, part + "two"), (None, part + "two"), (None, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(bytes(r.kept).decode() for r in repeats.remove_repeats(docs, 200).collect())
    assert got == ["", "", "", "", "one"]  # the passage repeats itself from the blank on
    assert repeats.remove_repeats(docs.limit(0), 200).count() == 0


def test_all_stages_of_the_pipeline(spark, tmp_path):
    """Made-up documents: near copies, a shared passage, one without letters, and two sources."""
    rng = np.random.default_rng(8)
    word = lambda: "".join(rng.choice(list("abcdefghijklmnop"), 6))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = text(60)
    texts = [text(80) for _ in range(30)] + [text(20) + " " + shared for _ in range(2)] + ["12 +", None]
    texts.append(texts[0].replace(texts[0][-6:], "changed"))
    rows = [(i, t, "xx", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in out}
    assert ids and ids <= set(range(32))
    assert all(shared not in r.text and r.n_tokens == len(r.ids) // 4 and r.text for r in out)
    assert all(r.text == texts[r.doc_id] for r in out if r.doc_id < 30)
