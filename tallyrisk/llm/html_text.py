"""Main text of web pages by the container that the pages of a host agree on.

Each page proposes the container that holds most of its text, named by a path
of tags and classes without numbers. The pages of a host vote, and every page
is read again at the winning path.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrisk.llm.batches import kept_for_reuse, prepare

MOST = 0.7
#: Hosts and paths are sent to all executors up to this number, and joined by a shuffle beyond.
BROADCAST_HOSTS = 50_000

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|title)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.I | re.S)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
CONTAINERS = frozenset("article body div main section td".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Elements that surround an article, and class, id or role words that hint at it.
ASIDE_TAGS = frozenset("aside button dialog footer head iframe menu nav object select".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies disqus footer form masthead menu modal nav navbar navigation newsletter notice popup "
    "promo promoted related replies share sharing sidebar social sponsor sponsored subscribe widget".split())
#: Of these, the ones that are also ordinary topics. They mark surroundings only where there is hardly any prose.
TOPIC_WORDS = frozenset("banner breadcrumb breadcrumbs menu nav navbar navigation share sharing social widget".split())
PROSE = 25
#: Elements that hold running text; a class word on a span within them is about the text.
TEXT_TAGS = frozenset("article blockquote code dd figcaption h1 h2 h3 h4 h5 h6 li main p pre td".split())


class Hints:
    """Elements of a page that a class, id or role word marks as surroundings, by number, and its articles."""

    def __init__(self) -> None:
        self.place: dict[int, tuple[tuple[int, ...], int]] = {}  # marked elements around it, article it is in or 0
        self.articles: dict[int, tuple[int, ...]] = {}  # marked elements around each article
        self.kept: set[int] = set()  # marked elements around a main element
        self.topics: set[int] = set()  # marked elements that only a topic word marks

    def surroundings(self, found: list[tuple[int, int, tuple[int, ...], int]]) -> set[int]:
        """Marked elements to drop, given (characters outside links, all characters, marked elements, article) of each block.

        Kept are those around a main element or the page's largest article,
        those with more than half of the text of their article, or of a page
        without any, and those with prose that only a topic word marks. Small ones go first and no longer count as text: a long
        list of comments is not an article.
        """
        sizes, totals, free = dict.fromkeys(self.place, 0), dict.fromkeys([0, *self.articles], 0), 0
        linked = dict.fromkeys(self.topics, 0)
        for size, length, marks, article in found:
            totals[article] += size
            free += 0 if marks else size
            for mark in marks:
                sizes[mark] += size if self.place[mark][1] == article else 0
                if mark in linked:
                    linked[mark] += length - size
        largest = max(self.articles, key=lambda a: totals[a], default=0)
        # Within marked elements, articles smaller than the text outside are comments or teasers.
        if not totals[largest] or largest and self.articles[largest] and totals[largest] <= free:
            largest = 0
        kept = self.kept | set(self.articles.get(largest, ()))
        kept |= {mark for mark, n in linked.items() if sizes[mark] >= max(PROSE, n) and self.place[mark][1]}
        dropped = set()
        for mark in sorted(self.place, key=lambda m: (sizes[m], -m)):
            around, article = self.place[mark]
            if mark in kept or (article or not largest) and 2 * sizes[mark] > totals[article]:
                continue
            dropped.add(mark)
            totals[article] -= sizes[mark]
            for outer in around:
                sizes[outer] -= sizes[mark] if self.place[outer][1] == article else 0
        return dropped


def blocks(page: str) -> list[tuple[str, int, tuple[tuple[str, int], ...]]]:
    """(text, characters outside links, containers) of each block of text that may belong to an article.

    A container is (path, number of the element); the outermost comes first.
    """
    hints = Hints()
    found = list(_all_blocks(page, hints))
    dropped = hints.surroundings(
        [(block[1], len(block[0]), marks, article) for block, marks, article in found]) if hints.place else ()
    return [block for block, marks, _ in found if not marks or dropped.isdisjoint(marks)]


def _all_blocks(page: str, hints: Hints) -> Iterator[tuple[tuple, tuple[int, ...], int]]:
    """(block, marked elements around it, article it is in or 0), also of blocks in marked elements; fills ``hints``."""
    # Tag, whether it surely surrounds an article, path, and the marked elements and the article outside.
    stack: list[tuple[str, bool, str, tuple[int, ...], int]] = []
    inside: tuple[tuple[str, int], ...] = ()
    marks: tuple[int, ...] = ()
    article = 0
    parts: list[str] = []
    linked = links = headings = hidden = 0
    end = number = 0

    def block() -> tuple[tuple, tuple[int, ...], int] | None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        out = ((text, max(0, len(text) - linked), inside), marks, article) if text else None
        parts, linked = [], 0
        return out

    for m in [*TOKEN.finditer(page), None]:
        text = page[end:m.start() if m else len(page)]
        if text and not hidden:
            parts.append(text)
            linked += len(text) if links and not headings else 0  # headings often link to their own page
        if m is None:
            break
        end = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag not in INLINE and (done := block()):
            yield done
        if tag == "br":
            parts.append(" ")
        if m[2]:
            if any(tag == open_[0] for open_ in stack):
                while True:
                    gone, aside, _, marks, article = stack.pop()
                    hidden -= aside
                    links -= gone == "a"
                    headings -= gone in ("h1", "h2")
                    if gone in CONTAINERS:
                        inside = inside[:-1]
                    if gone == tag:
                        break
        elif tag not in VOID and not m[4].endswith("/"):
            names = {a[1].lower(): a[2] or a[3] or a[4] or "" for a in ATTRIBUTE.finditer(m[4])}
            words = set(re.split(r"[^a-z]+", " ".join(names.values()).lower())) if names else set()
            in_article = any(open_[0] in ("article", "main") for open_ in stack)
            marked = tag == "form" or not words.isdisjoint(ASIDE_WORDS)
            in_text = tag in INLINE and any(open_[0] in TEXT_TAGS for open_ in stack)
            aside = tag in ASIDE_TAGS or tag == "header" and not in_article or tag in INLINE and marked and not in_text
            marked = marked and not in_text
            general = ".".join(sorted(set(re.sub(r"\d+", "#", names.get("class", "")).split())))
            path = f"{stack[-1][2] if stack else ''}/{tag}" + (f".{general}" if general else "")
            stack.append((tag, aside, path, marks, article))
            number += 1
            if tag == "main":
                hints.kept.update(marks)
            elif tag == "article" and not marked and not hidden:
                hints.articles[number] = marks
                article = number
            elif marked and not aside and tag not in ("html", "body", "article"):
                hints.place[number] = marks, article
                if tag != "form" and words.isdisjoint(ASIDE_WORDS - TOPIC_WORDS):
                    hints.topics.add(number)
                marks = (*marks, number)
            hidden += aside
            links += tag == "a"
            headings += tag in ("h1", "h2")
            if tag in CONTAINERS:
                inside = (*inside, (path, number))
    if done := block():
        yield done


def proposal(found: list[tuple[str, int, tuple[tuple[str, int], ...]]]) -> tuple[str, int]:
    """Path of the container that holds the whole article, and its characters outside links.

    It is the article element around the smallest container with most of the
    text. Without one, it is the outermost container reached from there by steps
    that add more text outside links than inside.
    """
    sizes: dict[tuple[str, int], int] = {}
    lengths: dict[tuple[str, int], int] = {}
    for text, size, inside in found:
        for container in inside:
            sizes[container] = sizes.get(container, 0) + size
            lengths[container] = lengths.get(container, 0) + len(text)
    total = sum(size for _, size, _ in found)
    full = [c for c, size in sizes.items() if size >= MOST * total and size]
    if not full:
        return "", 0
    best = max(full, key=lambda c: (c[0].count("/"), c[1]))
    steps = best[0].split("/")
    for k, step in enumerate(steps):
        if step.split(".")[0] in ("article", "main"):
            return "/".join(steps[:k + 1]), sizes[best]
    around = next(inside[:inside.index(best)] for _, _, inside in found if best in inside)
    for outer in reversed(around):
        more = lengths[outer] - lengths[best]
        if 2 * (sizes[outer] - sizes[best]) < more:
            break
        best = outer if more else best
    return best[0], sizes[best]


def read(page: str, path: str | None) -> str:
    """Text of the containers at ``path``, or at the page's own choice where that has more than twice as much."""
    found = blocks(page)
    own, most = proposal(found)
    at = lambda chosen: [(text, size) for text, size, inside in found if any(chosen == p for p, _ in inside)]
    texts = at(path)
    if not texts or 2 * sum(size for _, size in texts) < most:
        texts = at(own)
    return "\n\n".join(text for text, _ in texts or [(t, n) for t, n, inside in found if n and not inside])


def main_text(pages: DataFrame, url: str = "url", page: str = "html", into: str = "text") -> DataFrame:
    """Add the main text of every whole page; null or empty pages have an empty one.

    White space within a block becomes one space; blocks are joined by an empty
    line. Pages without a readable host vote together. A column of the name
    ``into`` is replaced.
    """
    prepare()
    pages = pages.drop(into) if into != page else pages
    host = F.coalesce(F.lower(F.try_parse_url(F.col(url), F.lit("HOST"))), F.lit("")).alias("_host")

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = [proposal(blocks(p or "")) for p in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([v[0] for v in votes], pa.string()),
                 pa.array([v[1] for v in votes], pa.int64())], ["_host", "_path", "_size"])

    votes = pages.select(host, F.col(page)).mapInArrow(propose, "_host string, _path string, _size long")
    counted = votes.where("_path != ''").groupBy("_host", "_path").agg(
        F.count("*").alias("votes"), F.sum("_size").alias("size"))
    winners = counted.groupBy("_host").agg(F.max(F.struct("votes", "size", "_path"))["_path"].alias("_path"))
    winners = kept_for_reuse(winners)
    others = [c for c in pages.columns if c != into]
    few = winners.count() <= BROADCAST_HOSTS
    joined = pages.select("*", host).join(F.broadcast(winners) if few else winners, "_host", "left").select(
        *(F.col(f"`{c}`") for c in others), F.col(page).alias("_page"), "_path")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [read(p or "", path) for p, path in zip(
                batch.column(len(others)).to_pylist(), batch.column(len(others) + 1).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(texts, pa.string())], [*others, into])

    schema = pages.select(*(F.col(f"`{c}`") for c in others), F.lit("").alias(into)).schema
    return joined.mapInArrow(extract, schema)
