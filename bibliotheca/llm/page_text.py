"""Main text of web pages by minimum cut.

A page becomes blocks of text in page order. A classifier says how much more
likely each is content than boilerplate; that is the capacity of its edge to
one of the two terminals. Neighbouring blocks, and blocks in the same element,
are tied by smoothness edges that are weaker the more elements lie between
them. The minimum cut, found by maximum flow, separates content from
boilerplate at the least total cost.

What an element is for, by its tag or the words of its class, id and role,
counts as strong evidence. The rest of the classifier is trained on the text
of blocks whose element tells, and so works on pages that mark nothing.
"""

from __future__ import annotations

import html
import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StringType, StructType

#: Elements that end a run of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements whose content isn't text of the page.
SKIPPED = frozenset("button canvas head iframe math noscript object option script select style svg template textarea title".split())
#: Those of them that hide nothing behind them if they are never closed.
_OPEN_ENDED = frozenset("button canvas math object option select svg".split())
_VOID = frozenset("hr".split())
_CLOSED_BY_NEXT = {"p": BLOCKS, "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
                   "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "tr": frozenset(["tr"])}
CONTENT_TAGS = frozenset(["article", "main"])
BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog header".split())
CONTENT_WORDS = frozenset("article articlebody content entry main post story text".split())
BOILERPLATE_WORDS = frozenset("""ad ads adsense advert advertisement alert banner breadcrumb breadcrumbs byline comment comments consent
    contentinfo cookie cookies disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice
    notification pager pagination popup promo promotion related replies reply respond search share sharing sidebar signup social
    sponsor sponsored subscribe toolbar widget""".split())
#: Those that always mean what readers wrote.
_READERS_WORDS = frozenset("comment comments disqus replies reply respond".split())
EVIDENCE, SMOOTHNESS = 4.0, 1.0

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+')*+|[^>]*+)>""", re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|style|aria-hidden|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
#: Class names that tell what else a page has, not what the element is.
_LAYOUT = re.compile(r"(?:with|without|has|no)[-_]|comments?[-_](?:open|closed)$", re.I)
_ARTICLE = re.compile(r"<(?:article|main)\b", re.I)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    """A run of text: where it lies, what its elements say (1 content, -1 boilerplate, 0 nothing), its linked characters."""

    text: str
    path: tuple[int, ...]
    purpose: int
    linked: int


def _purpose(tag: str, attributes: str, outer: int, trust_articles: bool) -> int | None:
    """What an element is for; None if it isn't shown.

    1 is content, -1 boilerplate by its name, -2 boilerplate by its tag or
    written by readers. With ``trust_articles``, an article is content
    whatever names it and the elements around it have.
    """
    words: set[str] = set()
    for name, *values in _ATTRIBUTE.findall(attributes):
        value, name = "".join(values), name.lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value):
            return None
        if name in ("class", "id", "role"):
            words.update(w.lower() for token in value.split() if not _LAYOUT.match(token) for w in _NAME_PART.findall(token))
    if tag in ("html", "body"):
        return 0
    if tag in BOILERPLATE_TAGS and not (tag == "header" and outer > 0) or words & _READERS_WORDS:
        return -2
    if trust_articles and tag in CONTENT_TAGS and outer > -2:
        return 1
    if words & BOILERPLATE_WORDS:
        return min(outer, -1)
    # what lies in a menu or an advert stays there, whatever it calls itself
    return 1 if outer >= 0 and (tag in CONTENT_TAGS or words & CONTENT_WORDS) else outer


def _own_ends(page: str, tag: str) -> dict[int, int]:
    """Where each element of a tag that is closed ends, by the end of its start tag."""
    ends, started = {}, []
    for m in _TAG.finditer(page):
        if (m[2] or "").lower() == tag:
            if not m[1]:
                if not (tag in ("svg", "math") and m[3].endswith("/")):
                    started.append(m.end())
            elif started:
                ends[started.pop()] = m.end()
    return ends


def page_blocks(page: str) -> list[Block]:
    """The blocks of a page. Elements that are never closed end with the element around them.

    If no content is left because names such as ``related-work`` are taken for
    boilerplate, articles count as content in spite of them, unless the page
    has more text that no element tells the purpose of.
    """
    blocks = _blocks(page, False)
    if any(b.purpose > 0 for b in blocks) or not _ARTICLE.search(page):
        return blocks
    length = lambda of, purpose: sum(len(b.text) for b in of if b.purpose == purpose)
    trusting = _blocks(page, True)
    return trusting if length(trusting, 1) > length(blocks, 0) else blocks


def _blocks(page: str, trust_articles: bool) -> list[Block]:
    blocks: list[Block] = []
    stack: list[tuple[str, int, int | None]] = [("", 0, 0)]
    parts: list[str] = []
    own_ends: dict[str, dict[int, int]] = {}
    linked = link = opened = at = 0

    def flush():
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text and stack[-1][2] is not None:
            blocks.append(Block(text, tuple(s[1] for s in stack), max(-1, stack[-1][2]), min(linked, len(text))))
        parts.clear()
        linked = 0

    articles = [m.start() for m in _ARTICLE.finditer(page)]
    form_ends = [m.start() for m in re.finditer("</form", page, re.I)]

    def holds_article(start: int) -> bool:
        place, end = bisect_left(articles, start), bisect_left(form_ends, start)
        return place < len(articles) and (end == len(form_ends) or articles[place] < form_ends[end])

    while (m := _TAG.search(page, at)) or at < len(page):
        piece = page[at:m.start() if m else len(page)]
        parts.append(piece)
        linked += len(piece) * link
        if not m:
            break
        at = m.end()
        closing, tag, attributes = m[1], (m[2] or "").lower(), m[3] or ""
        if tag in _OPEN_ENDED and not closing:
            if tag not in own_ends:
                own_ends[tag] = _own_ends(page, tag)
            at = own_ends[tag].get(at, at)
        elif tag in SKIPPED and not closing:
            # a head may lack its end
            end = re.compile(rf"</{tag}\s*>" + (r"|(?=<body)" if tag == "head" else ""), re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag == "a":
            link = int(not closing)
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            flush()
            link = 0
            if closing:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), len(stack))
                del stack[depth:]
            else:
                while stack[-1][0] in _CLOSED_BY_NEXT and tag in _CLOSED_BY_NEXT[stack[-1][0]]:
                    stack.pop()
                opened += 1
                if tag not in _VOID:
                    outer = stack[-1][2]
                    # some sites put whole pages into a form
                    kind = "div" if tag == "form" and holds_article(at) else tag
                    stack.append((tag, opened, None if outer is None else _purpose(kind, attributes, outer, trust_articles)))
    flush()
    return blocks


def features(block: Block) -> list[float]:
    """What the text of a block says by itself."""
    words = block.text.split()
    return [1.0, math.log1p(len(words)), block.linked / len(block.text), float(block.text[-1] in ".!?\"”»:…"),
            sum(w[-1] in ".,;" for w in words) / len(words), float(any(c in block.text for c in "©®|»›·"))]


def fit_classifier(pages: DataFrame, html_col: str = "html", sample: int = 1000, steps: int = 30) -> list[float]:
    """Weights of ``features``: logistic regression on about ``sample`` whole pages, drawn by a hash, copies once.

    Learns from blocks whose elements say what they are for. Without any, the
    weights are 0 and only such elements and smoothness count.
    """
    key = F.xxhash64(html_col)
    share = min(1.0, sample / max(1, pages.select(key).distinct().count()))

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums: dict[tuple, int] = {}
            for page in batch["html"]:
                for b in page_blocks(page):
                    if b.purpose:
                        key = (b.purpose, *(round(f, 1) for f in features(b)))
                        sums[key] = sums.get(key, 0) + 1
            yield pd.DataFrame({"example": [list(map(float, k)) for k in sums], "n": list(sums.values())})

    drawn = (pages.select(F.col(html_col).alias("html")).dropna()
             .where(F.pmod(F.xxhash64("html"), F.lit(1 << 30)) <= share * (1 << 30)).distinct())
    rows = sorted((tuple(r.example), r.n) for r in drawn.mapInPandas(examples, "example array<double>, n long")
                  .groupBy("example").agg(F.sum("n").alias("n")).collect())
    if not rows:
        return [0.0] * 6
    x, n = np.array([r[0][1:] for r in rows]), np.array([r[1] for r in rows], float)
    y = np.array([r[0][0] > 0 for r in rows], float)
    weights = np.zeros(x.shape[1])
    for _ in range(steps):  # Newton's method with a small penalty
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (n * p * (1 - p))[:, None]).T @ x + np.eye(len(weights))
        weights += np.linalg.solve(curve, x.T @ (n * (y - p)) - weights)
    return [float(w) for w in weights]


def minimum_cut(gains: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source when the cut is cheapest.

    A node costs its gain if cut from the source (positive gains) or kept from
    the sink (negative ones); a tie costs its weight if cut. Flow is pushed
    along shortest paths, level by level.
    """
    n = len(gains)
    source, sink = n, n + 1
    edges: list[list[int]] = [[] for _ in range(n + 2)]
    to, room = [], []

    def connect(a: int, b: int, forth: float, back: float) -> None:
        edges[a].append(len(to))
        edges[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((forth, back))

    for i, gain in enumerate(gains):
        connect(*((source, i) if gain > 0 else (i, sink)), abs(gain), 0.0)
    for a, b, weight in ties:
        connect(a, b, weight, weight)
    while True:
        level = {source: 0}
        queue = [source]
        for node in queue:
            for e in edges[node]:
                if room[e] > 1e-9 and to[e] not in level:
                    level[to[e]] = level[node] + 1
                    queue.append(to[e])
        if sink not in level:
            return [i in level for i in range(n)]
        tried = [0] * (n + 2)
        path: list[int] = []
        node = source
        while True:
            if node == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                first = next(i for i, e in enumerate(path) if room[e] <= 1e-9)
                node = to[path[first] ^ 1]
                del path[first:]
            elif tried[node] < len(edges[node]):
                e = edges[node][tried[node]]
                if room[e] > 1e-9 and level.get(to[e]) == level[node] + 1:
                    path.append(e)
                    node = to[e]
                else:
                    tried[node] += 1
            elif path:
                node = to[path.pop() ^ 1]
                tried[node] += 1
            else:
                break


def main_text(page: str | None, weights: list[float]) -> str:
    """The content blocks of a page, with an empty line between them."""
    blocks = page_blocks(page or "")
    gains = [EVIDENCE * b.purpose + max(-3.0, min(3.0, sum(w * f for w, f in zip(weights, features(b))))) for b in blocks]
    ties, last_in = [], {}
    for i, block in enumerate(blocks):
        near = {i - 1, last_in.get(block.path[-2:-1], i - 1)} if i else ()
        for j in near:
            other = blocks[j].path
            shared = next((k for k, (a, b) in enumerate(zip(block.path, other)) if a != b), min(len(block.path), len(other)))
            ties.append((j, i, SMOOTHNESS / max(1, len(block.path) + len(other) - 2 * shared)))
        last_in[block.path[-2:-1]] = i
    return "\n\n".join(b.text for b, kept in zip(blocks, minimum_cut(gains, ties)) if kept)


def extract_main_text(pages: DataFrame, weights: list[float], html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text, and ``n_chars``, its code points, to every page. No html gives an empty text."""
    kept = pages.drop("text", "n_chars")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page, weights) for page in batch[html_col]]
            yield batch.assign(text=texts, n_chars=[len(t) for t in texts])

    return kept.mapInPandas(extract, StructType([*kept.schema.fields]).add("text", StringType()).add("n_chars", LongType()))
