"""Main text of web pages by the consensus of their host.

Pages of a host share a template, so its articles sit at the same path. Every
page scores its containers by the text that stands in them outside links, and
shares one vote among them. The votes are for paths, written as tag and class
names without numbers, and Spark adds them up per host. Every page is then read again at the winning path of its
host, which also serves pages whose own text is too short or too odd to show
where the article is. A page without that path is read at its own best one.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
reader comments are left out, also inside the article. A form or an element named
like such a part stays when it is a wrapper, which holds most of the page's text.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.common import read, staged

#: Comments, elements whose content is no text, declarations, and tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|iframe|object|svg|textarea|title|audio|video|canvas)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S | re.I)
ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role|hidden|aria-hidden)(?![\w-])(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = frozenset("article body center div main section td".split())
BLOCKS = CONTAINERS | frozenset(
    "address aside blockquote button caption dd details dialog dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html li menu nav ol option p pre select summary table tbody tfoot th thead tr ul".split())
#: Elements that hold no article text; a header does inside an article.
ASIDE = frozenset("aside button dialog footer form head menu nav select".split())
ASIDE_ROLES = frozenset("alert banner complementary contentinfo dialog navigation search".split())
#: Words that name such parts in classes and ids.
ASIDE_NAMES = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|nav|navbar|navigation|"
    r"newsletter|notice|pagination|popup|promo\w*|related|replies|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?![a-z])", re.I)
#: Names of parts that can be longer than the article.
COMMENT_NAMES = re.compile(r"(?<![a-z])(?:comments?|disqus|replies)(?![a-z])", re.I)
#: Open elements that a new element of the kind ends, within the nearest container.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"},
        "th": {"td", "th", "p"}, "option": {"option"}}
ENDS |= {tag: {"p"} for tag in BLOCKS - ENDS.keys()}
LISTS = frozenset("dl ol table ul".split())


class Block(NamedTuple):
    """Text between two block boundaries, the path of its container, and the characters that stand outside links."""
    text: str
    path: str
    unlinked: int
    headline: bool = False


class _Element(NamedTuple):
    tag: str
    path: str
    aside: bool
    linked: bool
    article: bool
    named: tuple[int, ...] = ()  # numbers of the forms and elements named like asides around it
    own: bool = True  # no such element lies between it and its article
    comment: bool = False


def _open(tag: str, attributes: str, parent: _Element, number: int) -> _Element:
    values = {}
    if attributes and not attributes.isspace():
        values = {name.lower(): value.strip("\"'") for name, value in ATTRIBUTE.findall(attributes)}
    aside = parent.aside or tag in ASIDE and tag != "form" or tag == "header" and not parent.article or "hidden" in values or \
        values.get("aria-hidden") == "true" or values.get("role", "").lower() in ASIDE_ROLES
    names = values.get("class", "") + " " + values.get("id", "")
    named, own, comment = parent.named, parent.own, parent.comment
    if tag in ("article", "main"):
        if not COMMENT_NAMES.search(names) or not comment:
            own, comment = True, False
    elif tag == "form" or tag not in ("html", "body") and ASIDE_NAMES.search(names):
        named, own, comment = (*named, number), False, comment or bool(COMMENT_NAMES.search(names))
    path = parent.path
    if tag in CONTAINERS:
        names = sorted({re.sub(r"\d+", "", name) for name in values.get("class", "").split()} - {""})
        path += ">" + ".".join([tag, *names])
    return _Element(tag, path, aside, parent.linked or tag == "a", parent.article or tag in ("article", "main"), named, own, comment)


def _without_asides(found: list[tuple[Block, _Element]]) -> list[Block]:
    """The blocks outside forms and elements named like asides, unless these are wrappers.

    A wrapper holds most of the article's own text or, where articles have next
    to none, most of the page's text without reader comments.
    """
    if any(element.named for _, element in found):
        page = [x for x in found if not x[1].comment]
        article = [x for x in page if x[1].article and x[1].own]
        size, page_size = (sum(block.unlinked for block, _ in part) for part in (article, page))
        if not size or 10 * size < page_size:
            article, size = (page, page_size) if page_size else (found, sum(block.unlinked for block, _ in found))
        held: Counter = Counter()
        for block, element in article:
            held.update(dict.fromkeys(element.named, block.unlinked))
        found = [x for x in found if all(2 * held[number] > size for number in x[1].named)]
    return [block for block, _ in found]


def blocks(html: str) -> list[Block]:
    """The page's text blocks in page order, without the parts that are no article text."""
    found: list[tuple[Block, _Element]] = []
    pieces: list[str] = []
    stack = [_Element("", "", False, False, False)]
    unlinked = at = 0

    def end_block() -> None:
        nonlocal unlinked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            found.append((Block(text, stack[-1].path, unlinked, any(element.tag == "h1" for element in stack[-3:])), stack[-1]))
        pieces.clear()
        unlinked = 0

    def close(tags, barriers) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in tags:
                del stack[i:]
                return
            if stack[i].tag in barriers:
                return

    for mark in MARKUP.finditer(html):
        if mark.start() > at and not stack[-1].aside:
            pieces.append(html[at:mark.start()])
            unlinked += 0 if stack[-1].linked else mark.start() - at
        at = mark.end()
        closing, tag, attributes = mark.group(2, 3, 4)
        if tag is None:
            continue
        tag = tag.lower()
        if tag in BLOCKS:
            end_block()
        elif tag == "br":
            pieces.append(" ")
        if closing:
            close({tag}, () if tag in CONTAINERS or tag in ("html", "table") else CONTAINERS)
        elif tag not in VOID:
            if tag in ENDS:
                close(ENDS[tag], CONTAINERS - {"td"} | LISTS if tag in ("td", "tr") else CONTAINERS | LISTS)
            stack.append(_open(tag, attributes, stack[-1], mark.start()))
    if not stack[-1].aside:
        pieces.append(html[at:])
    end_block()
    return _without_asides(found)


def _article_path(path: str) -> str:
    """The path up to the outermost article or main element, if it has one."""
    steps = path.split(">")
    return next((">".join(steps[:i + 1]) for i, step in enumerate(steps) if step.split(".")[0] in ("article", "main")), path)


def container_scores(found: list[Block]) -> Counter:
    """Unlinked characters by the path of the article that would hold them.

    Without an article or main element, text also counts for the containers
    around its own, by a fifth less a level. So an article in several containers
    is found as a whole. The headline counts as a third of the page's text, as
    it is short but belongs to the article.
    """
    scores: Counter = Counter()
    if any(re.search(r">(?:article|main)(?![^.>])", path) for path in {block.path for block in found}):
        for block in found:
            scores[_article_path(block.path)] += block.unlinked
        return scores
    headline = next((block for block in found if block.headline), None)
    total = sum(block.unlinked for block in found)
    for block in found:
        path, score = block.path, block.unlinked + (total / 3 if block is headline else 0)
        while True:
            scores[path] += score
            if not path:
                break
            path, score = path.rpartition(">")[0], score * 0.8
    return Counter({path: round(score) for path, score in scores.items()})


def text_at(found: list[Block], path: str | None) -> str:
    """The text at ``path``; where the page has none, the text at its own best path."""
    def inside(p: str) -> list[str]:
        return [block.text for block in found if block.path == p or block.path.startswith(p + ">")]

    texts = inside(path) if path is not None else []
    if not texts and found:
        texts = inside(max(sorted(scores := container_scores(found)), key=scores.get))
    return "\n".join(texts)


def page_votes(found: list[Block]) -> dict[str, int]:
    """A page's vote, in millionths, shared among its containers by their scores. A long page has no more to say than a short one."""
    scores = container_scores(found)
    total = sum(scores.values())
    return {path: round(1_000_000 * score / total) for path, score in scores.items()} if total else {}


def _host(url) -> F.Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def host_paths(pages: DataFrame) -> DataFrame:
    """(of_host, path): the path with the most votes of a host's pages; equal ones by name."""
    def vote(batches):
        for batch in batches:
            rows = [(host, path, score) for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    for path, score in page_votes(blocks(html or "")).items()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                (pa.string(), pa.string(), pa.int64()))], ["host", "path", "score"])

    votes = pages.select(_host(F.col("url")).alias("host"), "html").mapInArrow(vote, "host string, path string, score bigint")
    totals = votes.groupBy("host", "path").agg(F.sum("score").alias("score"))
    return totals.groupBy(F.col("host").alias("of_host")).agg(F.max_by("path", F.struct("score", "path")).alias("path"))


def main_texts(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages``.

    Returns ``page_id``, ``url``, ``text`` (blocks joined by line feeds, white
    space inside a block as one space) and its length ``n_chars``. A null or
    empty page has an empty text. Pages without a host in their address form a
    host of their own. Repeated rows are all returned; other columns are ignored.
    """
    paths = staged(host_paths(pages), "host-paths")

    def extract(batches):
        for batch in batches:
            texts = [text_at(blocks(html or ""), path) for html, path in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").withColumn("host", _host(F.col("url"))).join(
        paths, F.col("host") == F.col("of_host"), "left").select("page_id", "url", "html", "path").mapInArrow(
        extract, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored web page."""
    return main_texts(read(spark, data_dir, "pages"))
