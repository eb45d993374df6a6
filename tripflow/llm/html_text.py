"""Main text of web pages, from the containers that the pages of a host agree on.

Every page is split into blocks of text, each with the path of containers around it: tags with their
classes, numbers made equal. The root of its article is the deepest container around all of the article's
blocks. A page votes for its root with its text, links left out. The votes of all pages of a host are added
up in Spark, and the deepest path that holds the roots of most of the text wins. Pages are then read again
and give all text under the winning path. A page whose article isn't all under that path goes by its own root.
"""

from __future__ import annotations

import os.path
import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tripflow.llm.tables import read_table, written

#: Scripts and styles run to the end of the page if they aren't closed, as in browsers. Other elements without text
#: of the page count as such only if they are closed before the next one of their kind; else they are plain tags.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style)(?=[\s/>])(?![^>]*/>).*?(?:</\1\s*>|\Z)"""
    r"""|<(title|noscript|template|textarea|select|button|svg|iframe)(?=[\s/>])(?![^>]*/>)[^<]*+(?:<(?!/?\2[\s/>])[^<]*+)*+</\2\s*>"""
    r"""|<[!?][^>]*>|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?>(?:[^>"']|"[^"]*"|'[^']*')*)>|[^>]*(?:>|\Z))""",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
CONTAINERS = frozenset("body main article section div nav header footer aside form table tbody tr td ul ol dl figure".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
#: Not part of an article. A form may also be wrapped around a whole page, so it is judged like class words.
_JUNK_TAGS = frozenset("nav footer aside menu dialog".split())
#: Words in a container's class, id or role that mark menus, notices, adverts and readers' comments.
JUNK_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo related "
    "replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that mark what readers wrote. Such a container is only taken for the article if it has the page's title.
COMMENT_WORDS = re.compile(r"comments?(?:list|area|body|box|section|text|thread)?|disqus|replies|respond")
#: Names such as has-sidebar tell what is beside or inside a container, not what it is.
_STATE = re.compile(r"(?<!\S)(?:has|no|with|without)[-_]\S*")
_MARKED = re.compile(r"/(?:article|main)(?![^./])")
_LONG = 140
#: Levels that a path has; elements further down have the path of the last one, so deep pages need little memory.
_DEPTH = 64
#: Share of a host's text that has to agree on a path.
_MOST = 0.7


class Block(NamedTuple):
    path: str
    text: str
    #: Characters outside links.
    plain: int
    #: Whether it is a heading of the first level.
    title: bool


class Container:
    """An element around blocks. `junk` is "tag", "name" or "comments" if one of these speaks against it, else empty."""

    __slots__ = ("tag", "path", "around", "junk", "plain", "titled")

    def __init__(self, tag: str, path: str, around: Container | None, junk: str):
        self.tag, self.path, self.around, self.junk, self.plain, self.titled = tag, path, around, junk, 0, False

    def within(self, other: Container) -> bool:
        at: Container | None = self
        while at and at is not other:
            at = at.around
        return at is other


def cleared(containers: list[Container], kinds: tuple[str, ...]) -> set[Container]:
    """The containers that are no junk, nor inside any; the first is the page.

    Junk of the given kinds is cleared if it holds most of the article, which is the article element with the
    most text. If no article element is free of junk, it is also cleared if it holds most of the page's text.
    """
    clear: set[Container] = set()

    def mark(but: set[Container]) -> None:
        for c in containers:
            if (not c.junk or c in but) and (c.around is None or c.around in clear):
                clear.add(c)

    mark(set())
    suspects = [c for c in containers if c.junk in kinds]
    if not suspects:
        return clear
    text = {c: c.plain for c in containers}
    for c in reversed(containers[1:]):
        if not c.junk or c.junk in kinds:
            text[c.around] += text[c]
    fixed = [c for c in containers if c.junk and c.junk not in kinds]
    articles = [c for c in containers if c.tag == "article" and text[c] and not any(c.within(f) for f in fixed)]
    article = max(articles, key=text.get, default=None)
    free = any(c in clear for c in articles)

    def holds_most(c: Container) -> bool:
        if article and (article.within(c) or c.within(article) and 2 * text[c] > text[article]):
            return True
        return not free and 2 * text[c] > text[containers[0]]

    mark({c for c in suspects if holds_most(c)})
    return clear


def text_blocks(html: str | None) -> list[Block]:
    """Each block that can be part of an article."""
    stack = [Container("", "", None, "")]
    containers = stack[:]
    found: list[tuple[Container, str, int, bool]] = []
    held: list[str] = []
    plain, in_link, title, at = 0, False, False, 0

    def end_block() -> None:
        if held:
            found.append((stack[-1], "".join(held), plain, title))
            stack[-1].plain += plain
            held.clear()
            at = stack[-1] if title else None
            while at and not at.titled:
                at.titled, at = True, at.around

    def hold(text: str) -> int:
        if text:
            held.append(text)
        return 0 if in_link else len(text.strip())

    html = html or ""
    for token in _TOKEN.finditer(html):
        if token.start() > at:
            plain += hold(html[at : token.start()])
        at = token.end()
        tag, ends = (token["tag"] or "").lower(), token["end"]
        if tag in _INLINE:
            in_link = tag == "a" and not ends or in_link and tag != "a"
        elif tag:
            end_block()
            plain, title = 0, tag == "h1" and not ends
            if tag not in CONTAINERS:
                continue
            if ends:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), None)
                if depth is not None:
                    del stack[depth:]
                continue
            names = " ".join(a or b or c for a, b, c in _ATTRIBUTE.findall(token["rest"])).lower()
            page_header = tag == "header" and not any(c.tag in ("article", "main") for c in stack)
            words = [] if tag == "body" else re.split(r"[^a-z]+", _STATE.sub("", names))
            named = tag == "form" or not JUNK_WORDS.isdisjoint(words)
            label = ".".join([tag, *sorted(re.sub(r"\d+", "0", names).split())])
            junk = "tag" if tag in _JUNK_TAGS or page_header else "name" if named else ""
            junk = "comments" if any(map(COMMENT_WORDS.fullmatch, words)) else junk
            path = f"{stack[-1].path}/{label}" if len(stack) <= _DEPTH else stack[-1].path
            stack.append(Container(tag, path, stack[-1], junk))
            containers.append(stack[-1])
    plain += hold(html[at:])
    end_block()
    for c in containers:
        if c.junk == "comments" and c.titled:
            c.junk = "name"

    def blocks(kinds: tuple[str, ...]) -> list[Block]:
        clear = cleared(containers, kinds)
        texts = ((c, " ".join(unescape(raw).split()), n, title) for c, raw, n, title in found if c in clear)
        return [Block(c.path, text, n, title) for c, text, n, title in texts if text]

    # An open nav or header can have the whole article inside.
    return blocks(("name",)) or blocks(("name", "tag"))


def covers(path: str, inner: str) -> bool:
    return inner == path or inner.startswith(f"{path}/")


def article_root(blocks: list[Block]) -> str | None:
    """The deepest path around all blocks of the article, its headings included; None without text.

    Blocks that are mostly links don't count. Where article or main elements hold most of the text, short
    pieces outside them, such as a site's name, count only as the page's title.
    """
    prose = [b for b in blocks if 2 * b.plain > len(b.text)] or blocks
    marked = [b for b in prose if _MARKED.search(b.path)]
    if 2 * sum(b.plain for b in marked) > sum(b.plain for b in prose):
        prose = [b for b in prose if b.title or b.plain >= _LONG or _MARKED.search(b.path)]
    return "/".join(os.path.commonprefix([b.path.split("/") for b in prose])) if prose else None


def main_text(html: str | None, path: str | None) -> str:
    """All blocks under `path`, in page order; under the page's own root if `path` misses part of its article."""
    blocks = text_blocks(html)
    root = article_root(blocks)
    if root is None:
        return ""
    if path is not None and covers(path, root):
        root = path
    return " ".join(b.text for b in blocks if covers(root, b.path))


def main_texts(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """`pages` with `text`, the main text of each page.

    Null html counts as empty and gives an empty text. Pages without a readable host agree among themselves.
    Repeated rows are read each on their own; other columns stay.
    """

    @F.pandas_udf("path string, score long")
    def voted(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for htmls in parts:
            pages = [text_blocks(h) for h in htmls]
            yield pd.DataFrame({"path": pd.Series(map(article_root, pages), dtype=object), "score": [sum(b.plain for b in p) for p in pages]})

    @F.pandas_udf("string")
    def extracted(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for htmls, paths in parts:
            yield pd.Series([main_text(h, p) for h, p in zip(htmls, paths)], dtype=object)

    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1)), F.lit(""))
    # Written before they are filtered and joined, so that each page is parsed once for its vote.
    roots = written(
        pages.select(host.alias("_host"), voted(html_col).alias("vote"))
        .groupBy("_host", "vote.path")
        .agg(F.sum("vote.score").alias("score")),
        "host-roots",
    ).where("path IS NOT NULL")
    # A root counts for itself and for all containers around it; "" is the whole page.
    steps = F.split("path", "/")
    around = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    votes = roots.select("_host", "score", F.explode(around).alias("path")).groupBy("_host", "path").agg(F.sum("score").alias("score"))
    depth = F.length("path") - F.length(F.replace("path", F.lit("/")))
    whole = votes.where("path = ''").select("_host", F.col("score").alias("whole"))
    winners = written(
        votes.join(whole, "_host")
        .where(F.col("score") >= _MOST * F.col("whole"))
        .groupBy("_host")
        .agg(F.max_by("path", F.struct(depth, "score", "path")).alias("_path")),
        "host-paths",
    )
    # One short row for each host. As they are written, Spark knows their size before it plans the join, and
    # sends them to the pages only if they are small.
    return (
        pages.withColumn("_host", host)
        .join(winners, "_host", "left")
        .withColumn("text", extracted(html_col, "_path"))
        .drop("_host", "_path")
    )


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_texts(read_table(spark, base_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
