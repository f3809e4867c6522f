"""Main text of web pages, from the containers that a host's pages agree on.

Pages of one host share a template.  Each page scores its containers: text counts for them,
links, menus, adverts and the like count against them.  The page votes for the path of its
best container, as tags and classes with digits generalised.  Votes are summed per host, and
every page is read again from the container with its host's winning path; a page without it
uses its own best container.

A null page counts as empty and has an empty text; a null address is a host of its own.  Repeated
rows vote and are read each; of paths with equally many votes the last in alphabetical order wins.
An empty table gives an empty result, and columns other than key, address and page are not kept.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.inputs import read_input

#: Elements whose content is never text of the page.
HIDDEN = "script|style|title|textarea|template|noscript|iframe|svg|select|object|annotation|annotation-xml|canvas"
NOISE_TAGS = {"nav", "footer", "aside", "form", "button", "menu", "dialog", "fieldset"}
CONTAINERS = {"body", "main", "article", "section", "div", "td"}
BLOCKS = CONTAINERS | NOISE_TAGS | {
    "header", "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "table", "tr", "th", "blockquote", "pre", "figure",
    "figcaption", "hr", "address", "details", "summary", "html", "head", "center", "tbody", "thead", "caption"}
#: Containers nested deeper than this count as part of the one around them.
DEEPEST = 60
#: Elements that end when the next of their kind begins.
UNENDED = {"p", "li", "dt", "dd", "td", "th", "tr"}
VOID = {"hr", "br", "img", "input", "meta", "link", "wbr", "source", "area", "base", "col", "embed", "track"}
#: Words in a class, id or role that mark a part of the page as not its article.
NOISE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|comments?|replies|respond|disqus|menu|nav\w*|breadcrumbs?|"
    r"(?<!no-)(?<!has-)(?<!with-)sidebar|footer|masthead|share|sharing|social|related|recommend\w*|newsletter|subscri\w*|signup|login|popup|modal|pagination|pager|(?<!elementor-)widget|search)"
    r"(?:$|[\s_\d-])", re.I)
_QUOTED = r"(?:[^>\"']|\"[^\"]*\"|'[^']*')"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?:\s{_QUOTED}*?)?/>|<(?P<hidden>{HIDDEN})(?=[\s/>])(?:{_QUOTED}*+|[^>]*)>.*?(?:</(?P=hidden)\s*>|\Z)|"
    r"<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>|</?[a-z!?][^>]*(?:>|\Z)", re.I | re.S)
ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)


#: Shares into which each host's pages are dealt.
SHARES = 64
#: Shorter blocks are not taken for running text.
RUNNING = 40


@dataclass
class Part:
    """An element that looks like noise or may be the article, with what lies inside it."""

    around: int
    noise: bool
    main: bool = False
    title: bool = False
    size: int = 0  # characters of unlinked running text
    own: int = 0  # those outside of any noise within
    article: int = 0  # those of the largest article, and one


@dataclass
class Element:
    tag: str
    path: str
    part: int


@dataclass
class Block:
    """A run of text between two block-level tags."""

    path: str
    part: int
    heading: bool
    noise: bool = False
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


def _element(tag: str, attributes: str, parent: Element, parts: list[Part]) -> Element:
    named = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)} if attributes.strip() else {}
    about = bool(named) and bool(NOISE_WORDS.search(" ".join(named.get(k, "") for k in ("class", "id", "role"))))
    noise = tag in NOISE_TAGS or "hidden" in named or named.get("aria-hidden") == "true" \
        or about and tag not in ("html", "body", "article", "main") \
        or tag == "header" and not re.search(r"/(article|main)\b", parent.path)
    part = parent.part
    if noise or tag == "main" or tag == "article" and not about:
        part = len(parts)
        parts.append(Part(parent.part, noise, main=tag == "main" and not noise, article=int(tag == "article" and not noise)))
    if tag not in CONTAINERS or parent.path.count("/") >= DEEPEST:
        return Element(tag, parent.path, part)
    classes = sorted({re.sub(r"\d+", "#", c) for c in named.get("class", "").split()})
    return Element(tag, f"{parent.path}/{'.'.join([tag, *classes])}", part)


def _settle_noise(found: list[Block], parts: list[Part]) -> None:
    """Tell which blocks are noise.

    What looks like noise is none if it encloses the article: a main element, an article longer than
    the text outside of noise, or most of the page's text with its title or with no text elsewhere.
    """
    for block in found:
        size = sum(map(len, block.parts)) - block.linked
        if size >= RUNNING:
            parts[block.part].size += size
            parts[block.part].own += size
    for part in reversed(parts[1:]):
        outer = parts[part.around]
        if part.article:
            part.article = max(part.article, part.size + 1)
        outer.size += part.size
        outer.own += 0 if part.noise else part.own
        outer.main |= part.main
        outer.title |= part.title
        outer.article = max(outer.article, part.article)
    outside = parts[0].own
    for part in parts[1:]:
        if parts[part.around].noise:
            part.noise = True
        elif part.noise and (part.main or part.article > outside or 2 * part.size > parts[0].size and (part.title or not outside)):
            part.noise = False
            outside += part.own
    for block in found:
        block.noise = parts[block.part].noise


def blocks(page: str | None) -> list[Block]:
    """The page's text blocks in order, each with the path of its container."""
    parts = [Part(0, False)]
    stack = [Element("", "", 0)]
    found: list[Block] = []
    current, links, at = Block("", 0, False), 0, 0

    def turn(heading: bool = False) -> None:
        nonlocal current
        if current.parts:
            found.append(current)
        current = Block(stack[-1].path, stack[-1].part, heading)

    def add(text: str) -> None:
        if text and (current.parts or not text.isspace()):
            current.parts.append(text)
            current.linked += len(text) if links else 0

    page = page or ""
    for token in TOKEN.finditer(page):
        add(page[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "br":
            add(" ")
        elif tag == "a":
            links = 0 if token["end"] else 1
        elif tag in BLOCKS and not token["end"]:
            if stack[-1].tag == "p" or tag in UNENDED and stack[-1].tag == tag:
                stack.pop()
            if tag not in VOID:
                stack.append(_element(tag, token["attributes"], stack[-1], parts))
            parts[stack[-1].part].title |= tag == "h1"
            links = 0
            turn(tag[0] == "h" and tag[1:].isdigit())
        elif tag in BLOCKS:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                del stack[depth:]
            turn()
    add(page[at:])
    turn()
    _settle_noise(found, parts)
    return found


def best_container(found: list[Block]) -> str:
    """Path of the container whose text, less its noise, is the longest; the innermost of equals.

    It is an article or main element, or has a fair part of the page's text outside of noise.  Where
    comments or links inside outweigh the text of all such containers, those with most of the text count.
    """
    scores: dict[str, int] = {}
    texts: dict[str, int] = {}
    for block in found:
        size = len(block.text())
        plain = size - 2 * block.linked
        value = -size if block.noise else plain if block.heading or size >= RUNNING else min(plain, size // 4)
        path = block.path
        while path:
            scores[path] = scores.get(path, 0) + value
            if size and not block.noise:
                texts[path] = texts.get(path, 0) + max(value, 0)
            path = path.rpartition("/")[0]
    whole = max(texts.values(), default=0)
    likely = [p for p, n in texts.items() if scores[p] > 0 and (4 * n >= whole or re.search(r"/(article|main)\b", p))]
    return max(likely or [p for p, n in texts.items() if 2 * n >= whole], key=lambda p: (scores[p], len(p)), default="")


def main_text(page: str | None, path: str | None) -> str:
    """Blocks inside ``path``, or inside the page's own best container if it has no such path."""
    found = blocks(page)
    inside = [b for b in found if path and (b.path + "/").startswith(path + "/") and not b.noise]
    if not inside:
        path = best_container(found)
        inside = [b for b in found if (b.path + "/").startswith(path + "/") and not b.noise]
    return "\n\n".join(t for t in (b.text() for b in inside) if t)


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)", 1)), F.lit(""))


def host_paths(pages: DataFrame, url: str, page: str) -> DataFrame:
    """(host, path): the container path with most votes among the host's pages."""
    @F.pandas_udf("string")
    def vote(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: best_container(blocks(t)))

    votes = pages.select(host_of(F.col(url)).alias("host"), vote(page).alias("path")).groupBy("host", "path").count()
    return votes.where("path <> ''").groupBy("host").agg(F.max_by("path", F.struct("count", "path")).alias("path"))


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """(key, url, text, n_chars) for every row of ``pages``; blocks are joined by an empty line."""
    @F.pandas_udf("string")
    def read(texts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([main_text(t, p) for t, p in zip(texts, paths)], dtype=object)

    # The few paths are repeated for each share of a host's pages, so that a large host is many tasks.
    share = F.pmod(F.xxhash64("_page", key), F.lit(SHARES)).cast("int")
    pages = pages.select(F.col(key), F.col(url), F.col(page).alias("_page")).withColumn("_share", share)
    paths = host_paths(pages, url, "_page").select(F.col("host").alias("_host"), F.col("path").alias("_path"),
                                                   F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("_share"))
    joined = pages.withColumn("_host", host_of(F.col(url))).join(paths, ["_host", "_share"], "left")
    return joined.select(key, url, read("_page", "_path").alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_input(spark, folder, "pages"))
