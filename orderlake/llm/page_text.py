"""Main text of web pages, with templates learned from pages of the same host."""

from __future__ import annotations

import html
import re
from collections.abc import Generator, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.snapshots import stage_table

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Elements whose content is text to the parser, up to their end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
          "u", "var", "wbr"}
#: Elements that are never part of the main text.
FURNITURE = {"nav", "header", "footer", "aside", "form", "head", "button", "select", "svg", "dialog", "object", "menu",
             *RAW}
#: Words that begin class names about what surrounds an element or is missing.
DESCRIBING = {"has", "is", "no", "with", "without"}
#: Words in class, id and role values that mark menus, notices, adverts, comments and the like.
FURNITURE_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "contentinfo", "consent", "cookie", "cookies", "disqus", "footer", "header", "masthead", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "promotion", "related", "replies",
    "respond", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "widget"}
#: A page of a host shows a template text if this share of the host's pages has it in the same place.
TEMPLATE_SHARE = 0.8
TEMPLATE_PAGES = 5
#: Where a host's reference pages lie among its pages by length, so stubs and giants are none.
REFERENCE_RANKS = (0.3, 0.5, 0.7)


@dataclass
class Node:
    """A block-level element: its label, its own blocks of text and its child elements."""

    label: str
    furniture: bool = False
    main: bool = False
    parts: list = field(default_factory=list)  # strings and nodes in page order

    def children(self) -> list[Node]:
        return [part for part in self.parts if isinstance(part, Node)]


def names_furniture(name: str) -> bool:
    """Whether a class, id or role such as main-menu or sidebar_left names furniture.

    The first and the last word can tell, but has-sidebar and no-comments describe what is
    around an element or missing.
    """
    words = [word for word in re.split(r"[^a-z]+", name) if word]
    return bool(words) and words[0] not in DESCRIBING and not FURNITURE_NAMES.isdisjoint((words[0], words[-1]))


def parse(page: str) -> Node:
    """The page as a tree of block-level elements; unclosed and stray tags are tolerated."""
    root = Node("page")
    stack, text, at = [root], [], 0

    def flush() -> None:
        block = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if block:
            stack[-1].parts.append(block)

    while match := TOKEN.search(page, at):
        text.append(page[at:match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            continue
        flush()
        if match[1]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].label == tag), 0)
            if depth:
                del stack[depth:]
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in VOID:
            continue
        names = {name for found in NAMES.findall(match[3]) for name in "".join(found).lower().strip("\"'").split()}
        if stack[-1].label in ("p", "h1", "h2", "h3", "h4", "h5", "h6") or stack[-1].label == tag and tag in (
                "li", "dd", "dt", "tr", "td", "th", "option"):
            stack.pop()  # their end tags may be left out
        main = tag in ("article", "main") or tag != "body" and not names.isdisjoint(("main", "main-content"))
        node = Node(tag, tag in FURNITURE or not main and tag not in ("html", "body") and any(map(names_furniture, names)), main)
        stack[-1].parts.append(node)
        if not match[3].endswith("/"):
            stack.append(node)
    text.append(page[at:])
    flush()
    return root


def align(one: Node, other: Node) -> tuple[int, list]:
    """Simple tree matching: the most nodes that two trees share in the same order, as nested pairs.

    Waiting comparisons are kept in a list rather than on the call stack, so trees may be
    nested to any depth.
    """
    waiting, result = [_aligned(one, other)], None
    while waiting:
        try:
            below = waiting[-1].send(result)
        except StopIteration as done:
            waiting.pop()
            result = done.value
        else:
            waiting.append(_aligned(*below))
            result = None
    return result


def _aligned(one: Node, other: Node) -> Generator[tuple[Node, Node], tuple[int, list], tuple[int, list]]:
    """One comparison; yields the pairs of children whose result it needs."""
    if one.label != other.label:
        return 0, []
    left, right = ([child for child in node.children() if not child.furniture] for node in (one, other))
    best: list[tuple[int, list]] = [(0, [])] * (len(right) + 1)
    for a in left:
        row = [(0, [])]
        for k, b in enumerate(right):
            count, pairs = (yield a, b) if a.label == b.label else (0, [])
            through = (best[k][0] + count, [best[k][1], pairs]) if count else (0, [])
            row.append(max(through, best[k + 1], row[-1], key=lambda found: found[0]))
        best = row
    count, pairs = best[-1]
    return count + 1, [(one, other), pairs]


def _pairs(nested: list) -> Iterator[tuple[Node, Node]]:
    waiting = [nested]
    while waiting:
        item = waiting.pop()
        if isinstance(item, tuple):
            yield item
        else:
            waiting.extend(item)


def _text_hash(node: Node) -> int:
    return xxhash.xxh64_intdigest("\n".join(part for part in node.parts if isinstance(part, str)).encode(
        "utf-8", "surrogatepass")) >> 1


@lru_cache(maxsize=256)
def _numbered(page: str) -> tuple[Node, dict[int, int]]:
    root, numbers, waiting = parse(page), {}, []
    waiting.append(root)
    while waiting:
        node = waiting.pop()
        numbers[id(node)] = len(numbers)
        waiting.extend(node.children())
    return root, numbers


def _slots(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What each page shows in the places of its host's reference pages."""
    for frame in frames:
        rows = []
        for host, page, references in zip(frame["host"], frame["html"], frame["references"]):
            tree = parse(page)
            for number, reference in enumerate(references):
                root, numbers = _numbered(reference)
                rows += [(host, number, numbers[id(slot)], _text_hash(own)) for slot, own in _pairs(align(root, tree)[1])
                         if any(isinstance(part, str) for part in own.parts)]
        yield pd.DataFrame(rows, columns=["host", "reference", "slot", "content"])


def _walk(root: Node) -> Iterator[Node]:
    waiting = [root]
    while waiting:
        node = waiting.pop()
        if not node.furniture:
            yield node
            waiting.extend(node.children())


def main_text(page: str | None, template: set[int]) -> str:
    """The blocks of the main text, one to a line.

    The main text is all of the page's article or main element, or of a page without one, that
    is neither furniture nor part of the host's template.  An article that is template as a
    whole, as on a host that shows one article at many addresses, is kept.
    """
    root = parse(page or "")
    blocks: list[str] = []
    mains = [node for node in _walk(root) if node.main]
    articles = [node for node in mains if node.label == "article"]
    chosen = {id(node) for node in articles or mains}

    waiting: list[tuple[object, bool]] = [(root, not chosen)]
    while waiting:
        part, inside = waiting.pop()
        if isinstance(part, str):
            if inside:
                blocks.append(part)
        elif not part.furniture:
            within = inside or id(part) in chosen
            own = _text_hash(part) not in template
            waiting.extend((child, within) for child in reversed(part.parts) if own or isinstance(child, Node))
    return main_text(page, set()) if chosen and template and not blocks else "\n".join(blocks)


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                 html_column: str = "html") -> DataFrame:
    """(id, url, text): the main text of every page, one row per input row.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are left
    out.  Where a page marks its article, only that is searched for text.  A template is learned
    per host: each page's element tree is aligned with a few pages of the host of about median
    length by simple tree matching, and a text that ``TEMPLATE_SHARE`` of the host's pages (at
    least ``TEMPLATE_PAGES``) show in the same place of one of them is template; the varying
    rest is the text.  Pages without any text take no part in this.

    White space within a block becomes one space and blocks are joined by line feeds.  NULL
    and empty pages have an empty text.  The pages of a host meet in one task to be aligned, so a
    host with most of the pages takes longest.
    """
    named = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    named = named.withColumn("host", F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^/]*//([^/?#]*)", 1)))
    filled = named.where(F.regexp_replace("html", "<[^>]*>", "").rlike(r"\S")).select("host", "html")
    ranks = filled.groupBy("host").agg(
        F.percentile_approx(F.length("html"), list(REFERENCE_RANKS)).alias("lengths"), F.count("*").alias("pages")).where(
        F.col("pages") >= TEMPLATE_PAGES).drop("pages")
    references = filled.join(ranks, "host").groupBy("host").agg(F.array_distinct(F.array(*[
        F.min_by("html", F.struct(F.abs(F.length("html") - F.get("lengths", F.lit(k))), F.xxhash64("html")))
        for k in range(len(REFERENCE_RANKS))])).alias("references"))
    slots = filled.join(references, "host").mapInPandas(
        _slots, "host STRING, reference INT, slot INT, content BIGINT")
    contents = slots.groupBy("host", "reference", "slot", "content").agg(F.count("*").alias("pages"))
    templates = (contents.groupBy("host", "reference", "slot")
                 .agg(F.sum("pages").alias("all"), F.max(F.struct("pages", "content")).alias("top"))
                 .where((F.col("top.pages") >= TEMPLATE_PAGES) & (F.col("top.pages") >= TEMPLATE_SHARE * F.col("all")))
                 .groupBy("host").agg(F.collect_set("top.content").alias("template")))
    templates = stage_table(templates, "page-templates")

    @F.pandas_udf("string")
    def text(htmls: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, set() if template is None else set(template))
                          for page, template in zip(htmls, known)], dtype="object")

    return named.join(templates, "host", "left").select(
        F.col("id").alias(id_column), F.col("url").alias(url_column), text("html", "template").alias("text"))
