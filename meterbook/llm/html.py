"""Main text of web pages by wrapper induction.

Pages of one host come from the same templates.  Pages are parsed to trees of blocks
and aligned by simple tree matching: the order-preserving pairing of nodes with
the same tags that covers most of two trees.  Nodes whose text stays the same over the
pages of a host belong to its template; slots whose text varies are content.  What
a host's pages can't tell, because there are few of them or because an advert changes from page to
page, the meaning of elements and of their names decides.

That holds inside and outside of what a page marks as its article.  The mark decides only
where a host has too few different pages to tell its template.

Large hosts are dealt to groups of about `GROUP` pages, each of which finds its own
wrapper, and small hosts share a task.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP, LARGE_HOSTS = 256, 1_000_000
#: A text that so many other pages of a host have at the same node, and so large a part of them, is template.
PAGES, PART = 3, 0.3

#: A quote opens a value only after an equals sign; elsewhere it is a character like any other.
TOKEN = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>\"'][^\s>]*)?)*)(?:>|$)|([^<]+|<)", re.S)
#: Blocks lie in one another so deep at most.  Deeper ones become neighbours, as in browsers.
DEPTH = 200
RAW = {t: re.compile(rf"</{t}(?=[\s/>]|$)", re.I) for t in ("script", "style", "textarea", "title", "noscript", "template", "iframe", "svg")}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold an article's text.
ASIDE = set("head nav header footer aside form button select option dialog menu canvas object audio video map".split()) | set(RAW)
ARTICLE = ("article", "main")
#: Words in class, id and role that name what stands beside an article.
BESIDE = re.compile(r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|gdpr|popup|modal|newsletter|subscribe|"
                    r"nav|navbar|navigation|menu|breadcrumbs?|sidebar|side|widget|footer|header|masthead|copyright|comments?|comment-?list|disqus|replies|"
                    r"reply|respond|share|sharing|social|related|recommended|pagination|pager|toolbar|search|login|signup|complementary|contentinfo|alert)(?:$|[\s_-])", re.I)
#: Elements that an opening tag ends if they are still open.
CLOSES = {t: {"p"} for t in "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()}
CLOSES |= {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
SCOPES = set("ul ol dl table article section div main body nav aside header footer form blockquote td th".split())


@dataclass
class Node:
    """A block of a page: its tag, whether it stands beside the article, its parts, and its place in the page."""

    tag: str
    beside: bool = False
    parts: list[Node | str] = field(default_factory=list)

    def blocks(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node)]


def parse(page: str) -> Node:
    """A page as a tree of blocks.  Inline elements and comments dissolve; text stays in its block."""
    root = Node("html")
    open_, at = [root], 0
    while match := at < len(page) and TOKEN.match(page, at):
        at = match.end()
        if match[4] is not None:
            open_[-1].parts.append(entities.unescape(match[4]))
            continue
        if match[2] is None:
            continue
        tag = match[2].lower()
        if tag == "br":
            open_[-1].parts.append(" ")
        if tag in INLINE or tag == "br":
            continue
        if match[1]:
            depth = next((k for k in range(len(open_) - 1, 0, -1) if open_[k].tag == tag), 0)
            if depth:
                del open_[depth:]
            continue
        if tag in RAW:
            end = RAW[tag].search(page, at)
            at = page.find(">", end.end()) + 1 or len(page) if end else len(page)
            continue
        for k in range(len(open_) - 1, 0, -1):
            if open_[k].tag in CLOSES.get(tag, ()):
                del open_[k:]
                break
            if open_[k].tag in SCOPES:
                break
        if tag in ("html", "body"):
            continue
        names = " ".join(a or b or c for a, b, c in re.findall(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", match[3], re.I))
        titled = tag == "header" and any(n.tag in ARTICLE for n in open_)
        del open_[DEPTH:]
        node = Node(tag, tag in ASIDE and not titled or bool(names and BESIDE.search(names)))
        open_[-1].parts.append(node)
        if tag not in VOID and not match[3].endswith("/"):
            open_.append(node)
    return root


def own_texts(node: Node) -> list[Node | str]:
    """The node's blocks and, between them, its own texts, white space turned into single spaces."""
    out, own = [], ""
    for part in [*node.parts, None]:
        if isinstance(part, str):
            own += part
            continue
        if own := " ".join(own.split()):
            out.append(own)
        own = ""
        if part:
            out.append(part)
    return out


class Matcher:
    """Largest order-preserving matchings of trees.

    Blocks of the same shape, tags and all below them, match all others alike, so each two shapes are
    compared once, and the many paragraphs of a long page are one shape.
    """

    def __init__(self) -> None:
        self.shapes: dict[tuple, int] = {}
        self.inner: list[tuple[str, bool, np.ndarray]] = []
        self.of: dict[int, int] = {}
        self.sizes: dict[tuple[int, int], int] = {}

    def shape(self, node: Node) -> int:
        """The number of the node's shape; shapes are numbered as they are met."""
        if id(node) not in self.of:
            below = tuple(self.shape(n) for n in node.blocks())
            known = self.shapes.setdefault((node.tag, node.beside, below), len(self.inner))
            if known == len(self.inner):
                self.inner.append((node.tag, node.beside, np.array(below, np.int32)))
            self.of[id(node)] = known
        return self.of[id(node)]

    def size(self, one: int, other: int) -> int:
        """How many pairs the largest matching of two shapes has; 0 if their roots differ."""
        if (one, other) not in self.sizes:
            (tag, beside, ours), (tag2, beside2, theirs) = self.inner[one], self.inner[other]
            same = tag == tag2 and beside == beside2
            self.sizes[one, other] = same and 1 + int(self.rows(ours, theirs, np.zeros(len(theirs) + 1, np.int32))[-1][-1])
        return self.sizes[one, other]

    def rows(self, ours: np.ndarray, theirs: np.ndarray, row: np.ndarray, every: int = 0) -> list[np.ndarray]:
        """Sizes of the best matchings of the first children of both, from ``row`` on: each ``every``-th row, or the last."""
        kinds, place = np.unique(theirs, return_inverse=True)
        gains: dict[int, np.ndarray] = {}
        kept = [row]
        for i, a in enumerate(ours.tolist() if len(theirs) else [], 1):
            if a not in gains:
                gains[a] = np.array([self.size(a, b) for b in kinds.tolist()], np.int32)[place]
            best = row.copy()
            np.maximum(best[1:], row[:-1] + gains[a], out=best[1:])
            row = np.maximum.accumulate(best)
            if every and i % every == 0:
                kept.append(row)
        return kept if every else [row]

    def pairs(self, one: Node, other: Node) -> list[tuple[Node, Node]]:
        """The pairs of the largest matching of two trees with the same root tag."""
        found, left = [], [(one, other)]
        while left:
            a, b = left.pop()
            found.append((a, b))
            left += self.children(a.blocks(), b.blocks())
        return found

    def children(self, ours: list[Node], theirs: list[Node]) -> list[tuple[Node, Node]]:
        """The pairs of the children themselves, found from the last one back.

        Some rows of the table are kept, and those between two of them are computed again when they are
        needed, so that long pages take little memory.
        """
        i, j, found = len(ours), len(theirs), []
        # Nothing matches a last child better than one of the same shape.
        while i and j and self.shape(ours[i - 1]) == self.shape(theirs[j - 1]):
            i, j = i - 1, j - 1
            found.append((ours[i], theirs[j]))
        one, other = (np.array([self.shape(n) for n in nodes], np.int32) for nodes in (ours[:i], theirs[:j]))
        if not i or not j:
            return found
        every = 1 + int(i ** 0.5)
        kept, start, table = self.rows(one, other, np.zeros(j + 1, np.int32), every), i, []
        while i and j:
            if i <= start:
                start = (i - 1) // every * every
                table = self.rows(one[start:i], other[:j], kept[start // every][:j + 1], 1)
            above, here = table[i - 1 - start], table[i - start]
            gain = self.size(int(one[i - 1]), int(other[j - 1]))
            if gain and above[j - 1] + gain >= max(above[j], here[j - 1]):
                i, j = i - 1, j - 1
                found.append((ours[i], theirs[j]))
            elif above[j] > here[j - 1]:
                i -= 1
            else:
                j -= 1
        return found


def match(one: Node, other: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Size of the largest order-preserving matching of two trees with the same root tag, and its pairs."""
    matcher = Matcher()
    matcher.shape(one), matcher.shape(other)
    pairs = matcher.pairs(one, other)
    return len(pairs), pairs


def template(pages: list[Node]) -> list[set[int] | None]:
    """For each page of a host, the ids of the nodes whose texts belong to the host's template; None if too few pages differ.

    All pages are aligned with one of middle size, and a node is as constant
    as its text is among the nodes aligned with it.  Copies of a page count once.
    """
    if len(pages) <= PAGES:
        return [None] * len(pages)

    def size(node: Node) -> int:
        return 1 + sum(map(size, node.blocks()))

    usual = sorted(pages, key=size)[len(pages) // 2]
    aligned = [match(usual, page)[1] for page in pages]
    texts = [{id(a): (id(b), tuple(t for t in own_texts(b) if isinstance(t, str))) for a, b in pairs} for pairs in aligned]
    distinct = {tuple(t for _, t in own.values()): own for own in texts}
    if len(distinct) <= PAGES:
        return [None] * len(pages)
    counts = Counter((a, text) for own in distinct.values() for a, (_, text) in own.items() if text)
    return [{b for a, (b, text) in own.items() if counts[a, text] > max(PAGES, PART * len(distinct))} for own in texts]


def main_text(page: Node, constant: set[int] | None) -> str:
    """The blocks of a page that are neither constant nor beside an article, one a line; where constant ones aren't known, those of a marked article.

    A constant text between varying ones of the same parent, such as a heading that all articles have, belongs to the article.
    """
    found: list[tuple[str, bool, int]] = []

    def walk(node: Node, parent: Node, inside: bool) -> None:
        around = id(node if node.blocks() else parent)
        for part in own_texts(node):
            if isinstance(part, str):
                if inside:
                    found.append((part, id(node) in (constant or ()), around))
            elif not part.beside:
                walk(part, node, inside or part.tag in ARTICLE)

    def has_article(node: Node) -> bool:
        return any(not n.beside and (n.tag in ARTICLE or has_article(n)) for n in node.blocks())

    walk(page, page, constant is not None or not has_article(page))
    first, last = {}, {}
    for k, (_, fixed, around) in enumerate(found):
        if not fixed:
            first.setdefault(around, k)
            last[around] = k
    return "\n".join(text for k, (text, fixed, around) in enumerate(found) if not fixed or first.get(around, k) < k < last.get(around, k))


def _extract(table: pa.Table) -> pa.Table:
    hosts, trees = table["host"].to_pylist(), [parse(p or "") for p in table["html"].to_pylist()]
    by_host: dict[str, list[int]] = {}
    for i, host in enumerate(hosts):
        by_host.setdefault(host, []).append(i)
    out = [""] * len(trees)
    for host, own in by_host.items():
        constant = template([trees[i] for i in own]) if host else [None] * len(own)
        for i, nodes in zip(own, constant):
            out[i] = main_text(trees[i], nodes)
    return pa.table({"id": table["id"], "url": table["url"], "text": pa.array(out, pa.string())})


def page_texts(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row per page: id, url and the text of its article.

    White space within a block is one space, blocks are lines.  Pages without html or without an
    article's text have an empty text.  Pages whose url names no host, null urls included, are read without a
    wrapper.  Every input row gives one row, repeated rows and null ids included.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url).cast("string"), F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    chosen = pages.select(F.col(id).alias("id"), F.col(url).cast("string").alias("url"), F.col(html).cast("string").alias("html"), host.alias("host"))
    sizes = chosen.groupBy("host").agg(F.count("*").alias("n"))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    # Fewer than LARGE_HOSTS hosts can have more than that part of all pages each, so their list is safe to broadcast.
    large = F.broadcast(sizes.where(F.col("n") > max(GROUP, total // LARGE_HOSTS)))
    dealt = (chosen.join(large, "host", "left").withColumn("part", F.coalesce(F.pmod(F.xxhash64("id", "url"), F.ceil(F.col("n") / GROUP)), F.lit(-1)))
             .withColumn("pack", F.when(F.col("n").isNotNull(), F.xxhash64("host")).otherwise(F.pmod(F.xxhash64("host"), F.lit(1 + total // GROUP)))).drop("n"))
    kind = chosen.schema["id"].dataType.simpleString()
    return dealt.groupBy("pack", "part").applyInArrow(_extract, f"id {kind}, url string, text string").withColumnsRenamed({"id": id, "url": url})
