"""Main text of web pages by wrapper induction.

Pages of one host come from the same template. Each page's DOM tree is aligned
with that of a seed page by simple tree matching: the largest set of node pairs
with equal tags that keeps order and ancestry. Nodes whose text stays the same
on all pages are template; what varies is content. Where a page declares its
articles, these are the main text, otherwise all content is. Reader comments are
known by name, or as articles within an article that has text of its own.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.tables import kept_for_join

# Pages aligned with one seed; a larger host has several groups of about this size.
GROUP_PAGES = 200
# Bytes of pages from which a host has several groups, however few pages they are.
GROUP_BYTES = 32 << 20
# A node is template if its text is equal on this share of at least so many pages with other articles.
TEMPLATE_SHARE = 0.9
TEMPLATE_PAGES = 5

SILENT = {"head", "script", "style", "noscript", "template", "svg", "iframe", "object", "select", "textarea", "button"}
SILENT |= {"nav", "header", "footer", "aside", "form", "dialog", "menu"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q"}
INLINE |= {"s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# A start tag that ends an open element of one of these kinds.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS_PARAGRAPH = {
    "address", "article", "aside", "blockquote", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
    "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul",
}
# Whole names in class, id or role that hint at a part other than the article.
ROLES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies",
    "disqus", "footer", "header", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
    "promoted", "related", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar",
}
# What may follow a role in a compound name such as ``cookie-banner``; ``has-sidebar`` is no such name.
ROLE_PARTS = {"area", "banner", "bar", "block", "body", "box", "container", "form", "item", "items", "list", "section", "thread", "widget", "wrap", "wrapper"}
COMMENTS = {"comment", "comments", "disqus"}

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*)|<[!?/][^<>]*>", re.S)
_STOP = re.compile("""[<>"']""")
_RAW_END = {tag: re.compile(rf"</{tag}\b[^>]*>", re.I) for tag in ("script", "style", "textarea", "title")}
_ROLE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


class Node:
    """An element: its tag, whether its kind or name says that it is no article text, and its text and elements in order."""

    __slots__ = ("children", "in_article", "marked", "parts", "silent", "tag")

    def __init__(self, tag: str, attributes: str = "", in_article: bool = False):
        self.tag, self.parts, self.children = tag, [], []
        self.in_article = in_article or tag in ("article", "main")
        # The header of an article holds its headline; that of the page does not.
        self.silent = tag in SILENT and not (tag == "header" and in_article)
        self.marked = False
        if "=" in attributes:
            names = {role for found in _ROLE.findall(attributes) for role in map(_role, "".join(found).lower().split()) if role}
            self.marked = bool(names) and not (tag == "header" and in_article and names == {"header"})
            # However long they are, comments are never the article.
            self.silent |= bool(names & COMMENTS)

    def own_text(self) -> str:
        """The text that is in this element but in no element of its own other than inline ones."""
        return " ".join("".join(_pieces(self, stop_at_blocks=True)).split())


def _role(name: str) -> str | None:
    """The role that a class name or id hints at, if any."""
    first, *others = re.split("[-_]+", name)
    if first in ("reader", "user") and others:
        first, *others = others
    return first if first in ROLES and ROLE_PARTS.issuperset(others) else name if name in ROLES else None


class _Tags:
    """Finds where the tags of a page end, in time that grows with the page however its quotes are set."""

    def __init__(self, page: str):
        self.page = page
        #: Places between attributes from which no end can be reached, and from where on a quote has no partner.
        self.dead: set[int] = set()
        self.last = {quote: page.rfind(quote) for quote in "\"'"}

    def end(self, at: int) -> int:
        """The place of the ``>`` that ends a tag whose attributes begin at ``at``, or -1."""
        passed = []
        while at not in self.dead:
            passed.append(at)
            stop = _STOP.search(self.page, at)
            if stop and stop[0] == ">":
                return stop.start()
            if not stop or stop[0] == "<" or self.last[stop[0]] <= stop.start():
                break
            at = self.page.find(stop[0], stop.end()) + 1
        self.dead.update(passed)
        return -1


def parse(page: str) -> Node:
    """The DOM tree of a page, however badly nested; what no tag explains is text."""
    root = Node("html")
    stack = [root]
    tags = _Tags(page)
    at = begin = 0
    while True:
        found = _TOKEN.search(page, begin)
        close = tags.end(found.end()) if found and found[2] else 0
        if close < 0:
            begin = found.start() + 1
            continue
        text = page[at : found.start()] if found else page[at:]
        if text:
            stack[-1].parts.append(html.unescape(text))
        if not found:
            return root
        attributes = page[found.end() : close]
        at = begin = close + 1 if found[2] else found.end()
        tag = (found[2] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        if found[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        closed = CLOSES.get(tag) or ({"p"} if tag in ENDS_PARAGRAPH else None)
        if closed:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in closed:
                    del stack[depth:]
                    break
                if stack[depth].tag not in INLINE:
                    break
        node = Node(tag, attributes, stack[-1].in_article)
        stack[-1].parts.append(node)
        stack[-1].children.append(node)
        if tag in _RAW_END:
            end = _RAW_END[tag].search(page, at)
            node.parts.append(page[at : end.start() if end else len(page)])
            at = begin = end.end() if end else len(page)
        elif tag not in VOID and not attributes.endswith("/"):
            stack.append(node)


def _pieces(root: Node, stop_at_blocks: bool = False, skip: set[int] = frozenset()) -> Iterator[str]:
    """Text below a node in page order, with a space wherever a block begins or ends; silent and marked parts are left out."""
    stack = [iter(root.parts)]
    blocks = [False]
    while stack:
        part = next(stack[-1], None)
        if part is None:
            stack.pop()
            if blocks.pop():
                yield " "
        elif isinstance(part, str):
            yield part
        else:
            block = part.tag not in INLINE
            if block:
                yield " "
            if part.silent or part.marked or id(part) in skip or (block and stop_at_blocks):
                continue
            stack.append(iter(part.parts))
            blocks.append(block)


def text_of(root: Node, skip: set[int] = frozenset()) -> str:
    """The readable text of a subtree, white space folded."""
    return " ".join("".join(_pieces(root, skip=skip)).split())


class Shapes:
    """Trees by their tags alone: equal shapes have one number, and each pair of shapes is matched once."""

    def __init__(self):
        self.numbers: dict[tuple, int] = {}
        self.shapes: list[tuple] = []
        self.sizes: list[int] = []
        self.matched: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]] = {}

    def add(self, root: Node) -> dict[int, int]:
        """The shape of every node of a tree."""
        order, found = [root], {}
        for node in order:
            order.extend(node.children)
        for node in reversed(order):
            shape = (node.tag, *(found[id(c)] for c in node.children))
            number = self.numbers.setdefault(shape, len(self.shapes))
            if number == len(self.shapes):
                self.shapes.append(shape)
                self.sizes.append(1 + sum(self.sizes[c] for c in shape[1:]))
            found[id(node)] = number
        return found

    def _weight(self, a: int, b: int) -> int | None:
        """Nodes that two shapes have in common, if that is known."""
        if a == b:
            return self.sizes[a]
        if self.shapes[a][0] != self.shapes[b][0]:
            return 0
        return self.matched[a, b][0] if (a, b) in self.matched else None

    def match(self, a: int, b: int) -> list[tuple[int, int]]:
        """Which children of two shapes with equal tags belong together, so that most nodes below are matched."""
        if a == b:
            return [(i, i) for i in range(len(self.shapes[a]) - 1)]
        todo = [(a, b)]
        while todo:
            pair = todo[-1]
            if pair in self.matched:
                todo.pop()
                continue
            left, right = self.shapes[pair[0]][1:], self.shapes[pair[1]][1:]
            # Equal shapes at either end are always among the best matches.
            low, high, short = 0, 0, min(len(left), len(right))
            while low < short and left[low] == right[low]:
                low += 1
            while high < short - low and left[-1 - high] == right[-1 - high]:
                high += 1
            rows, columns = left[low : len(left) - high], right[low : len(right) - high]
            open_pairs = {(x, y) for x in set(rows) for y in set(columns) if self._weight(x, y) is None}
            if open_pairs:
                todo.extend(open_pairs)
                continue
            todo.pop()
            best = [[0] * (len(columns) + 1)]
            for x in reversed(rows):
                below, row = best[-1], [0] * (len(columns) + 1)
                for j in range(len(columns) - 1, -1, -1):
                    row[j] = max(below[j], row[j + 1], self._weight(x, columns[j]) + below[j + 1])
                best.append(row)
            best.reverse()
            chosen, i, j = [(k, k) for k in range(low)], 0, 0
            while i < len(rows) and j < len(columns):
                weight = self._weight(rows[i], columns[j])
                if weight and best[i][j] == weight + best[i + 1][j + 1]:
                    chosen.append((low + i, low + j))
                    i, j = i + 1, j + 1
                elif best[i + 1][j] >= best[i][j + 1]:
                    i += 1
                else:
                    j += 1
            chosen += [(len(left) - k, len(right) - k) for k in range(high, 0, -1)]
            whole = 1 + best[0][0] + sum(self.sizes[x] for x in left[:low] + left[len(left) - high :])
            self.matched[pair] = whole, chosen
        return self.matched[a, b][1]


def match_trees(seed: Node, page: Node, shapes: Shapes | None = None) -> list[tuple[Node, Node]]:
    """Simple tree matching: the most node pairs with equal tags that keep sibling order and ancestry."""
    shapes = shapes or Shapes()
    of = shapes.add(seed) | shapes.add(page)
    pairs = [(seed, page)]
    for a, b in pairs:
        pairs.extend((a.children[i], b.children[j]) for i, j in shapes.match(of[id(a)], of[id(b)]))
    return pairs


def _unmark(root: Node, constant: set[int]) -> None:
    """Takes the mark from elements that hold the only declared articles, or most of the page's varying text."""
    order, sizes, articles = [root], {}, {}
    for node in order:
        order.extend(c for c in node.children if not c.silent and id(c) not in constant)
    for node in reversed(order):
        sizes[id(node)] = sum(len(p.strip()) if isinstance(p, str) else sizes.get(id(p), 0) for p in node.parts)
        articles[id(node)] = node.tag in ("article", "main") or any(articles.get(id(c)) for c in node.children)
    declared = bool(_articles(root))
    for node in order:
        if node.marked and (2 * sizes[id(node)] > sizes[id(root)] or (articles[id(node)] and not declared)):
            node.marked = False


def _is_teaser(article: Node, longest: int) -> bool:
    """Whether an article only leads to another page: mostly links, or a linked heading over little text."""
    linked, heading, stack = 0, False, [(article, False, False)]
    while stack:
        node, in_link, in_heading = stack.pop()
        in_link, in_heading = in_link or node.tag == "a", in_heading or node.tag in HEADINGS
        heading |= in_link and in_heading
        linked += in_link and sum(len(part.strip()) for part in node.parts if isinstance(part, str))
        stack.extend((child, in_link, in_heading) for child in node.children)
    size = len(text_of(article))
    return 2 * linked > size or (heading and 4 * size < longest)


def _articles(root: Node) -> list[Node]:
    """The elements that a page itself declares as its articles, in page order; teasers only if there is nothing else."""
    found, stack = [], [root]
    while stack:
        node = stack.pop()
        if node.tag in ("article", "main") and not node.marked and not node.silent:
            found.append(node)
            continue
        stack.extend(child for child in reversed(node.children) if not child.silent and not child.marked)
    if len(found) < 2:
        return found
    longest = max(len(text_of(node)) for node in found)
    return [node for node in found if not _is_teaser(node, longest)] or found


def _replies(article: Node) -> set[int]:
    """Articles within an article that has running text of its own: readers' comments, or pointers to other pages."""
    inner, text, stack = set(), False, list(reversed(article.children))
    while stack:
        node = stack.pop()
        if node.silent or node.marked:
            continue
        if node.tag == "article":
            inner.add(id(node))
            continue
        text |= node.tag not in HEADINGS and node.tag not in INLINE and bool(node.own_text())
        stack.extend(child for child in reversed(node.children) if node.tag not in HEADINGS)
    return inner if inner and (text or article.own_text()) and article.tag == "article" else set()


def extract_group(pages: list[str]) -> list[str]:
    """Main texts of pages that share a template."""
    trees = [parse(page) for page in pages]
    if not trees:
        return []
    seed = min(range(len(trees)), key=lambda i: (len(pages[i]), pages[i]))
    shapes = Shapes()
    aligned = [match_trees(trees[seed], tree, shapes) for tree in trees]
    same: dict[int, int] = {}
    seen: dict[int, int] = {}
    for pairs in aligned:
        texts = [(id(a), a.own_text(), b.own_text()) for a, b in pairs if a.tag not in INLINE]
        varying = sum(len(y) for _, x, y in texts if x != y)
        if varying <= sum(len(y) for _, x, y in texts if x == y):
            continue  # a copy of the seed's article says nothing about the template
        for node, x, y in texts:
            seen[node] = seen.get(node, 0) + 1
            same[node] = same.get(node, 0) + (x == y and x != "")
    template = {node for node, n in seen.items() if n >= TEMPLATE_PAGES and same[node] >= TEMPLATE_SHARE * n}
    results = []
    for tree, pairs in zip(trees, aligned, strict=True):
        slots = [(a, b) for a, b in pairs if id(a) in template and not any(c.tag not in INLINE for c in b.children)]
        constant = {id(b) for a, b in slots if a.own_text() == b.own_text()}
        _unmark(tree, constant)
        parts = _articles(tree) or [tree]
        results.append(" ".join(filter(None, (text_of(part, constant | _replies(part)) for part in parts))))
    return results


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` with the main text of every page.

    Pages are grouped by host; a large host is dealt into groups of about
    ``GROUP_PAGES`` pages or ``GROUP_BYTES``, each with a seed of its own, so no
    task holds a whole host. Pages without a url count as one host. A NULL or
    empty page has an empty text; repeated rows are extracted one by one.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    sized = pages.select("page_id", "url", "html", host.alias("host"))
    parts = F.ceil(F.greatest(F.count(F.lit(1)) / GROUP_PAGES, F.coalesce(F.sum(F.octet_length("html")), F.lit(0)) / GROUP_BYTES))
    large = kept_for_join(sized.groupBy("host").agg(parts.alias("groups")).filter(F.col("groups") > 1))
    group = F.pmod(F.xxhash64("page_id", "url"), F.coalesce("groups", F.lit(1))).alias("group")
    dealt = sized.join(large, "host", "left").select("page_id", "url", "html", "host", group)

    def run(table: pa.Table) -> pa.Table:
        texts = extract_group([page or "" for page in table.column("html").to_pylist()])
        return pa.table({"page_id": table.column("page_id"), "url": table.column("url"), "text": pa.array(texts, pa.string())})

    kind = pages.schema["page_id"].dataType.simpleString()
    return dealt.groupBy("host", "group").applyInArrow(run, f"page_id {kind}, url string, text string")


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length for every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
