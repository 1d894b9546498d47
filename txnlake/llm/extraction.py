"""Extract the main text of web pages with wrappers learnt for each host.

The pages of a host come from a few templates. A wrapper describes them as a
regular expression over elements, without unions: it starts as one page and is
aligned with one page after the other. Elements that only one side has become
optional, runs of like elements or groups become repeated, and texts that differ
become slots. A host's pages with text in an article or main element have a wrapper
of their own, apart from its other pages. A wrapper tells which parts hold the pages'
own text: every slot whose text differs from page to page and isn't mostly links,
without menus, adverts, comments and the like. Where there is an article or main
element, only the slots within it count, also those with many links.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.llm.common import checkpointed, small_side
from txnlake.llm.url_reputation import url_host

#: Elements whose content is never text of the page.
HIDDEN = ("script", "style", "noscript", "template", "iframe", "svg", "textarea", "title", "head", "select", "object")
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<hidden>script|style|noscript|template|iframe|svg|textarea|title|select|object)\b[^>]*>.*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-zA-Z!?][^>]*(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"""(class|id|role|hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
#: Elements within a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
#: Elements without content.
VOID = frozenset("area base col embed hr img input link meta param source track wbr br".split())
#: A start tag ends these open elements: an unclosed paragraph ends at the next block, a list item at the next item.
ENDS = {"li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "tr": ("tr", "td", "th", "p"), "td": ("td", "th", "p"),
        "th": ("td", "th", "p"), "option": ("option",)}
#: Elements, roles and words in class or id that mark what isn't the page's own text.
ASIDE_TAGS = frozenset("nav footer aside button dialog menu".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar toolbar".split())
ASIDE_WORDS = frozenset("ad ads advert adverts advertisement sponsor sponsored promo promotion menu nav navbar navigation breadcrumb "
                        "breadcrumbs sidebar footer masthead cookie cookies consent notice gdpr popup modal newsletter subscribe "
                        "share sharing social related recommended comment comments reply replies disqus widget pagination "
                        "pager login signup search toolbar".split())
#: Of these words, those that whole pages can stand in too. Like a form, such an element is only beside the main text if it isn't around it.
WRAPPER_WORDS = frozenset("ad ads notice promo promotion modal popup share sharing social widget toolbar search login signup subscribe menu".split())
#: Elements that are text themselves; their class tells how they look.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 li blockquote pre td th dd dt".split())
MAIN = ("article", "main")
#: Elements within each other that a path names; of those further in, the last of each kind of mark.
DEEPEST = 100
#: Pages of a host, each with texts of its own, from which on a text that they all share counts as the template's.
SHARED_BY = 3


class Node:
    """An element of a wrapper, or a group of elements (key ``()``) that repeats."""

    __slots__ = ("key", "text", "chars", "linked", "optional", "repeated", "items")

    def __init__(self, key: str, text: str | None = "", chars: int = 0, linked: int = 0, optional: bool = False,
                 repeated: bool = False, items: list[Node] | None = None):
        #: text: what its own text is on all pages; None if it differs. chars, linked: its length, and that within links.
        self.key, self.text, self.chars, self.linked = key, text, chars, linked
        self.optional, self.repeated, self.items = optional, repeated, items or []

    def packed(self) -> list:
        return [self.key, self.text, self.chars, self.linked, self.optional, self.repeated, [x.packed() for x in self.items]]

    @classmethod
    def unpacked(cls, x: list) -> Node:
        return cls(*x[:6], [cls.unpacked(y) for y in x[6]])


def merged(a: Node, b: Node) -> Node:
    """The narrowest element that covers both, which have the same key."""
    return Node(a.key, a.text if a.text == b.text else None, a.chars + b.chars, a.linked + b.linked, a.optional or b.optional,
                a.repeated or b.repeated, folded(aligned(a.items, b.items)))


def folded(items: list[Node]) -> list[Node]:
    """``items`` with runs of like elements, or of like groups of up to four, as one that repeats."""
    for period in range(1, 5):
        out: list[Node] = []
        for item in items:
            out.append(item)
            last, before = out[-period:], out[-2 * period: -period]
            if len(before) == period and [x.key for x in last] == [x.key for x in before]:
                joined = [merged(x, y) for x, y in zip(before, last)]
                out[-2 * period:] = joined
                joined[0].repeated |= period == 1
                if period > 1:
                    out[-period:] = [Node("()", repeated=True, items=joined)]
            elif period > 1 and len(out) > period and out[-period - 1].key == "()" and \
                    [x.key for x in out[-period - 1].items] == [x.key for x in last]:
                group = out[-period - 1]
                group.items = [merged(x, y) for x, y in zip(group.items, last)]
                del out[-period:]
        items = out
    return items


def aligned(a: list[Node], b: list[Node]) -> list[Node]:
    """One sequence that covers both: the longest common one, merged, with everything else optional."""
    if [x.key for x in a] == [x.key for x in b]:
        return [merged(x, y) for x, y in zip(a, b)]
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            best[i][j] = best[i + 1][j + 1] + 1 if a[i].key == b[j].key else max(best[i + 1][j], best[i][j + 1])
    out, i, j = [], 0, 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i].key == b[j].key:
            out.append(merged(a[i], b[j]))
            i, j = i + 1, j + 1
            continue
        if j == len(b) or i < len(a) and best[i + 1][j] >= best[i][j + 1]:
            one, i = a[i], i + 1
        else:
            one, j = b[j], j + 1
        one.optional = True
        out.append(one)
    return out


@lru_cache(100_000)
def element_key(tag: str, attributes: str) -> tuple[str, bool]:
    """An element's name in wrappers (its tag, and class or id without digits), and whether it is beside the main text."""
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    named = f"{found.get('class', '')} {found.get('id', '')}".lower()
    words = ASIDE_WORDS.intersection(re.split(r"[^a-z]+", named)) if tag not in ("html", "body", *MAIN[1:]) else frozenset()
    aside = tag in ASIDE_TAGS or "hidden" in found or found.get("role", "").lower() in ASIDE_ROLES or not words <= WRAPPER_WORDS
    perhaps = tag == "form" or bool(words) and tag not in TEXT_TAGS
    mark = "!" if aside else "?" if perhaps else "*" if tag in MAIN or found.get("role", "").lower() == "main" else ""
    return f"{mark}{tag}.{re.sub(r'[^a-z]+', '-', named).strip('-')}", aside or perhaps


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], str, int]]:
    """(path, text, characters within links) of each block of text in page order; path: the keys of the elements around it."""
    path: list[tuple[str, str]] = []
    parts: list[str] = []
    linked, link, at = 0, False, 0

    def block() -> Iterator[tuple[tuple[str, ...], str, int]]:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            deeper: dict[str, str] = {}
            for _, key in path[DEEPEST:]:
                if key[0] in "!?*":
                    deeper.pop(key[0], None)
                    deeper[key[0]] = key
            yield (*(key for _, key in path[:DEEPEST]), *deeper.values()), text, linked
        parts.clear()
        linked = 0

    def read(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text) if link else 0

    for m in MARKUP.finditer(page):
        read(page[at: m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            link = not m["end"]
        if tag == "br":
            parts.append(" ")
        key, aside = element_key(tag, m["attributes"] if not m["end"] else "")
        if tag in INLINE and not (aside and tag not in VOID) and not (m["end"] and any(t == tag for t, _ in path)):
            continue
        yield from block()
        if m["end"]:
            at_tag = next((i for i in range(len(path) - 1, -1, -1) if path[i][0] == tag), None)
            if at_tag is not None:
                del path[at_tag:]
        elif tag not in VOID:
            while path and path[-1][0] in ENDS.get(tag, ("p",)):
                path.pop()
            path.append((tag, key))
    read(page[at:])
    yield from block()


def page_wrapper(page: str) -> Node:
    """The wrapper of a single page."""
    root = Node("")
    open_nodes: list[Node] = [root]
    for path, text, linked in blocks(page):
        depth = 0
        while depth < len(path) and depth + 1 < len(open_nodes) and open_nodes[depth + 1].key == path[depth]:
            depth += 1
        # Blocks side by side in elements of the same name are elements of their own.
        if depth == len(path) and depth:
            depth -= 1
        del open_nodes[depth + 1:]
        for key in path[depth:]:
            open_nodes[-1].items.append(Node(key))
            open_nodes.append(open_nodes[-1].items[-1])
        node = open_nodes[-1]
        node.text, node.chars, node.linked = text, len(text), linked

    def fold(node: Node) -> None:
        for item in node.items:
            fold(item)
        node.items = folded(node.items)

    fold(root)
    return root


def in_main(path: tuple[str, ...]) -> bool:
    """Whether a path lies in an article or main element, and in nothing beside the main text."""
    start = next((i for i, key in enumerate(path) if key.startswith("*")), None)
    return start is not None and not any(key[0] == "!" or key[0] == "?" and i > start for i, key in enumerate(path))


def own_chars(node: Node) -> int:
    """The length of an element's text outside links, less that within links."""
    return node.chars - 2 * node.linked + sum(own_chars(item) for item in node.items if not item.key.startswith("!"))


def text_slots(node: Node, path: tuple[str, ...] = (), least: float | None = None) -> Iterator[tuple[tuple[str, ...], Node]]:
    """(path, element) of each element with text of its own, without those beside the main text.

    An element that is perhaps beside it counts if it holds an article or main element, or half of the page's text.
    """
    least = own_chars(node) / 2 if least is None else least
    if node.chars:
        yield path, node
    for item in node.items:
        if item.key.startswith("!"):
            continue
        slots = text_slots(item, path if item.key == "()" else (*path, item.key), least)
        if item.key.startswith("?") and not 0 < least <= own_chars(item):
            slots = ((found, slot) for found, slot in slots if in_main(found))
        yield from slots


def decisions(wrapper: Node, pages: int) -> dict[str, list[str]]:
    """For each path that holds main text: the template's texts there, which are left out."""
    found: dict[str, list[str]] = {}
    slots = list(text_slots(wrapper))
    main = [(path, node) for path, node in slots if in_main(path)]
    slots = main or slots
    varied = pages >= SHARED_BY and any(node.text is None for _, node in slots)
    # Where a text differs, what stands beside it belongs to it.
    lively = {path[:-1] for path, node in slots if node.text is None}
    for path, node in slots:
        if not main and (2 * node.linked > node.chars or any(key.startswith("header.") for key in path)):
            continue
        constant = found.setdefault("/".join(path), [])
        if varied and not main and path[:-1] not in lively and node.text is not None and not node.optional:
            constant.append(node.text)
    return found


def main_text(page: str, keep: dict[str, dict[str, list[str]]]) -> str:
    """The blocks of ``page`` that ``keep`` names for pages with ("main") or without ("plain") a main element, one a line."""
    found = list(blocks(page))
    paths = keep.get("main" if any(in_main(path) for path, _, _ in found) else "plain", {})
    own = ((paths.get("/".join(path)), text) for path, text, _ in found)
    return "\n".join(text for constant, text in own if constant is not None and text not in constant)


@lru_cache(1000)
def unpacked_decisions(keep: str) -> dict[str, dict[str, list[str]]]:
    return json.loads(keep)


def learn_wrappers(pages: DataFrame, most_hosts: int = 2000) -> DataFrame:
    """(host, keep) for each host of ``pages`` (host, html); keep: as JSON, the ``decisions``
    for its pages with a main element ("main") and for the others ("plain").

    Every task aligns the pages it reads, so that a host with many pages is
    shared by all tasks, then a host's partial wrappers are aligned one by one.
    ``most_hosts`` bounds how many wrappers a task holds before it passes them on.
    """
    schema = "host string, kind string, pages long, wrapper string"

    def batch_of(wrappers: dict[tuple[str, str], tuple[int, Node]]) -> pa.RecordBatch:
        rows = [(*key, n, json.dumps(node.packed())) for key, (n, node) in wrappers.items()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.string(), pa.int64(), pa.string()))],
                                          ["host", "kind", "pages", "wrapper"])

    def add(wrappers: dict[tuple[str, str], tuple[int, Node]], key: tuple[str, str], pages: int, node: Node) -> None:
        known = wrappers.get(key)
        wrappers[key] = (known[0] + pages, merged(known[1], node)) if known else (pages, node)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[tuple[str, str], tuple[int, Node]] = {}
        for batch in batches:
            for host, page in zip(batch.column("host"), batch.column("html")):
                node = page_wrapper(page.as_py())
                kind = "main" if any(in_main(path) for path, _ in text_slots(node)) else "plain"
                add(wrappers, (host.as_py(), kind), 1, node)
                if len(wrappers) > most_hosts:
                    yield batch_of(wrappers)
                    wrappers = {}
        if wrappers:
            yield batch_of(wrappers)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[tuple[str, str], tuple[int, Node]] = {}
        current = None

        def ready() -> pa.RecordBatch:
            keep = json.dumps({kind: decisions(node, n) for (_, kind), (n, node) in wrappers.items()})
            return pa.RecordBatch.from_arrays([pa.array([current], pa.string()), pa.array([keep], pa.string())], ["host", "keep"])

        for batch in batches:
            for host, kind, pages, packed in zip(*(batch.column(c).to_pylist() for c in ("host", "kind", "pages", "wrapper"))):
                if wrappers and host != current:
                    yield ready()
                    wrappers = {}
                current = host
                add(wrappers, (host, kind), pages, Node.unpacked(json.loads(packed)))
        if wrappers:
            yield ready()

    return (pages.mapInArrow(partial, schema).repartition("host").sortWithinPartitions("host")
            .mapInArrow(whole, "host string, keep string"))


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    ``pages`` has page_id, url and html; other columns are ignored. Returns
    page_id, url, text and n_chars (its characters) for each row. Blocks stand in
    page order, one a line, with character references decoded and white space
    within a block turned into one space. A page without main text, or with null
    html, has an empty text. Pages without a host share a wrapper.
    """
    rows = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    wrappers = small_side(checkpointed(learn_wrappers(rows.select("host", "html"))), 10_000)

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), unpacked_decisions(keep.as_py())) for page, keep in zip(batch.column("html"), batch.column("keep"))]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return (rows.join(wrappers, "host").select(F.col("page_id").cast("long").alias("page_id"), "url", "html", "keep")
            .mapInArrow(extracted, "page_id long, url string, text string, n_chars long"))
