"""Main text of web pages by composite text density.

Running text has many characters for each tag, and few of them in links.
Every node of a page gets its density, and every node the sum of its
children's densities.  The subtree with the largest sum and its path to the body
set a threshold.  The article is what lies in the strongest subtrees of all
branches at least that dense, with the headlines and paragraphs beside them, in
page order.
"""

from __future__ import annotations

import re
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame

from tarmac.llm.tables import map_texts

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")

_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_BLOCK = set(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that are seldom the article's own text, and the words that name such elements in a class, id or role.
_NOISE = set("nav header footer aside form head template svg button select dialog menu script style textarea title noscript iframe xmp".split())
_NOISE_WORDS = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header menu modal nav navbar navigation newsletter notice popup promo promoted related respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Elements by which a page itself marks its article.
_MARKED = ("article", "main")
# Blocks of running text.
_TEXT = set("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
# An element of these kinds ends when one of the same group begins.
_SIBLINGS = [{"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}]


class Node:
    __slots__ = ("tag", "parent", "items", "named", "noise", "chars", "tags", "link_chars", "link_tags", "density", "own", "total")

    def __init__(self, tag: str, parent: Node | None, attributes: str = ""):
        self.tag, self.parent = tag, parent
        self.named = any(_NOISE_WORDS & set(_WORD.findall(m[2].lower())) for m in _ATTRIBUTE.finditer(attributes))
        self.noise = tag in _NOISE or self.named and tag not in _MARKED
        self.items: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.own = self.total = 0.0


def parse(html: str) -> Node:
    """The page's tree.  Elements left open end with their parent, as browsers do it; a cut-off tag is dropped."""
    root = node = Node("body", None)
    at = 0
    while tag := _TAG.search(html, at):
        if tag.start() > at:
            node.items.append(html[at:tag.start()])
        at = tag.end()
        close, name, attributes = tag.group(1, 2, 3) if tag[2] else tag.group(4, 5, 6)
        if not name:
            continue
        name = name.lower()
        if close:
            up = node
            while up is not root and up.tag != name:
                up = up.parent
            if up is not root:
                node = up.parent
            continue
        if name in ("html", "body"):
            continue
        if name in _RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if name in _BLOCK:
            node = _closed(node, {"p"}, stop={"table", "button"})
        for group in _SIBLINGS:
            if name in group:
                node = _closed(node, group, stop={"ul", "ol", "dl", "table", "select"})
        child = Node(name, node, attributes)
        node.items.append(child)
        if name not in _VOID and not attributes.endswith("/"):
            node = child
    if at < len(html):
        node.items.append(html[at:])
    _open_wrappers(root)
    return root


def _open_wrappers(root: Node) -> None:
    """Elements that wrap the article are not noise, whatever they are called; their children are judged instead.

    Such an element holds a marked article, or most of the page's text outside
    links unless it is itself a menu, a footer or an aside.  Where an article is
    marked elsewhere, long comments or a long
    footer are no wrappers, also if each comment is marked as an article.
    """
    nodes, hidden = [root], {root: False}
    for node in nodes:
        inner = [x for x in node.items if isinstance(x, Node)]
        nodes += inner
        hidden.update((x, hidden[node] or x.noise) for x in inner)
    if not any(hidden.values()):
        return
    marked = {n for n in nodes if n.tag in _MARKED}
    free = {n for n in marked if not hidden[n] and not n.named}
    free_above = {root: 0}
    for node in nodes[1:]:
        free_above[node] = free_above[node.parent] + (node.parent in free)
    text, holds = dict.fromkeys(nodes, 0), dict.fromkeys(nodes, False)
    for node in reversed(nodes):
        text[node] = 0 if node.tag == "a" else text[node] + sum(len(x.strip()) for x in node.items if isinstance(x, str))
        if up := node.parent:
            text[up] += text[node]
            holds[up] |= holds[node] or node in marked and not (free and node.named)
    for node in nodes:
        mostly = 2 * text[node] > text[root] and free_above[node] == len(free) and node.tag not in ("nav", "footer", "aside")
        if node.noise and (holds[node] or mostly):
            node.noise = False


def _closed(node: Node, tags: set[str], stop: set[str]) -> Node:
    """The parent of the nearest open element of these kinds, or the node itself."""
    up = node
    while up.parent is not None and up.tag not in stop:
        if up.tag in tags:
            return up.parent
        if up.tag in _BLOCK and "p" in tags:
            break
        up = up.parent
    return node


def _walk(root: Node) -> list[Node]:
    """All nodes outside noise, each parent before its children."""
    nodes = [root]
    for node in nodes:
        nodes += [x for x in node.items if isinstance(x, Node) and not x.noise]
    return nodes


def _density(c: int, t: int, lc: int, lt: int, body: float) -> float:
    """Composite density of c characters under t tags, lc and lt of them in links; ``body`` is the page's share of link text."""
    if not c:
        return 0.0
    base = log(c / max(c - lc, 1) * lc + body * c + e)
    t, lt = max(t, 1), max(lt, 1)
    return c / t * log(max(c / max(lc, 1) * t / lt, 1)) / log(base) if base > e else c / t * log(max(c / max(lc, 1) * t / lt, 1) + 1)


def measure(root: Node) -> list[Node]:
    """Set the nodes' composite densities, those of the text directly in them, and the density sums."""
    nodes = _walk(root)
    direct = {}
    for node in reversed(nodes):
        direct[node] = sum(len(x.strip()) for x in node.items if isinstance(x, str))
        node.chars += direct[node]
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    body = root.link_chars / max(root.chars, 1)
    for node in reversed(nodes):
        node.density = _density(node.chars, node.tags, node.link_chars, node.link_tags, body)
        node.own = _density(direct[node], 0, 0, 0, body)
        if node.parent:
            node.parent.total += node.density
    return nodes


def article(root: Node) -> set[Node]:
    """The subtrees that hold the article.

    The least density between the strongest subtree and the body is the
    threshold.  From the body down, every branch at least that dense gives the
    subtree in it with the largest density sum.
    """
    nodes = measure(root)
    strongest, whole = {n: n for n in nodes}, {n: True for n in nodes}  # whole: without blocks inside
    for node in reversed(nodes):
        if up := node.parent:
            whole[up] &= whole[node] and node.tag not in _BLOCK
            if strongest[node].total > max(strongest[up].total, up.total):
                strongest[up] = strongest[node]
    path = [strongest[root]]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(n.density for n in path)
    found, branches = set(), [root]
    for node in branches:
        if node.density < threshold:
            continue
        # Text is not torn out of its paragraph, nor is a paragraph left behind that lies directly in the branch.
        best = node if whole[node] or node.own >= threshold else strongest[node]
        found.add(best)
        if best is not node:
            branches += [x for x in node.items if isinstance(x, Node) and not x.noise]
    if not any(n.tag in _MARKED for n in _ancestors(found)):
        # Headlines and short paragraphs are less dense than the text that they stand beside.
        found |= {x for n in found if n.parent for x in n.parent.items if isinstance(x, Node) and x.tag in _TEXT and not x.noise and 2 * x.link_chars <= x.chars}
    seen = set()
    for node in list(found):  # an element that the page itself marks as the article is taken whole
        while node and node not in seen:
            seen.add(node)
            if node.tag in _MARKED:
                found.add(node)
            node = node.parent
    return found


def _ancestors(nodes: set[Node]) -> set[Node]:
    """The nodes and all that hold them."""
    seen: set[Node] = set()
    for node in nodes:
        while node and node not in seen:
            seen.add(node)
            node = node.parent
    return seen


def _is_menu(node: Node) -> bool:
    """True for a block of at least three links and hardly anything else."""
    return node.tag in _BLOCK and node.tag not in _TEXT and node.link_tags >= 3 and 5 * node.link_chars > 4 * node.chars


def blocks(root: Node, taken: set[Node]) -> list[str]:
    """The texts of the blocks under the taken nodes in page order, without noise, white space evened out."""
    found: list[list[str]] = [[]]
    stack: list[tuple[Node | str | None, bool]] = [(root, False)]
    while stack:
        x, inside = stack.pop()
        if x is None:
            found.append([])
        elif isinstance(x, str):
            if inside:
                found[-1].append(x)
        elif x.tag == "br":
            found[-1].append(" ")
        elif not x.noise and not _is_menu(x):
            inside = inside or x in taken
            if x.tag in _BLOCK:
                found.append([])
                stack.append((None, inside))
            stack += [(item, inside) for item in reversed(x.items)]
    texts = (" ".join(unescape("".join(parts)).split()) for parts in found if parts)
    return [t for t in texts if t]


def main_text(html: str) -> str:
    root = parse(html)
    return "\n".join(blocks(root, article(root)))


def extract(pages: DataFrame, html: str = "html", keep=None) -> DataFrame:
    """Pages with ``text``, their main text, and ``n_chars``, its code points.

    Each page is read whole.  A null or empty page, or one with nothing but
    menus of links, has an empty text.  Repeated rows are handled
    each for itself.
    """
    def run(texts: pa.Array):
        found = [main_text(t) for t in texts.to_pylist()]
        return found, list(map(len, found))

    return map_texts(pages, run, [("text", "string"), ("n_chars", "bigint")], html, keep)
