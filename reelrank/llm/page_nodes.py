"""Web pages as trees of block elements, and features that tell main text from what surrounds it."""

from __future__ import annotations

import re
from html import unescape

import numpy as np

#: Elements that are part of the line they stand in.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr "
    "math menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
VOID = frozenset("area base col embed hr input link meta param source track".split())
#: Elements whose content is not text of the page.
HIDDEN = frozenset("script style template noscript iframe object svg canvas title textarea select annotation annotation-xml".split())
#: Elements that end when one like them begins: those that end, and those that they do not reach out of.
ENDS = {
    "li": (frozenset({"li"}), frozenset("ul ol menu".split())),
    "dt": (frozenset({"dt", "dd"}), frozenset({"dl"})),
    "dd": (frozenset({"dt", "dd"}), frozenset({"dl"})),
    "tr": (frozenset({"tr"}), frozenset({"table"})),
    "td": (frozenset({"td", "th"}), frozenset({"table", "tr"})),
    "th": (frozenset({"td", "th"}), frozenset({"table", "tr"})),
}
#: Elements that hold a block of text themselves; text that stands in others becomes a node of its own.
HOLDS_TEXT = frozenset("p blockquote pre h1 h2 h3 h4 h5 h6 figcaption li dt dd td th".split())

# Groups of elements and of words in class, id, role and aria-label that tell what a node is for.
TAG_GROUPS = [
    frozenset("article main".split()),
    frozenset("p blockquote pre h1 h2 h3 h4 h5 h6 figure figcaption".split()),
    frozenset("nav footer aside header menu dialog".split()),
    frozenset("form fieldset button legend".split()),
    frozenset("ul ol li dl dt dd".split()),
    frozenset("table tbody thead tr td th".split()),
    frozenset("div section".split()),
]
MAIN_WORDS = frozenset("article body content entry main post story text prose paragraph".split())
OTHER_WORDS = frozenset(
    "ad ads adv advert advertisement alert author banner bio breadcrumb breadcrumbs byline comment comments complementary consent contentinfo cookie cookies copyright dialog disqus "
    "discussion footer form gdpr header legal links login menu meta modal nav navbar navigation newsletter notice pager pagination popup privacy promo promoted promotion recommended related reply "
    "replies respond response responses search share sharing sidebar signup skip social sponsor sponsored subscribe tags teaser toolbar topbar trending warning widget".split()
)

#: Quotes only count after an equals sign, so one within a bare value or in text doesn't hide what follows.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s<>]*+))*+)(?:>|\Z|(?=<))""",
    re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: In pages made for training, an attribute that tells whether an element begins main text (1) or something else (0).
MARK = "data-is-main="
#: Elements nested deeper than this are siblings, as in browsers.
MOST_DEPTH = 500
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Node:
    __slots__ = ("tag", "words", "parent", "depth", "place", "own", "links", "tags", "mark")

    def __init__(self, tag: str, attributes: str, parent: int, depth: int, place: int, marked: bool = False) -> None:
        self.tag, self.parent, self.depth, self.place = tag, parent, depth, place
        self.words = {word.lower() for value in _NAMES.findall(attributes) for word in _WORD.findall("".join(value))} if attributes else ()
        self.mark = attributes.partition(MARK)[2][:1] if marked else ""
        self.own = self.links = self.tags = 0


def parse(html: str, marked: bool = False) -> tuple[list[Node], list[tuple[int, str]]]:
    """The page's block elements, parents first, and its blocks of text in order as (node, text).

    A block is text between the edges of block elements, with character references decoded and white space as
    single spaces. Elements left open end with their parent, and a page that is cut off ends all. Only in pages that were made
    with marks, which `marked` tells, do those count.
    """
    nodes, blocks = [Node("", "", -1, 0, 0)], []
    children = [0]
    here, at, parts, in_link = 0, 0, [], 0
    opened: dict[str, int] = {}  # elements that are open, by name, so that no search for one is in vain

    def leave(node: int) -> int:
        """Close all elements up to and with `node`; the one that holds it."""
        to = here
        while to != node:
            opened[nodes[to].tag] -= 1
            to = nodes[to].parent
        opened[nodes[node].tag] -= 1
        return nodes[node].parent

    def add(tag: str, attributes: str) -> int:
        nodes.append(Node(tag, attributes, here, nodes[here].depth + 1, children[here], marked))
        children[here] += 1
        children.append(0)
        return len(nodes) - 1

    def end_block() -> None:
        if parts:
            text = "".join(parts)
            parts.clear()
            text = " ".join((unescape(text) if "&" in text else text).split())
            if text:
                holder = here
                if nodes[here].tag not in HOLDS_TEXT:
                    holder = add("#text", "")
                    nodes[holder].links, nodes[here].links = nodes[here].links, 0
                nodes[holder].own += len(text)
                blocks.append((holder, text))

    size = len(html)
    while at < size:
        start = html.find("<", at)
        if start < 0:
            parts.append(html[at:])
            break
        token = _TOKEN.match(html, start)
        if token is None:  # a sign like any other
            parts.append(html[at : start + 1])
            at = start + 1
            continue
        if start > at:
            parts.append(html[at:start])
            if in_link:
                nodes[here].links += start - at
        at = token.end()
        if token[2] is None:
            continue
        closing, tag = token[1], token[2].lower()
        if tag in HIDDEN:
            if not closing and not token[3].endswith("/"):
                end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(html, at)
                at = end.end() if end else size
            continue
        if tag in INLINE:
            nodes[here].tags += 1
            if tag == "a":
                in_link = 0 if closing else 1
            elif tag == "br":
                parts.append(" ")
            continue
        end_block()
        if closing:
            if opened.get(tag):
                to = here
                while nodes[to].tag != tag:
                    to = nodes[to].parent
                here, in_link = leave(to), 0
            continue
        if nodes[here].tag == "p":
            here = leave(here)
        if tag in ENDS and any(opened.get(name) for name in ENDS[tag][0]):
            ended, within = ENDS[tag]
            to = here
            while to and nodes[to].tag not in ended and nodes[to].tag not in within:
                to = nodes[to].parent
            if nodes[to].tag in ended:
                here = leave(to)
        nodes[here].tags += 1
        if tag not in VOID:
            if nodes[here].depth >= MOST_DEPTH:
                here = leave(here)
            here = add(tag, token[3])
            opened[tag] = opened.get(tag, 0) + 1
    end_block()
    return nodes, blocks


def features(nodes: list[Node]) -> np.ndarray:
    """A row for each node: what it is called, how dense its subtree's text is, and how it lies among its siblings."""
    n = len(nodes)
    own = np.array([(x.own, x.links, x.tags, x.own > 80) for x in nodes], np.float64)
    parents = np.array([x.parent for x in nodes])
    below = own.copy()
    for k in range(n - 1, 0, -1):
        below[parents[k]] += below[k]
    text, links, tags, long = below.T
    up = np.maximum(parents, 0)
    siblings = np.bincount(up[1:], minlength=n)[up]
    names = np.array([[x.tag in group for group in TAG_GROUPS] + [bool(MAIN_WORDS.intersection(x.words)), bool(OTHER_WORDS.intersection(x.words)), x.depth, x.place] for x in nodes], np.float64)
    shape = [siblings, names[:, -1] / np.maximum(1, siblings), np.log1p(text), np.log1p(own[:, 0]), text / np.maximum(1, text[0]), text / np.maximum(1, text[up])]
    density = [np.minimum(1, links / np.maximum(1, text)), text / (1 + tags), long]
    parent = [np.log1p(text)[up], density[0][up], long[up]]
    return np.column_stack([names, *shape, *density, *parent, names[up, : len(TAG_GROUPS) + 2]])
