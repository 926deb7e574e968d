"""A light tree of a page's block elements, with the features that tell articles from the rest."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field
from math import log1p

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark nobr q s samp "
    "small span strike strong sub sup time tt u var wbr "
    "math mfenced mfrac mi mn mo mover mroot mrow ms msqrt mstyle msub msubsup msup mtext munder munderover semantics".split())
VOID = frozenset("area base col embed hr link meta param source track".split())
# Elements whose content is no text of the page.
HIDDEN = frozenset("head script style template iframe svg select textarea button object canvas annotation".split())
# Of these, the ones whose content is no markup: without an end tag they reach to the end of the page.
RAW_TEXT = frozenset("script style textarea".split())
# Start tags that end an open element of the same kind.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# These stay open when one of the elements above starts inside them.
SCOPES = frozenset("ul ol dl table body html div section article main aside nav header footer form".split())

TAG_GROUPS = ("p", "h1 h2 h3 h4 h5 h6", "div", "ul ol dl menu", "li dt dd", "table tbody thead tr td th",
              "article main", "nav", "header", "footer", "aside", "section", "form fieldset",
              "blockquote pre figure figcaption")
ATTRIBUTE_WORDS = (
    "article content post main entry body text story",
    "nav menu breadcrumb breadcrumbs pagination pager tabs topbar navbar",
    "ad ads advert advertisement sponsor sponsored promo banner",
    "comment comments reply replies discussion respond",
    "footer header masthead copyright colophon",
    "sidebar aside related widget recommended trending popular",
    "cookie consent notice alert popup modal newsletter subscribe signup login search form",
    "share social meta tags author byline",
)
_TAG_GROUP = {tag: i for i, tags in enumerate(TAG_GROUPS) for tag in tags.split()}
_WORD_GROUP = {word: i for i, words in enumerate(ATTRIBUTE_WORDS) for word in words.split()}

# What follows a tag's name.  Quotes count only where a value starts, so a stray one hides nothing.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+"""
_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})>", re.DOTALL)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_SPLIT = re.compile(r"[^a-z]+")
_SPACE = re.compile(r"\s+")


@dataclass
class Node:
    """A block element; ``blocks`` are its own texts with their place in page order."""

    tag: str
    parent: Node | None
    depth: int
    attributes: str = ""
    children: list[Node] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)
    tags: int = 0
    link_chars: int = 0
    chars: int = 0  # of the whole subtree, once measured


def _ends(source: str, tag: str) -> dict[int, int]:
    """Where the content of each closed ``tag`` element starts and where its end tag ends."""
    ends, open_ = {}, []
    skipped = rf"<!--.*?(?:-->|\Z)|<({'|'.join(sorted(RAW_TEXT))})\b.*?(?:</\1\s*>|\Z)"
    tags = rf"<(/?){re.escape(tag)}(?=[\s/>]){_ATTRIBUTES}>"
    for match in re.finditer(f"{skipped}|{tags}", source[:source.rfind(">") + 1], re.IGNORECASE | re.DOTALL):
        if match[2] is None:
            continue
        if not match[2]:
            if not match[0].endswith("/>"):
                open_.append(match.end())
        elif open_:
            ends[open_.pop()] = match.end()
    return ends


def parse_page(source: str) -> Node:
    """The tree of a page's block elements, whatever its markup leaves unclosed."""
    root = node = Node("html", None, 0)
    text: list[str] = []
    state = {"order": 0, "link": 0}
    closed: dict[str, dict[int, int]] = {}

    def flush() -> None:
        joined = _SPACE.sub(" ", html.unescape("".join(text))).strip()
        if joined:
            node.blocks.append((state["order"], joined))
            state["order"] += 1
        text.clear()

    position = 0
    # No tag ends behind the last ">", however many start there.
    last = source.rfind(">") if "<!--" not in source[source.rfind(">") + 1:] else len(source)
    while position <= last and (match := _TOKEN.search(source, position)):
        piece = source[position:match.start()]
        text.append(piece)
        if state["link"]:
            node.link_chars += len(piece.strip())
        position = match.end()
        if match[2] is None:
            continue
        closing, tag = match[1], match[2].lower()
        if tag in HIDDEN:
            if not closing and not match[3].endswith("/"):
                if tag == "head" or tag in RAW_TEXT:
                    end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(source, position)
                    if tag == "head":  # an unclosed head ends where the body starts
                        end = end or re.compile(r"(?=<body)", re.IGNORECASE).search(source, position)
                    if end or tag != "head":
                        position = end.end() if end else len(source)
                else:  # what follows an unclosed one may be the article, so only its start tag goes
                    if tag not in closed:
                        closed[tag] = _ends(source, tag)
                    position = closed[tag].get(position, position)
            continue
        if tag in INLINE:
            node.tags += 1
            if tag == "a":
                state["link"] = not closing
            elif tag == "br":
                text.append(" ")
            continue
        flush()
        state["link"] = 0
        if tag in VOID or tag in ("html", "body"):
            continue
        if closing:
            open_ = node
            while open_ is not root and open_.tag != tag:
                open_ = open_.parent
            if open_ is not root:
                node = open_.parent
            continue
        if tag in SELF_CLOSING or node.tag == "p":
            ends, open_ = SELF_CLOSING.get(tag, set()) | {"p"}, node
            while open_ is not root and open_.tag not in SCOPES:
                if open_.tag in ends:
                    node = open_.parent
                open_ = open_.parent
        child = Node(tag, node, node.depth + 1, match[3])
        node.children.append(child)
        node = child
    text.append(source[position:])
    flush()
    return root


def in_order(root: Node) -> list[Node]:
    """All nodes, parents before children; long chains of nesting do no harm."""
    nodes = [root]
    for node in nodes:
        nodes.extend(node.children)
    return nodes


def features(root: Node) -> tuple[list[Node], list[list[float]]]:
    """Every node with its numbers: subtree density, tag and attribute words, depth, and siblings."""
    nodes = in_order(root)
    sums = {}
    for node in reversed(nodes):
        own = [sum(len(t) for _, t in node.blocks), node.link_chars, node.tags + len(node.children),
               sum(t.count(",") + t.count(".") for _, t in node.blocks), len(node.blocks)]
        for child in node.children:
            own = [a + b for a, b in zip(own, sums[id(child)])]
        sums[id(node)] = own
        node.chars = own[0]
    rows, inherited = [], {}
    for node in nodes:
        chars, links, tags, stops, blocks = sums[id(node)]
        groups = [0.0] * len(TAG_GROUPS)
        if node.tag in _TAG_GROUP:
            groups[_TAG_GROUP[node.tag]] = 1.0
        names = [0.0] * len(ATTRIBUTE_WORDS)
        for found in _NAMES.finditer(node.attributes) if "=" in node.attributes else ():
            for word in _SPLIT.split((found[1] or found[2] or found[3] or "").lower()):
                if word in _WORD_GROUP:
                    names[_WORD_GROUP[word]] = 1.0
        above = inherited[id(node.parent)] if node.parent else [0.0] * (len(groups) + len(names))
        inherited[id(node)] = [max(a, b) for a, b in zip(above, groups + names)]
        parent = node.parent or node
        siblings = parent.children or [node]
        rows.append([
            log1p(chars), links / (chars + 1), tags / (chars + 1), stops / (chars + 1), log1p(chars / (blocks or 1)),
            float(node.depth), log1p(len(siblings)), chars / (parent.chars + 1),
            log1p(parent.chars / len(siblings)), *groups, *names, *above])
    return nodes, rows
