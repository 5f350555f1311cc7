"""A lenient HTML parser that builds a tree of block elements in linear time, even for malformed pages."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|textarea|noscript|template)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")

# HTML elements grouped by their role in text extraction. All others are treated as inline formatting.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre li dt dd caption figcaption summary address".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "article aside blockquote br center details dialog div dl fieldset figure footer form header hgroup hr main menu "
    "nav ol section table tbody td tfoot th thead tr ul".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe object select svg title video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# For elements with an optional end tag: (open tags that a new one implicitly closes, tags that limit the scope).
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}


@dataclass(eq=False)
class Node:
    """An element or, if ``tag`` is empty, the ``text`` between block tags. ``parent`` indexes the node list."""

    parent: int
    tag: str
    attributes: dict[str, str]
    hidden: bool = False
    text: str = ""
    link_chars: int = 0
    links: int = 0


class TreeBuilder:
    """Collects nodes in document order, so each subtree is a contiguous slice. Node 0 is the body."""

    def __init__(self) -> None:
        self.nodes = [Node(-1, "body", {})]
        self.path = [0]
        self.open_depths: dict[str, list[int]] = defaultdict(list)
        self.pieces: list[str] = []
        self.in_link = False
        self.link_chars = 0
        self.links = 0

    def add_text(self, text: str) -> None:
        self.pieces.append(text)
        if self.in_link:
            self.link_chars += len(" ".join(text.split()))

    def start(self, tag: str, raw_attributes: str) -> None:
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        if tag in VOID_TAGS or (tag in IGNORED_TAGS and raw_attributes.endswith("/")):
            if tag in BLOCK_TAGS:
                self.end_stretch()
                self.nodes.append(Node(self.path[-1], tag, {}))
        elif tag == "a":
            self.in_link = "href" in attributes
            self.links += self.in_link
        elif tag not in ("html", "body") and (
            tag in BLOCK_TAGS or self.open_depths[tag] or _is_hidden(tag, attributes)
        ):
            self.end_stretch()
            if tag in BLOCK_TAGS:
                self._end_implied_by(tag)
            self.open_depths[tag].append(len(self.path))
            self.nodes.append(
                Node(self.path[-1], tag, attributes, _is_hidden(tag, attributes))
            )
            self.path.append(len(self.nodes) - 1)

    def end(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif depth := self._depth(HEADING_TAGS if tag in HEADING_TAGS else (tag,)):
            self._leave(depth)
        elif tag in BLOCK_TAGS:
            self.add_text(" ")

    def end_stretch(self) -> None:
        if text := "".join(self.pieces):
            self.nodes.append(
                Node(self.path[-1], "", {}, False, text, self.link_chars, self.links)
            )
            self.link_chars = self.links = 0
        self.pieces.clear()

    def _end_implied_by(self, tag: str) -> None:
        for tags_to_close, scope_tags in (
            (("p",), ()),
            IMPLIED_END_TAGS.get(tag, ((), ())),
        ):
            if (depth := self._depth(tags_to_close)) > self._depth(scope_tags):
                self._leave(depth)

    def _depth(self, tags) -> int:
        return max(
            [self.open_depths[tag][-1] for tag in tags if self.open_depths[tag]],
            default=0,
        )

    def _leave(self, depth: int) -> None:
        self.end_stretch()
        self.in_link = False
        while len(self.path) > depth:
            self.open_depths[self.nodes[self.path.pop()].tag].pop()


def parse_html(html: str) -> list[Node]:
    """Parse a page into block elements, hidden elements and text nodes, decoding character references."""
    builder, pos = TreeBuilder(), 0
    for markup in MARKUP_PATTERN.finditer(html):
        if markup.start() > pos:
            builder.add_text(_decode_entities(html[pos : markup.start()]))
        pos = markup.end()
        if markup["closing"]:
            builder.end(markup["tag"].lower())
        elif markup["tag"]:
            builder.start(markup["tag"].lower(), markup["attributes"])
    builder.add_text(_decode_entities(html[pos:]))
    builder.end_stretch()
    return builder.nodes


def _decode_entities(text: str) -> str:
    # int() rejects numbers with thousands of digits, so truncate to eight. Anything longer is out of range anyway.
    return unescape(
        re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text) if "&#" in text else text
    )


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    return (
        tag in IGNORED_TAGS
        or "hidden" in attributes
        or "display:none" in attributes.get("style", "").replace(" ", "")
    )
