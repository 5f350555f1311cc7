"""Extract the main content of HTML pages using composite text density.

Implements Sun, Song and Liao, "DOM based content extraction via text density" (SIGIR 2011).
Text in elements marked as boilerplate (menus, ads, etc.) is counted as link text and is
excluded from the output.
"""

import math
import re
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from registry_mart.llm.dom import (
    BLOCK_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Node,
    parse_html,
)
from registry_mart.llm.frames import map_texts

# Tags and class, id or role keywords that identify boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disqus footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
# Classes such as "has-sidebar" or "tag-cookies" describe an element but do not identify it as boilerplate.
DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*"
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# An unmarked list is treated as a menu if both its link count and its link text ratio reach these thresholds.
LIST_TAGS = ("ul", "ol")
MIN_MENU_LINKS = 3
MIN_MENU_LINK_SHARE = 0.9

# Thresholds, relative to the densest subtree, for including another subtree in the main content.
MIN_DENSITY_RATIO = 0.5
MIN_DENSITY_SUM_RATIO = 0.25


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main content of each full ``html`` page, with whitespace collapsed and blocks space-separated.

    Null or empty pages, and pages with no main content, yield an empty string. Density ties go to the first
    subtree. Rows are parsed independently, regardless of other columns; an existing ``text`` column is overwritten.
    Duplicate rows get the same text. Empty input returns an empty DataFrame.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [PageDensity(html).article() for html in html_batch.to_pylist()],
            pa.string(),
        )

    return pages.withColumn("text", map_texts(extract_batch, "string", "html"))


class PageDensity:
    """Text density of each DOM node. Nodes are indexed in document order; the subtree of ``n`` ends at ``ends[n]``."""

    def __init__(self, html: str) -> None:
        self.nodes = nodes = parse_html(html)
        self.children: list[list[int]] = [[] for _ in nodes]
        for idx, node in enumerate(nodes[1:], 1):
            self.children[node.parent].append(idx)
        self.ends = [
            idx + size for idx, size in enumerate(self._totals([1] * len(nodes)))
        ]

        node_chars = [len(" ".join(node.text.split())) for node in nodes]
        self.chars = self._totals(node_chars)
        link_counts = self._totals([node.links for node in nodes])
        tag_counts = self._totals([bool(node.tag) + node.links for node in nodes])
        self.surrounding = is_boilerplate = self._surrounding(link_counts)
        link_chars = self._totals(
            [
                n if excluded else node.link_chars
                for node, n, excluded in zip(nodes, node_chars, is_boilerplate)
            ]
        )
        self.prose = [
            chars - num_link_chars
            for chars, num_link_chars in zip(self.chars, link_chars)
        ]

        link_ratio = link_chars[0] / max(self.chars[0], 1)
        self.density = [
            composite_density(*counts, link_ratio)
            for counts in zip(self.chars, link_chars, tag_counts, link_counts)
        ]
        self.sums = [
            sum(
                self.density[child] for child in children if not self.surrounding[child]
            )
            for children in self.children
        ]

    def article(self) -> str:
        parts, visited_end = [], 0
        for root in sorted(self._content()):
            for idx in range(max(root, visited_end), self.ends[root]):
                node = self.nodes[idx]
                if idx == root or node.tag in BLOCK_TAGS or self._follows_block(idx):
                    parts.append(" ")
                if not self.surrounding[idx]:
                    parts.append(node.text)
            visited_end = max(visited_end, self.ends[root])
        return " ".join("".join(parts).split())

    def _content(self) -> set[int]:
        """Expand the subtree with the highest density sum to its ``<article>``, or else add continuations above the threshold."""
        densest = self._densest_subtrees()
        path = self._path_up(densest[0])
        if articles := [idx for idx in path if self.nodes[idx].tag == "article"]:
            return {articles[0]}
        best_idx = path[0]
        threshold = min(self.density[idx] for idx in path)
        if self.prose[best_idx] <= 0:
            return set()

        content_roots, stack = {best_idx}, [0]
        while stack:
            idx = stack.pop()
            if self.density[idx] >= threshold:
                stack += self.children[idx]
                if self._continues(densest[idx], best_idx):
                    content_roots.add(densest[idx])
        for child, parent in pairwise(path):
            content_roots.update(self._loose_blocks(parent, child))
        return content_roots

    def _densest_subtrees(self) -> list[int]:
        """Return, for each node, the container in its subtree with the highest sum of child densities."""
        density_sums = [
            0.0 if node.tag in PARAGRAPH_TAGS else total
            for node, total in zip(self.nodes, self.sums)
        ]
        densest = list(range(len(density_sums)))
        for idx in range(len(density_sums) - 1, 0, -1):
            parent = self.nodes[idx].parent
            densest[parent] = min(
                densest[parent],
                densest[idx],
                key=lambda candidate: (-density_sums[candidate], candidate),
            )
        return densest

    def _continues(self, idx: int, best_idx: int) -> bool:
        node = self.nodes[idx]
        best_node = self.nodes[best_idx]
        if node.tag in PARAGRAPH_TAGS or idx <= best_idx < self.ends[idx]:
            return False
        css_class = node.attributes.get("class")
        if (css_class or node.tag == "section") and (node.tag, css_class) == (
            best_node.tag,
            best_node.attributes.get("class"),
        ):
            return True
        is_dense = self.density[idx] >= MIN_DENSITY_RATIO * self.density[best_idx]
        return (
            is_dense and self.sums[idx] >= MIN_DENSITY_SUM_RATIO * self.sums[best_idx]
        )

    def _loose_blocks(self, parent: int, content_idx: int) -> list[int]:
        """Return sibling headings that precede the content, plus sibling paragraphs unless the parent is the body."""

        def is_content_block(idx: int) -> bool:
            tag = self.nodes[idx].tag
            return (tag in HEADING_TAGS and idx < content_idx) or (
                parent > 0 and (tag in PARAGRAPH_TAGS or tag == "blockquote")
            )

        return [
            idx
            for idx in self.children[parent]
            if is_content_block(idx) and 2 * self.prose[idx] > self.chars[idx]
        ]

    def _surrounding(self, link_counts: list[int]) -> list[bool]:
        """Flag hidden nodes, menus and marked boilerplate. Markers on a wrapper of the main content are ignored."""
        link_chars = self._totals([node.link_chars for node in self.nodes])
        markers = [_find_boilerplate_markers(node) for node in self.nodes]
        main_tag_counts = self._totals(
            [node.tag in ("h1", "main") for node in self.nodes]
        )
        is_boilerplate, in_article = [False], [False]
        for idx, node in enumerate(self.nodes[1:], 1):
            in_article.append(
                in_article[node.parent] or node.tag in ("article", "main")
            )
            node_markers = (
                markers[idx] - {"header"} if in_article[node.parent] else markers[idx]
            )
            is_wrapper = main_tag_counts[idx] and 2 * self.chars[idx] > self.chars[0]
            is_menu = (
                node.tag in LIST_TAGS
                and link_counts[idx] >= MIN_MENU_LINKS
                and link_chars[idx] >= MIN_MENU_LINK_SHARE * self.chars[idx]
            )
            is_boilerplate.append(
                is_boilerplate[node.parent]
                or node.hidden
                or bool((node_markers or is_menu) and not is_wrapper)
            )
        return is_boilerplate

    def _follows_block(self, idx: int) -> bool:
        """Return whether a block element closes between the previous node and this one."""
        closed_idx = idx - 1
        while (
            closed_idx != self.nodes[idx].parent
            and self.nodes[closed_idx].tag not in BLOCK_TAGS
        ):
            closed_idx = self.nodes[closed_idx].parent
        return closed_idx != self.nodes[idx].parent

    def _path_up(self, idx: int) -> list[int]:
        path = [idx]
        while path[-1]:
            path.append(self.nodes[path[-1]].parent)
        return path

    def _totals(self, values: list) -> list[int]:
        totals = list(values)
        for idx in range(len(totals) - 1, 0, -1):
            totals[self.nodes[idx].parent] += totals[idx]
        return totals


def composite_density(
    chars: int, link_chars: int, num_tags: int, num_links: int, page_link_ratio: float
) -> float:
    """Return characters per tag, scaled by the node's link rarity relative to the page. Zero divisors are treated as 1."""
    if chars <= link_chars:
        return 0.0
    link_weight = (
        chars * max(link_chars, 1) / (chars - link_chars) + page_link_ratio * chars
    )
    link_rarity = chars / max(link_chars, 1) * max(num_tags, 1) / max(num_links, 1)
    return (
        chars
        / max(num_tags, 1)
        * math.log(1 + link_rarity, math.log(link_weight + math.e))
    )


def _find_boilerplate_markers(node: Node) -> frozenset[str]:
    attr_text = (
        " ".join(node.attributes.get(name, "") for name in ("class", "id", "role"))
        if node.attributes
        else ""
    )
    words = (
        NAME_WORD_PATTERN.findall(DESCRIPTIVE_CLASS_PATTERN.sub("", attr_text))
        if attr_text
        else ()
    )
    return BOILERPLATE_NAMES.intersection(map(str.lower, words)) | BOILERPLATE_TAGS & {
        node.tag
    }
