"""Extract the main text of web pages using text-to-tag ratios.

Based on Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios" (2010). Lines are split
as a browser would render them, so minified pages work too. Per-line ratios are smoothed with a
Gaussian kernel, and k-means clustering (k=2) gives the threshold above which lines are content.
Those regions are then expanded to their enclosing element, to include the headings and short
paragraphs at their edges.
"""

from collections import Counter
from collections.abc import Iterable
from functools import cached_property
from itertools import compress, dropwhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from millrace.llm.batches import map_texts
from millrace.llm.html_lines import (
    CONTAINER_TAGS,
    HEADER_WORDS,
    HEADING_TAGS,
    Block,
    Line,
    HtmlLineParser,
)

# Lines above this link density are treated as menus when several links appear together.
MENU_LINK_DENSITY = 0.6
# Score multiplier for the container of the text that follows the page title.
TITLE_BONUS = 3


def extract_main_text(html: Column | str, sigma: float = 1.0) -> Column:
    """Extract each page's article as a single line, with boilerplate and markup removed.

    Character references are decoded, whitespace is collapsed, and blocks are joined by a space.
    A null, empty or boilerplate-only page yields ''. Pages of any length or depth are parsed in
    full. Rows are processed independently, so duplicate rows and other columns have no effect.

    Args:
        sigma: the standard deviation of the Gaussian kernel, in lines.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_article(page, sigma) for page in pages.to_pylist()], pa.string()
        )

    return map_texts(html, extract_batch, "string")


def gaussian_smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of ``ratios``."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    weights = np.convolve(np.ones(len(ratios)), kernel)
    return (np.convolve(ratios, kernel) / weights)[radius:-radius]


def find_cluster_threshold(values: np.ndarray) -> float:
    """Split into two clusters of minimal variance and return the upper cluster's lowest value."""
    sorted_values = np.sort(values)
    if len(sorted_values) < 2:
        return sorted_values[0]
    n_below = np.arange(1, len(sorted_values))
    centered_cumsum = np.cumsum(sorted_values - sorted_values.mean())[:-1]
    return sorted_values[1 + np.argmax(centered_cumsum**2 / (n_below * n_below[::-1]))]


def _extract_article(html: str, sigma: float) -> str:
    page = HtmlLineParser(html)
    is_candidate = _non_boilerplate_mask(page) & ~_menu_mask(page.lines)
    if not is_candidate.any():
        return ""
    ratios = [
        max(len(line.text) - line.linked_chars, 1) / max(line.tags, 1)
        for line in page.lines
    ]
    # Use a log scale so that one very long paragraph does not form its own cluster.
    density = np.log1p(gaussian_smooth(ratios * is_candidate, sigma))
    is_dense = is_candidate & (
        density >= min(find_cluster_threshold(density), density[is_candidate].max())
    )
    lines = list(compress(page.lines, is_candidate))
    return " ".join(
        line.text
        for line in _expand_to_container(page, lines, compress(page.lines, is_dense))
    )


def _non_boilerplate_mask(page: HtmlLineParser) -> np.ndarray:
    """Return a mask of the lines outside boilerplate elements such as menus, ads and comments.

    Elements that wrap ``main`` or a titled article are treated as layout, whatever their markers.
    An article's own header is boilerplate except for its headings.
    """
    title_ancestors, layout_blocks = set(), set()
    for block in reversed(page.blocks):
        if block.tag == "h1" or block in title_ancestors:
            title_ancestors.add(block.parent)
        is_titled_body = block.tag in ("article", "form") and block in title_ancestors
        if block.tag == "main" or is_titled_body or block in layout_blocks:
            layout_blocks.update((block, block.parent))
    in_article = set()
    in_article_header = set()
    in_boilerplate = set()
    for block in page.blocks:
        markers = frozenset() if block in layout_blocks else block.marks
        if block.tag in ("article", "main") or block.parent in in_article:
            in_article.add(block)
        is_article_header = (
            markers
            and markers <= HEADER_WORDS
            and block in in_article
            and block in title_ancestors
        )
        if block.parent in in_boilerplate or (markers and not is_article_header):
            in_boilerplate.add(block)
        elif is_article_header or block.parent in in_article_header:
            in_article_header.add(block)
    in_boilerplate.update(
        block for block in in_article_header if block.tag not in HEADING_TAGS
    )
    return np.array([line.block not in in_boilerplate for line in page.lines], bool)


def _menu_mask(lines: list[Line]) -> np.ndarray:
    """Return a mask of link-dense lines that have several links or adjoin another such line."""
    link_counts = np.zeros(len(lines) + 2, int)
    for i, line in enumerate(lines, 1):
        if (
            line.linked_chars > MENU_LINK_DENSITY * len(line.text)
            and line.block.tag not in HEADING_TAGS
        ):
            link_counts[i] = line.links
    return (link_counts[1:-1] > 0) & (
        link_counts[:-2] + link_counts[1:-1] + link_counts[2:] > 1
    )


class _DensityTree:
    """The distribution of dense text over a page's block tree.

    Attributes:
        kind: a path id shared by blocks with the same tags and classes up to the root.
        weight: the number of characters of dense text in each block's subtree.
        home: each block's nearest enclosing ``article`` or container with more than one line.
    """

    def __init__(self, page: HtmlLineParser, dense_lines: list[Line]):
        root, *descendants = self.blocks = page.blocks
        self.weight = Counter()
        n_lines = Counter(line.block for line in page.lines)
        for line in dense_lines:
            self.weight[line.block] += len(line.text)
        for block in reversed(descendants):
            self.weight[block.parent] += self.weight[block]
            n_lines[block.parent] += n_lines[block]
        self.kind = {root: -1}
        self.home = {root: root}
        path_ids = {}
        for block in descendants:
            path = (self.kind[block.parent], block.tag, block.classes)
            self.kind[block] = path_ids.setdefault(path, len(path_ids))
            is_container = block.tag == "article" or (
                block.tag in CONTAINER_TAGS and n_lines[block] > 1
            )
            self.home[block] = block if is_container else self.home[block.parent]

    def pieces(self, main: Block, container_chars: Counter) -> set[Block]:
        """Return the content roots for the main container.

        These are its enclosing ``article`` if there is one, or else the container and similar
        blocks.
        """
        ancestor = main
        while ancestor.parent and ancestor.tag != "article":
            ancestor = ancestor.parent
        if ancestor.tag == "article":
            return {ancestor}
        while (
            main.parent
            and main.parent.tag not in ("body", "html")
            and container_chars[main.parent]
        ):
            main = main.parent
        if not (main.classes or main.tag == "section"):
            return {main}
        return {
            b for b in self.blocks if self.kind[b] == self.kind[main] and self.weight[b]
        }

    def parts(self, content_roots: set[Block]) -> dict[Block, Block]:
        """Map each block under a content root to the root's direct child that contains it.

        Roots and their direct children map to themselves.
        """
        sections = {}
        for block in self.blocks:
            if block in content_roots or block.parent in content_roots:
                sections[block] = block
            elif block.parent in sections:
                sections[block] = sections[block.parent]
        return sections

    def is_box(self, block: Block) -> bool:
        """Return whether this is a container whose path id has under half its parent's weight."""
        if block.tag not in ("div", "center") or block.parent.tag == "article":
            return False
        return 2 * self._kind_weight[self.kind[block]] < self.weight[block.parent]

    @cached_property
    def _kind_weight(self) -> Counter:
        totals = Counter()
        for block in self.blocks:
            totals[self.kind[block]] += self.weight[block]
        return totals


def _expand_to_container(
    page: HtmlLineParser, lines: list[Line], selected: Iterable[Line]
) -> list[Line]:
    """Return the title and the lines of the container with the most dense text.

    Minor nested containers at the start and end are trimmed.
    """
    dense_lines = list(selected)
    tree = _DensityTree(page, dense_lines)
    container_chars = Counter()
    body_lines = {
        line for line in dense_lines if line.block.tag not in HEADING_TAGS
    } or set(dense_lines)
    for line in filter(body_lines.__contains__, dense_lines):
        container_chars[tree.home[line.block]] += len(line.text)
    lines_from_title = dropwhile(lambda line: line.block.tag != "h1", lines)
    lead_container = next(
        (tree.home[line.block] for line in lines_from_title if line in body_lines), None
    )
    main = max(
        container_chars,
        key=lambda b: container_chars[b] * (TITLE_BONUS if b is lead_container else 1),
    )
    content_roots = tree.pieces(main, container_chars)
    sections = tree.parts(content_roots)
    core_blocks = {
        block
        for block, section in sections.items()
        if section in content_roots or not tree.is_box(section)
    }
    core_blocks.update(
        block
        for block in sections
        if tree.home[block] is main and main not in content_roots
    )
    core_indices = [i for i, line in enumerate(lines) if line.block in core_blocks]
    first, last = (
        (core_indices[0], core_indices[-1]) if core_indices else (0, len(lines))
    )
    content_lines = [line for line in lines[first : last + 1] if line.block in sections]
    if not any(line.block.tag == "h1" for line in content_lines):
        content_lines[:0] = [line for line in lines[:first] if line.block.tag == "h1"][
            -1:
        ]
    return content_lines
