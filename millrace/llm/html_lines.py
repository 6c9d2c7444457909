"""Parse HTML into lines of text with tag counts, using the standard library's parser."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML elements grouped by their role in a page.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
CONTAINER_TAGS = BOILERPLATE_TAGS | frozenset(
    "article body center div html main section td".split()
)
BLOCK_TAGS = (CONTAINER_TAGS | HEADING_TAGS).union(
    """address blockquote br caption dd details dl dt fieldset figcaption figure hgroup hr li ol p
    pre summary table tbody tfoot th thead tr ul""".split()
)
SKIPPED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Maps a start tag to the open elements it implicitly closes, where HTML makes end tags optional.
IMPLIED_END_TAGS = {
    "a": {"a"},
    "body": {"head"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or ARIA role that mark an element as boilerplate.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply search share sharing sidebar signup social
    sponsor sponsored subscribe toolbar widget""".split()
)
HEADER_WORDS = frozenset({"banner", "header", "masthead"})

# Class names such as "has-sidebar" or "tag-cookies" describe layout or topic, not boilerplate.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<![a-z])(?:category|has|no|tag|with)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Truncate to eight digits: that already exceeds Unicode, and thousands would make ``int`` raise.
_NUMERIC_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Block:
    """A block element. ``marks`` holds the boilerplate markers found in its tag and attributes."""

    tag: str
    parent: "Block | None" = None
    classes: str = ""
    marks: frozenset[str] = frozenset()


@dataclass(eq=False)
class Line:
    """The text between two block boundaries, with the tag count since the previous line."""

    text: str
    block: Block
    tags: int
    links: int
    linked_chars: int


def _get_boilerplate_markers(
    tag: str, attributes: dict[str, str | None]
) -> frozenset[str]:
    markers = BOILERPLATE_TAGS & {tag}
    if not attributes or tag in HEADING_TAGS or tag in ("html", "body", "main"):
        return markers
    names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    words = _NAME_WORD_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", names))
    return markers | BOILERPLATE_WORDS.intersection(map(str.lower, words))


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )


class HtmlLineParser(HTMLParser):
    """A single-pass, non-recursive parser for one page that tolerates malformed HTML.

    Attributes:
        blocks: a synthetic root block, followed by all block elements in document order.
        lines: the visible, non-empty lines of text.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks = [Block("html")]
        self.lines: list[Line] = []
        # Per open element: its tag, the block its text belongs to, and whether to skip that text.
        self._stack = [("", self.blocks[0], False)]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._tags = self._links = self._linked_chars = 0
        self.feed(_NUMERIC_REFERENCE_PATTERN.sub(r"&#\1", html))
        # Trailing unparsed input is either a truncated tag or comment, or text. Flush only text.
        if not re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.close()
        self._end_line()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self._end_line()
        self._tags += 1
        if tag in VOID_TAGS:
            return
        if (
            is_block
            and self._stack[-1][1].tag == "p"
            and self._stack[-1][0] not in SKIPPED_TAGS
        ):
            self._close("p")
        while self._stack[-1][0] in IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._stack[-1][0])
        attributes = dict(attrs)
        _, block, skip_text = self._stack[-1]
        skip_text = skip_text or tag in SKIPPED_TAGS or _is_hidden(attributes)
        if is_block:
            block = Block(
                tag,
                block,
                attributes.get("class") or "",
                _get_boilerplate_markers(tag, attributes),
            )
            self.blocks.append(block)
        elif "class" in attributes and not (self._open["pre"] or self._open["code"]):
            skip_text = skip_text or bool(_get_boilerplate_markers(tag, attributes))
        self._links += tag == "a"
        self._stack.append((tag, block, skip_text))
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
        self._tags += 1
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1][2]:
            self._pieces.append(data)
            if self._open["a"]:
                self._linked_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            if self._stack[-1][0] in BLOCK_TAGS:
                self._end_line()
            closed_tag = self._stack.pop()[0]
            self._open[closed_tag] -= 1

    def _end_line(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            block = self._stack[-1][1]
            self.lines.append(
                Line(text, block, self._tags, self._links, self._linked_chars)
            )
            self._tags = 0
        self._pieces, self._links, self._linked_chars = [], 0, 0
