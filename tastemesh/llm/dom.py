"""Parse HTML into a region tree and text blocks in linear time, handling malformed markup roughly as browsers do."""

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML elements grouped by their role in page layout.
LAYOUT_TAGS = set(
    """address article aside center details dialog div fieldset figure footer form header main menu nav section
    table td""".split()
)
TEXT_BLOCK_TAGS = set(
    "blockquote caption dd dl dt figcaption h1 h2 h3 h4 h5 h6 legend li ol p pre summary th tr ul".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
# Elements implicitly closed by each start tag, innermost first. Any block-level tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": ["li"],
    "dd": ["dd", "dt"],
    "dt": ["dd", "dt"],
    "td": ["td", "th"],
    "th": ["td", "th"],
    "tr": ["td", "th", "tr"],
}

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply share
    sidebar social sponsor sponsored subscribe""".split()
)
ARTICLE_KEYWORDS = set("article content entry post story".split())
# Markup hints for a region: none, main content, definite boilerplate, likely boilerplate.
PLAIN, LANDMARK, FURNITURE, SUSPECT = range(4)

MAX_ORDINAL = 8
TAG_BODY_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
MARKUP_PATTERN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
        | (?P<raw>iframe|noscript|script|style|textarea|title)(?=[\s/>]){TAG_BODY_PATTERN}.*?(?:</(?P=raw)\b[^>]*>?|\Z)
        | (?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>{TAG_BODY_PATTERN})>?
        | [!?][^>]*>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Region(NamedTuple):
    """A layout element, or a text element with a class or id. Region 0 is the root, and parents precede children.

    node: hash of the host and element path, used to merge matching regions across pages.
    style: hash of the sequence of block-level children.
    is_part: whether the region is one of several similar siblings, such as the sections of an article.
    """

    node: int
    parent: int
    style: int
    mark: int
    is_part: bool = False


class Block(NamedTuple):
    """A run of text between block boundaries. `plain_chars` counts its non-link characters."""

    region: int
    text: str
    plain_chars: int
    is_title: bool


class _Element(NamedTuple):
    """An open element and the state its children inherit. `block` is the depth of the innermost block-level element."""

    name: str
    region: int
    block: int
    unseen: bool


def stable_hash(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


def parse(html: str, site_hash: int) -> tuple[list[Region], list[Block]]:
    """Parse HTML into regions and visible text blocks in document order, decoding entities and collapsing whitespace."""
    builder, pos = _PageBuilder(site_hash), 0
    for match in MARKUP_PATTERN.finditer(html):
        if match.start() > pos:
            builder.text(html[pos : match.start()])
        pos = match.end()
        _, is_end_tag, tag, raw_attrs = match.groups()
        if tag and is_end_tag:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), raw_attrs)
    builder.text(html[pos:])
    return builder.finish()


class _PageBuilder:
    def __init__(self, site_hash: int):
        self._regions = [Region(site_hash, -1, 0, PLAIN)]
        self._children: dict[int, list[str]] = defaultdict(list)
        self._siblings: dict[tuple[int, str], list[int]] = defaultdict(list)
        self._with_prose: set[int] = set()
        self._open = [_Element("", 0, 0, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._blocks: list[Block] = []
        self._texts: list[str] = []
        self._link_chars = 0

    def text(self, text: str) -> None:
        if not self._open[-1].unseen:
            self._texts.append(unescape(text))
            if self._depths["a"]:
                self._link_chars += len(self._texts[-1])

    def start(self, tag: str, raw_attrs: str) -> None:
        is_block = tag in LAYOUT_TAGS or tag in TEXT_BLOCK_TAGS
        if is_block or tag in ("br", "hr"):
            self._end_block()
        if (
            tag in VOID_TAGS
            or tag in ("html", "head", "body")
            or (raw_attrs.endswith("/") and tag in IGNORED_TAGS)
        ):
            return
        if is_block:
            for tag_to_close in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                if self._open[self._open[-1].block].name == tag_to_close:
                    self._close_to(self._open[-1].block)

        attrs = (
            {
                key.lower(): value.strip("\"'")
                for key, value in ATTRIBUTE_PATTERN.findall(raw_attrs)
            }
            if raw_attrs
            else {}
        )
        _, region, block_depth, is_hidden = self._open[-1]
        is_hidden |= (
            tag in IGNORED_TAGS
            or "hidden" in attrs
            or bool(HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
        )
        if is_block:
            region = self._enter(region, tag, attrs)
            block_depth = len(self._open)
        if tag != "a" or "href" in attrs:
            self._depths[tag].append(len(self._open))
            self._open.append(_Element(tag, region, block_depth, is_hidden))

    def end(self, tag: str) -> None:
        is_block = tag in LAYOUT_TAGS or tag in TEXT_BLOCK_TAGS
        if is_block:
            self._end_block()
        if (depths := self._depths[tag]) and (
            is_block or depths[-1] > self._open[-1].block or tag in IGNORED_TAGS
        ):
            self._close_to(depths[-1])

    def finish(self) -> tuple[list[Region], list[Block]]:
        self._flush()
        sibling_groups = (
            group
            for (_, label), group in self._siblings.items()
            if len(group) > 1 and label not in ("div", "td")
        )
        part_indices = set().union(*sibling_groups)
        return [
            region._replace(
                style=stable_hash(" ".join(self._children[index])),
                is_part=index in part_indices,
            )
            for index, region in enumerate(self._regions)
        ], self._blocks

    def _enter(self, parent: int, tag: str, attrs: dict[str, str]) -> int:
        """Assign a region to a new block-level element. Ignores digits in classes and ids, often page-specific."""
        id_and_class = f"{attrs.get('id', '')} {attrs.get('class', '')}"
        keywords = (
            {word.lower() for word in NAME_WORD_PATTERN.findall(id_and_class)}
            if attrs
            else set()
        )
        label = ".".join([tag, *sorted(keywords)])
        self._children[parent].append(label)
        if tag in ("p", "h1"):
            self._with_prose.add(parent)
        # Treat a table within prose as a data table rather than a layout table.
        is_text = tag not in LAYOUT_TAGS or (
            tag in ("figure", "table", "td") and parent in self._with_prose
        )
        if is_text and not keywords and "role" not in attrs:
            return parent
        if tag in LAYOUT_TAGS:
            (siblings := self._siblings[parent, label]).append(len(self._regions))
            label += str(min(len(siblings), MAX_ORDINAL))
        mark = self._mark(tag, attrs.get("role", "").lower(), keywords)
        self._regions.append(
            Region(stable_hash(label, self._regions[parent].node), parent, 0, mark)
        )
        return len(self._regions) - 1

    def _mark(self, tag: str, role: str, keywords: set[str]) -> int:
        in_article = bool(self._depths["article"])
        is_page_level = not (
            in_article or self._depths["main"] or keywords & ARTICLE_KEYWORDS
        )
        if (
            tag in BOILERPLATE_TAGS
            or role in BOILERPLATE_ROLES
            or (tag == "header" and is_page_level)
        ):
            return FURNITURE
        is_comment_or_teaser = tag == "article" and in_article
        if (
            keywords & BOILERPLATE_KEYWORDS
            or ("header" in keywords and is_page_level)
            or tag == "form"
            or is_comment_or_teaser
        ):
            return SUSPECT
        return (
            LANDMARK
            if tag in ("article", "main") or role in ("article", "main")
            else PLAIN
        )

    def _close_to(self, depth: int) -> None:
        if depth <= self._open[-1].block and not self._open[depth].unseen:
            self._flush()
        while len(self._open) > depth:
            self._depths[self._open.pop().name].pop()

    def _end_block(self) -> None:
        if not self._open[-1].unseen:
            self._flush()

    def _flush(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            is_title = self._open[self._open[-1].block].name == "h1"
            plain_chars = (
                len(text) if is_title else max(len(text) - self._link_chars, 0)
            )
            self._blocks.append(
                Block(self._open[-1].region, text, plain_chars, is_title)
            )
        self._texts, self._link_chars = [], 0
