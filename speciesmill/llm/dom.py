"""Parse an HTML page into its DOM layout, which is shared across a site's pages, and its text blocks."""

from __future__ import annotations

import re
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

PAGE = (
    "struct<layout: bigint, content: bigint, "
    "nodes: array<struct<node: bigint, parent: int, label: bigint, role: int>>, "
    "features: array<struct<node: bigint, feature: bigint, chars: int, link_chars: int>>, "
    "blocks: array<struct<place: int, text: string>>>"
)


class Role(IntEnum):
    """Semantic role of an element, inferred from its markup alone."""

    PAGE = 0
    PROSE = 1
    NAMED_PROSE = 2
    HEADLINE = 3
    HEADING = 4
    GRID = 5
    BOX = 6
    MAIN = 7
    ARTICLE = 8
    FURNITURE = 9


# HTML tags, grouped by how they affect text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas datalist iframe label noframes noscript object script select style svg template textarea "
    "title video".split()
)
_PROSE_TAGS = set(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre summary ul".split()
)
_TABLE_TAGS = set("table tbody td tfoot th thead tr".split())
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _TABLE_TAGS
    | _BOILERPLATE_TAGS
    | set("article center details div fieldset hgroup main section".split())
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(_HEADING_TAGS | {"p"}, _HEADING_TAGS),
}
# Keywords in class, id or role attributes that indicate boilerplate or article content.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
_ARTICLE_KEYWORDS = {"article", "content", "entry", "post", "story"}
_WORD_PATTERN = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_DIGITS_PATTERN = re.compile("[0-9]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_INCOMPLETE_MARKUP_PATTERN = re.compile("<[A-Za-z/!?]")
_LONG_CHARREF_PATTERN = re.compile("&#([0-9]{9,})")
_SHORT_BLOCK_CHARS = 120


def parse_page(host: str, html: str) -> tuple:
    """Parse an HTML page into a tuple matching the PAGE schema.

    `nodes` lists the block elements, parents first. Each node id is a hash of the host and the node's DOM path, so a
    site's pages can be merged into one tree by id. For each node, `features` has one entry per distinct text and one
    zero-length entry for its style (the sequence of its child labels). `content` is a hash of the layout and the text
    features.
    """
    parser = _PageParser(host)
    parser.feed(_preprocess_html(html))
    if not _INCOMPLETE_MARKUP_PATTERN.match(parser.rawdata):
        parser.close()
    parser.end_block()
    features = {}
    for node_index, text, link_chars in parser.blocks:
        # Normalize digits so that short blocks differing only in dates or counters hash to the same feature.
        feature = _hash_text(
            _DIGITS_PATTERN.sub("0", text)
            if len(text) <= _SHORT_BLOCK_CHARS and text.lower().islower()
            else text
        )
        features[node_index, feature] = (
            parser.nodes[node_index].node,
            feature,
            len(text),
            min(link_chars, len(text)),
        )
    styles = [
        (node.node, _hash_text(" ".join(style)), 0, 0)
        for node, style in zip(parser.nodes, parser.styles)
    ]
    layout_hash = _hash_text(
        repr([(node.node, int(node.role)) for node in parser.nodes])
    )
    blocks = [(node_index, text) for node_index, text, _ in parser.blocks]
    return (
        layout_hash,
        _hash_text(repr((layout_hash, list(features)))),
        parser.nodes,
        [*styles, *features.values()],
        blocks,
    )


def _preprocess_html(html: str) -> str:
    """Rewrite marked sections and overlong numeric character references, which make Python's HTML parser raise.

    The page renders the same: browsers treat marked sections as comments, and a character reference truncated to
    eight digits is still beyond the maximum code point.
    """
    html = html.removeprefix("\ufeff").replace("<![", "<! [")
    return _LONG_CHARREF_PATTERN.sub(
        lambda match: f"&#0{match[1].lstrip('0')[:8]}", html
    )


def _hash_text(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) >> 1


class _Node(NamedTuple):
    node: int
    parent: int
    label: int
    role: Role


class _OpenElement(NamedTuple):
    """An open element, with the tag and node index of its nearest block element (itself or an ancestor)."""

    tag: str
    block: str
    place: int
    unseen: bool


@lru_cache(maxsize=4096)
def _classify_element(
    tag: str, names: str, in_article: bool
) -> tuple[str, Role | None]:
    """Derive an element's label and role from its tag and class, id and role attributes. Inline elements have no role."""
    words = {word.lower() for word in _WORD_PATTERN.findall(names)}
    label = ".".join(
        [tag, *sorted(set(re.sub("[0-9]{3,}|[-_][0-9]+", "", names).split()))]
    )
    is_header = tag == "header" or "header" in words
    if tag not in _BLOCK_TAGS:
        return label, None
    if words & _BOILERPLATE_KEYWORDS or (
        not (in_article or words & _ARTICLE_KEYWORDS)
        if is_header
        else tag in _BOILERPLATE_TAGS
    ):
        return label, Role.FURNITURE
    if tag in _HEADING_TAGS:
        return label, Role.HEADLINE if tag == "h1" else Role.HEADING
    if tag in _PROSE_TAGS:
        return label, Role.NAMED_PROSE if words else Role.PROSE
    return label, {"article": Role.ARTICLE, "main": Role.MAIN}.get(
        tag, Role.GRID if tag in _TABLE_TAGS else Role.BOX
    )


class _PageParser(HTMLParser):
    def __init__(self, host: str):
        super().__init__()
        self.nodes = [_Node(_hash_text(host), -1, 0, Role.PAGE)]
        self.styles: list[list[str]] = [[]]
        self.blocks: list[tuple[int, str, int]] = []
        self.places: dict[tuple, int] = {}
        self.siblings: Counter = Counter()
        self.stack = [_OpenElement("", "", 0, False)]
        self.open_tags: Counter = Counter()
        self.pieces: list[str] = []
        self.link_chars = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "head", "body") or (
            tag == "a" and "href" not in dict(attrs)
        ):
            return
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self.stack[-1].unseen:
                self.end_block()
            return
        if tag in _BLOCK_TAGS:
            while (
                block := self.stack[-1].block
            ) == "p" or block in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(block)
        parent = self.stack[-1]
        names = ""
        is_hidden = tag in _IGNORED_TAGS
        if attrs:
            attr_map = dict(attrs)
            names = " ".join(filter(None, map(attr_map.get, ("class", "id", "role"))))
            is_hidden = (
                is_hidden
                or "hidden" in attr_map
                or bool(_HIDDEN_STYLE_PATTERN.search(attr_map.get("style") or ""))
            )
        label, role = _classify_element(
            tag, names, self.open_tags["article"] + self.open_tags["main"] > 0
        )
        self.open_tags[tag] += 1
        if is_hidden or parent.unseen:
            self.stack.append(_OpenElement(tag, tag, parent.place, True))
        elif role is None:
            self.stack.append(_OpenElement(tag, parent.block, parent.place, False))
        else:
            self.end_block()
            self.stack.append(
                _OpenElement(
                    tag,
                    tag,
                    self._place(parent.place, label, role, tag in _PROSE_TAGS),
                    False,
                )
            )

    def _place(
        self, parent_index: int, label: str, role: Role, merge_siblings: bool
    ) -> int:
        """Return the element's node index, creating the node if needed.

        With `merge_siblings` (used for prose elements such as paragraphs), siblings with the same label share a node.
        Otherwise they are distinguished by position.
        """
        self.styles[parent_index].append(label)
        self.siblings[parent_index, label] += not merge_siblings
        path = (
            self.nodes[parent_index].node,
            label,
            self.siblings[parent_index, label],
        )
        if path not in self.places:
            self.places[path] = len(self.nodes)
            self.nodes.append(
                _Node(_hash_text(repr(path)), parent_index, _hash_text(label), role)
            )
            self.styles.append([])
        return self.places[path]

    def handle_endtag(self, tag: str) -> None:
        while self.open_tags[tag]:
            element = self.stack[-1]
            if element.tag == element.block and not element.unseen:
                self.end_block()
            self.open_tags[self.stack.pop().tag] -= 1
            if element.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self.stack[-1].unseen:
            self.pieces.append(data)
            if self.open_tags["a"]:
                self.link_chars += len(data.strip())

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.blocks.append((self.stack[-1].place, text, self.link_chars))
            self.pieces, self.link_chars = [], 0
