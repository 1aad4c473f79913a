"""Parse a web page into a sequence of leaf text blocks, each with named features."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu "
    "nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_FORMATTING_TAGS = frozenset("b big code em font i s small span strong u".split())
# Elements whose content is always excluded from the page text.
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Elements with optional end tags that each start tag implicitly closes. Any block closes a `p`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Numbers this large are invalid code points, and thousands of digits exceed Python's int() limit.
_OVERSIZED_CHARREF_PATTERN = re.compile("&#[0-9]{100,};?")
_STEM_LENGTH = 4

# Tags and names that suggest boilerplate. They share one feature, so the weight learnt from the
# common ones generalises to the rare ones.
_BOILERPLATE_FEATURE = "suspect"
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_NAME_PATTERN = re.compile(
    "ads?$|adbox|adsby|adslot|advert|alert|banner|breadcrumb|comment(?!ary)|consent|cookie|"
    "discussion|disqus|foot(?!note|ball)|masthead|menu|modal|nav|newsletter|notice|pagination|"
    "popup|promo|related|repl(y|ies)|respon(d|ses)|share|side|social|sponsor|subscribe|widget"
)


@dataclass(frozen=True)
class Block:
    """Text between block boundaries. `is_sibling` means it shares the previous block's container."""

    text: str
    features: list[str]
    is_sibling: bool


@dataclass(eq=False)
class _Element:
    tag: str
    names: list[str]
    parent: "_Element | None"
    depth: int
    is_unread: bool
    # The nearest block-level ancestor (or self), and the index range of this element's leaves.
    block: "_Element | None" = None
    first: int = 0
    end: int = 0
    # The features that leaves inherit from this element and its ancestors.
    context: frozenset[str] = frozenset()


@dataclass
class _Leaf:
    text: str
    holder: _Element
    link_chars: int

    @property
    def container(self) -> _Element:
        return self.holder.block.parent or self.holder.block

    @property
    def is_suspect(self) -> bool:
        return _BOILERPLATE_FEATURE in self.holder.context


def extract_blocks(html: str | None) -> list[Block]:
    """Return a page's visible blocks in order, with entities decoded and whitespace collapsed."""
    parser = _PageParser()
    parser.feed(_OVERSIZED_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html or ""))
    parser.close()
    leaves = parser.leaves
    if not leaves:
        return []

    _propagate_context(parser.elements, leaves)
    prose_chars = Counter()
    headline_index = _find_headline_index(leaves, parser.title)
    for leaf in leaves:
        prose_chars[leaf.container] += (len(leaf.text) - leaf.link_chars) * (
            not leaf.is_suspect
        )
    prose_distances = _common_ancestor_distances(
        max(prose_chars, key=prose_chars.get), len(leaves)
    )
    headline_distances = (
        _common_ancestor_distances(leaves[headline_index].container, len(leaves))
        if headline_index >= 0
        else None
    )

    blocks = []
    for index, leaf in enumerate(leaves):
        features = [
            "bias",
            f"from prose:{prose_distances[index]}",
            *leaf.holder.context,
        ]
        if headline_distances:
            side = (
                "before"
                if index < headline_index
                else "after" if index > headline_index else "is"
            )
            features.append(f"{side} headline:{headline_distances[index]}")
        is_sibling = index > 0 and leaves[index - 1].container is leaf.container
        blocks.append(
            Block(leaf.text, features + _extract_text_features(leaf), is_sibling)
        )
    return blocks


def _extract_text_features(leaf: _Leaf) -> list[str]:
    text = leaf.text
    features = [
        f"leaf:{leaf.holder.block.tag}",
        f"has name:{bool(leaf.holder.block.names)}",
        f"words:{min(text.count(' ').bit_length(), 6)}",
        f"links:{min(round(3 * leaf.link_chars / len(text)), 3)}",
        f"sentence:{text[-1] in '.!?'}",
    ]
    return features + ["copyright"] * ("©" in text)


def _find_headline_index(leaves: list[_Leaf], title: str) -> int:
    """Return the leaf index of the most likely article headline, or -1 if there is none."""

    def score_heading(leaf: _Leaf) -> tuple:
        in_article = "in:article" in leaf.holder.context
        return (
            in_article,
            len(leaf.text) * (leaf.text in title),
            leaf.holder.block.tag == "h1",
        )

    scores = {
        index: score_heading(leaf)
        for index, leaf in enumerate(leaves)
        if leaf.holder.block.tag in ("h1", "h2") and not leaf.is_suspect
    }
    return max(
        (index for index in scores if any(scores[index])), key=scores.get, default=-1
    )


def _propagate_context(elements: list[_Element], leaves: list[_Leaf]) -> None:
    """Propagate each element's tag and name features to its descendants.

    An element containing all the text, or an h1 and most of the text, is a layout wrapper. Its
    names, such as `has-sidebar`, describe the layout rather than the content, so they are skipped.
    """
    char_offsets = [0, *accumulate(len(leaf.text) for leaf in leaves)]
    h1_counts = [0, *accumulate(leaf.holder.block.tag == "h1" for leaf in leaves)]
    for element in elements:
        text_ratio = (
            char_offsets[element.end] - char_offsets[element.first]
        ) / char_offsets[-1]
        is_wrapper = text_ratio == 1 or (
            text_ratio > 0.5 and h1_counts[element.end] > h1_counts[element.first]
        )
        features = []
        if not is_wrapper or element.tag in ("article", "main"):
            features.append(f"in:{element.tag}")
        if not is_wrapper:
            features += [f"named:{name}" for name in element.names]
            features += [f"stem:{name[:_STEM_LENGTH]}" for name in element.names]
            if element.tag in _BOILERPLATE_TAGS or any(
                map(_BOILERPLATE_NAME_PATTERN.match, element.names)
            ):
                features.append(_BOILERPLATE_FEATURE)
        inherited = element.parent.context
        element.context = (
            inherited if inherited.issuperset(features) else inherited.union(features)
        )


def _common_ancestor_distances(
    element: _Element | None, num_leaves: int, max_distance: int = 3
) -> list[int]:
    """Return, for each leaf, the number of levels from `element` up to their common ancestor.

    Ancestors that add no leaves are not counted, and distances are capped at `max_distance`.
    """
    spans = []
    while element and len(spans) < max_distance:
        if (element.first, element.end) not in spans:
            spans.append((element.first, element.end))
        element = element.parent
    distances = [max_distance] * num_leaves
    for level, (first, end) in reversed(list(enumerate(spans))):
        distances[first:end] = [level] * (end - first)
    return distances


class _PageParser(HTMLParser):
    """Builds the element tree and collects its leaves, tolerating missing or unmatched end tags."""

    def __init__(self) -> None:
        super().__init__()
        root = _Element("", [], None, 0, False)
        root.block = root
        self.elements = []
        self.leaves = []
        self.title = ""
        self._current, self._open_tags = root, Counter()
        self._parts = []
        self._holder = None
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._in_unread_tag():
            self._end_leaf()
            while self._current.block.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._close_through(self._current.block)
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        attributes, parent = dict(attrs), self._current
        raw_names = " ".join(filter(None, map(attributes.get, _NAMING_ATTRIBUTES)))
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        is_ignored = parent.is_unread or tag in _IGNORED_TAGS or bool(is_hidden)
        names = [word.lower() for word in _NAME_WORD_PATTERN.findall(raw_names)]
        element = _Element(
            tag, names, parent, parent.depth + 1, is_ignored, first=len(self.leaves)
        )
        element.block = element if tag in _BLOCK_TAGS else parent.block
        self.elements.append(element)
        self._current = element
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            element = self._current
            while element.tag != tag:
                element = element.parent
            # A misnested formatting end tag must not close the current block.
            if tag not in _FORMATTING_TAGS or element.block is self._current.block:
                self._close_through(element)
        elif tag == "p":
            self._end_leaf()

    def handle_data(self, data: str) -> None:
        if self._current.tag == "title" and not self.title:
            self.title = " ".join(data.split())
        if self._current.is_unread:
            return
        self._parts.append(data)
        if data and not data.isspace():
            self._holder = _find_common_ancestor(
                self._holder or self._current, self._current
            )
            self._link_chars += len(data) * (self._open_tags["a"] > 0)

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class would raise an error."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_leaf()
        while self._current:
            self._current.end, self._current = len(self.leaves), self._current.parent

    def _in_unread_tag(self) -> bool:
        return self._current.is_unread and any(
            self._open_tags[tag] for tag in _IGNORED_TAGS
        )

    def _close_through(self, element: _Element) -> None:
        if self._current.block.depth >= element.depth and not element.is_unread:
            self._end_leaf()
        while self._current.depth >= element.depth:
            self._open_tags[self._current.tag] -= 1
            self._current.end, self._current = len(self.leaves), self._current.parent

    def _end_leaf(self) -> None:
        if self._holder:
            text = " ".join("".join(self._parts).split())
            self.leaves.append(_Leaf(text, self._holder, self._link_chars))
        self._parts, self._holder, self._link_chars = [], None, 0


def _find_common_ancestor(left: _Element, right: _Element) -> _Element:
    while left is not right:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
    return left
