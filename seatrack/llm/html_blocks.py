"""Parse HTML pages into flat lists of text blocks."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import accumulate
from typing import NamedTuple

BLOCKS_TYPE = "ARRAY<STRUCT<text: STRING, words: INT, link_density: DOUBLE, heading: INT, region: INT, core: INT>>"

# Matches a comment, tag or declaration. As in a browser, unclosed markup extends to the end of the page. This keeps
# parsing linear, whereas Python's built-in HTML parser takes quadratic time on such pages.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
# Raw text elements, inside which only the matching end tag is parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# Numeric character references this long may exceed Python's digit limit for int conversion.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# Elements that do not start a new text block.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr picture q rb ruby "
    "s samp script small source span strike strong style sub sup time tt u var wbr".split()
)
# Elements with no content or end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not part of the page's body text.
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Maps an element to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
# Tag names, roles and class or id tokens that mark an element as main content or boilerplate.
_MAIN_CONTENT_MARKERS = frozenset(
    "article articlebody content entry main post story".split()
)
_BOILERPLATE_MARKERS = frozenset(
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog disqus foot footer form header masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply search share side sidebar signup "
    "social sponsor sponsored subscribe topbar widget".split()
)
# Class name prefixes that describe the surrounding layout rather than the element itself, as in "has-sidebar".
_LAYOUT_WORDS = frozenset("category has no tag with without".split())
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Score bonus for a headline, in words, when locating the article.
_HEADLINE_WORDS = 30
# Score multiplier for text following a sibling headline, so a short article can outweigh a long comment thread.
_HEADED_WEIGHT = 3
# An article's body text is expected to start within this many blocks of its headline.
_LEAD_BLOCKS = 4


class Block(NamedTuple):
    """A text block with its word count, link density (fraction of characters inside links) and markup features.

    ``heading`` is the level (1 to 6), or 0. ``region`` is 1 in marked main content, -1 in marked boilerplate, else 0.
    ``core`` is 1 inside the element with the most body text and -1 outside it, or 0 if that is the whole page.
    """

    text: str
    words: int
    link_density: float
    heading: int
    region: int
    core: int = 0


class _Element(NamedTuple):
    tag: str
    unseen: bool = False
    heading: int = 0
    region: int = 0
    sealed: bool = False


@dataclass
class _Container:
    first_block: int
    number: int = 0
    score: float = 0.0
    headed: bool = False


def extract_text_blocks(html: str) -> list[Block]:
    """Extract the visible text between block-level tags, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    parser.read(html)
    if wrapper_ids := parser.wrappers():
        parser = _BlockParser(wrapper_ids)
        parser.read(html)
    blocks, core = parser.blocks, parser.core
    # The headline often comes just before the element that contains the body text.
    if (
        core
        and core.start
        and blocks[core.start - 1].heading == 1
        and not blocks[core.start].heading
    ):
        core = range(core.start - 1, core.stop)
    if len(core) in (0, len(blocks)):
        return blocks
    return [
        block._replace(core=1 if i in core else -1) for i, block in enumerate(blocks)
    ]


class _BlockParser:
    """HTML block parser. Numbers containers in document order; ignores boilerplate attributes on ``wrapper_ids``."""

    def __init__(self, wrapper_ids: frozenset[int] = frozenset()):
        self._unmarked = wrapper_ids
        self._n_containers = 0
        self._sealed: dict[int, range] = {}
        self.blocks: list[Block] = []
        self.core = range(0)
        self._core_score = 0.0
        self._path = [_Element("")]
        self._open = Counter()
        self._containers = [_Container(0)]
        self._pieces: list[str] = []
        self._linked = 0

    def read(self, html: str) -> None:
        pos = 0
        while markup := _MARKUP.search(html, pos):
            self._text(html[pos : markup.start()])
            pos = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["slash"]:
                self._end(tag)
            elif tag:
                self._start(tag, markup["attributes"])
                if markup["attributes"][-2:] in ("/", " /", '"/', "'/"):
                    self._end(tag)
                elif tag in _RAW_TEXT_END_PATTERNS:
                    pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
        self._text(html[pos:])
        self._end_block()
        while len(self._path) > 1:
            self._close(self._path[-1].tag)
        self._leave_container(self._path[0])

    def wrappers(self) -> frozenset[int]:
        """Return the IDs of article wrappers mistaken for boilerplate because of names like "content-sidebar-wrap".

        Applies only when almost no text remains outside the boilerplate regions. The wrappers are then the
        containers enclosing the first headline that is followed by body text.
        """
        unlinked_words = [
            block.words * (1 - block.link_density) for block in self.blocks
        ]
        content = [
            (block, count)
            for block, count in zip(self.blocks, unlinked_words)
            if block.region >= 0
        ]
        if sum(count for _, count in content) >= _HEADLINE_WORDS or any(
            block.region for block, _ in content
        ):
            return frozenset()
        prefix_sums = [0, *accumulate(unlinked_words)]
        for i, block in enumerate(self.blocks):
            if (
                block.heading == 1
                and sum(unlinked_words[i + 1 : i + 1 + _LEAD_BLOCKS]) >= _HEADLINE_WORDS
            ):
                return frozenset(
                    container_id
                    for container_id, block_range in self._sealed.items()
                    if i in block_range
                    and prefix_sums[block_range.stop] - prefix_sums[i + 1]
                    >= _HEADLINE_WORDS
                )
        return frozenset()

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._pieces.append(" ")
        elif tag == "a":
            self._close("a")
        elif tag not in _INLINE_TAGS:
            self._end_block()
            if tag not in _INVISIBLE_TAGS and (
                self._path[-1].tag == "p" or not self._path[-1].unseen
            ):
                self._close("p")
            if tag in _IMPLICITLY_CLOSED_BY.get(self._path[-1].tag, ()):
                self._close(self._path[-1].tag)
        if tag not in _VOID_TAGS:
            values = {
                name.lower(): value.strip("\"'")
                for name, value in _ATTRIBUTE.findall(attributes)
            }
            self._n_containers += tag not in _INLINE_TAGS
            self._path.append(
                _build_child_element(
                    self._path[-1], tag, values, self._n_containers in self._unmarked
                )
            )
            self._open[tag] += 1
            if tag not in _INLINE_TAGS:
                self._containers.append(
                    _Container(len(self.blocks), self._n_containers)
                )

    def _end(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self._end_block()
        self._close(tag)

    def _text(self, data: str) -> None:
        if data and not self._path[-1].unseen:
            data = unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", data))
            self._pieces.append(data)
            if self._open["a"]:
                self._linked += sum(map(len, data.split()))

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            text, element = " ".join(words), self._path[-1]
            link_density = self._linked / (len(text) - len(words) + 1)
            self.blocks.append(
                Block(text, len(words), link_density, element.heading, element.region)
            )
            # Add the block's score to its element's parent, and half of it to the grandparent.
            score = (1 - link_density) * (
                len(words) + _HEADLINE_WORDS * (element.heading == 1)
            )
            for parent in self._containers[-2:-1]:
                parent.score += score * (_HEADED_WEIGHT if parent.headed else 1)
                parent.headed |= element.heading == 1
            for grandparent in self._containers[-3:-2]:
                grandparent.score += score / 2
        self._pieces, self._linked = [], 0

    def _close(self, tag: str) -> None:
        remaining = self._open[tag] - 1
        while 0 <= remaining < self._open[tag]:
            element = self._path.pop()
            self._open[element.tag] -= 1
            if element.tag not in _INLINE_TAGS:
                self._leave_container(element)

    def _leave_container(self, element: _Element) -> None:
        container = self._containers.pop()
        block_range = range(container.first_block, len(self.blocks))
        if element.sealed:
            self._sealed[container.number] = block_range
        if container.score >= self._core_score and element.region >= 0:
            self.core, self._core_score = block_range, container.score


def _build_child_element(
    parent: _Element, tag: str, attributes: dict[str, str], is_wrapper: bool
) -> _Element:
    """Derive a child element's state. The nearest marker sets its region, except within ``sealed`` boilerplate."""
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    is_invisible = parent.unseen or is_hidden or tag in _INVISIBLE_TAGS
    if tag in _INLINE_TAGS or tag in ("html", "body"):
        return _Element(tag, is_invisible, parent.heading, parent.region, parent.sealed)
    if "main" in (tag, attributes.get("role")):
        return _Element(tag, is_invisible, region=1)
    markers = {tag}
    for name in ("class", "id", "role", "itemprop"):
        for value in attributes.get(name, "").split():
            words = [word.lower() for word in _WORD.findall(value)]
            if words and words[0] not in _LAYOUT_WORDS:
                markers.update(words)
    heading = (
        int(tag[1]) if tag in ("h1", "h2", "h3", "h4", "h5", "h6") else parent.heading
    )
    if boilerplate_markers := ({tag} if is_wrapper else markers) & _BOILERPLATE_MARKERS:
        # A form may wrap the whole page, and an article's own header contains its headline.
        may_contain_main = boilerplate_markers == {"form"} or (
            boilerplate_markers == {"header"} and parent.region > 0
        )
        return _Element(
            tag, is_invisible, heading, -1, parent.sealed or not may_contain_main
        )
    is_main = not parent.sealed and (
        markers & _MAIN_CONTENT_MARKERS or (heading == 1 and parent.region < 0)
    )
    return _Element(
        tag, is_invisible, heading, 1 if is_main else parent.region, parent.sealed
    )
