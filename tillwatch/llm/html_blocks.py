"""Split an HTML page into text blocks and compute numeric features for classifying each block.

No DOM tree is built. A single pass over the tags maintains a stack of open elements and tolerates unclosed
and unmatched tags.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from typing import NamedTuple

FEATURES = (
    "zone",
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "heading_level",
    "ends_sentence",
    "container_share",
    "blocks_from_core",
)

_MARKUP_RE = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe|noframes)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LAYOUT_MODIFIER_RE = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_NAME_PART_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REF_RE = re.compile(r"&#[0-9]{100,};?")

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
_SKIPPED_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
_NO_HEADING = 7

# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords that identify page sections in tag names, classes, ids and roles.
_BOILERPLATE_NAMES = set(
    """ad ads adsense advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment commentlist
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus foot footer form gdpr
    login masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo recommended
    related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
_ARTICLE_NAMES = {"article", "entry", "post", "story"}
_MAIN_NAMES = {"main", "content"}

_UNMARKED, _MAIN, _ARTICLE = range(3)
IN_FURNITURE, _OUTSIDE_MARKED_PART = -2, -1

# A section marked as content is treated as a teaser if its share of the page's non-link words is below this.
_MIN_MARKED_SHARE = 0.05


class _Element(NamedTuple):
    """An open element and the parser state that applies to its contents.

    ``box`` is the stack depth of the innermost block element. ``furniture`` is the tag and number of the innermost
    block element identified as boilerplate, such as a menu or advert.
    """

    tag: str = ""
    number: int = 0
    box: int = 0
    container: int = 0
    marking: int = _UNMARKED
    heading_level: int = _NO_HEADING
    furniture: tuple[str, int] | None = None
    is_link: bool = False
    is_hidden: bool = False


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    element: _Element

    @property
    def prose(self) -> float:
        """The approximate number of non-link words, plus an epsilon so that it is never 0."""
        return 1e-3 + self.words * (1 - self.link_density)


def _open_element(
    stack: list[_Element], tag: str, attribute_text: str, element_id: int
) -> _Element:
    parent = stack[-1]
    attributes = {
        name.lower(): value for name, value in _ATTRIBUTE_RE.findall(attribute_text)
    }
    keywords = {tag}
    if attributes and tag not in ("html", "body"):
        identifiers = _LAYOUT_MODIFIER_RE.sub(
            "", " ".join(attributes.get(name, "") for name in ("class", "role"))
        )
        # A heading's id is usually a slug of its text, so it says nothing about the heading's role.
        identifiers += "" if tag in _HEADING_LEVELS else " " + attributes.get("id", "")
        keywords.update(part.lower() for part in _NAME_PART_RE.findall(identifiers))
    is_boilerplate = bool(keywords & _BOILERPLATE_NAMES)
    is_hidden = (
        tag in _SKIPPED_TAGS
        or "hidden" in attributes
        or bool(_INVISIBLE_STYLE_RE.search(attributes.get("style", "")))
    )
    is_link = parent.is_link or tag == "a" and "href" in attributes
    if tag not in _BLOCK_TAGS:
        # Inside <p> or <pre>, a boilerplate keyword is only styling, e.g. class="comment" in a code listing.
        is_hidden |= is_boilerplate and stack[parent.box].tag not in ("p", "pre")
        return parent._replace(
            tag=tag, is_link=is_link, is_hidden=parent.is_hidden or is_hidden
        )
    marking = max(
        parent.marking,
        (
            _ARTICLE
            if keywords & _ARTICLE_NAMES
            else _MAIN if keywords & _MAIN_NAMES else _UNMARKED
        ),
    )
    is_boilerplate |= "header" in keywords and marking != _ARTICLE
    return _Element(
        tag,
        element_id,
        box=len(stack),
        container=parent.number,
        marking=marking,
        heading_level=_HEADING_LEVELS.get(tag, _NO_HEADING),
        furniture=(
            None
            if tag == "main"
            else (tag, element_id) if is_boilerplate else parent.furniture
        ),
        is_link=is_link,
        is_hidden=parent.is_hidden or is_hidden,
    )


def extract_text_blocks(page: str) -> list[Block]:
    """Return the visible text between block-level tags, with character references decoded and whitespace collapsed."""
    blocks: list[Block] = []
    stack, open_depths, text_parts, link_chars = [_Element()], defaultdict(list), [], 0

    def add_text(raw: str) -> None:
        nonlocal link_chars
        if raw and not stack[-1].is_hidden:
            text_parts.append(
                html.unescape(_OVERLONG_CHAR_REF_RE.sub("�", raw))
                if "&" in raw
                else raw
            )
            link_chars += (
                len("".join(text_parts[-1].split())) if stack[-1].is_link else 0
            )

    def flush_block() -> None:
        nonlocal link_chars
        if words := "".join(text_parts).split():
            text = " ".join(words)
            blocks.append(
                Block(
                    text,
                    len(words),
                    link_chars / (len(text) - len(words) + 1),
                    stack[stack[-1].box],
                )
            )
        text_parts.clear()
        link_chars = 0

    def close_element(tag: str) -> None:
        while open_depths[tag]:
            if stack[-1].tag in _BLOCK_TAGS:
                flush_block()
            open_depths[stack[-1].tag].pop()
            if stack.pop().tag == tag:
                return

    def close_inline(tag: str) -> None:
        """Close an inline element only if it was opened in the current block, as inline end tags never end a block."""
        if open_depths[tag] and open_depths[tag][-1] > stack[-1].box:
            close_element(tag)

    position = 0
    for markup in _MARKUP_RE.finditer(page):
        add_text(page[position : markup.start()])
        position, is_end_tag, tag = markup.end(), markup[2], (markup[3] or "").lower()
        if tag in _BLOCK_TAGS:
            flush_block()
        if tag == "br":
            add_text(" ")
        elif is_end_tag:
            (
                close_element
                if tag in _BLOCK_TAGS or tag in _SKIPPED_TAGS
                else close_inline
            )(tag)
        elif tag:
            while tag in _BLOCK_TAGS and (
                (enclosing_tag := stack[stack[-1].box].tag) == "p"
                or enclosing_tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                close_element(enclosing_tag)
            if tag not in _VOID_TAGS and not (
                tag in _SKIPPED_TAGS and markup[4].endswith("/")
            ):
                open_depths[tag].append(len(stack))
                stack.append(_open_element(stack, tag, markup[4], position))
    add_text(page[position:])
    flush_block()
    return blocks


def _find_content_wrapper(blocks: list[Block]) -> tuple[str, int] | None:
    """Return the element, if any, that is named like boilerplate but holds an <h1> and most of the non-link words."""
    word_counts = Counter()
    for block in blocks:
        word_counts[block.element.furniture] += block.prose
    largest = max(word_counts, key=word_counts.get, default=None)
    if (
        largest is None
        or largest[0] in _BOILERPLATE_NAMES - {"form"}
        or 2 * word_counts[largest] < word_counts.total()
    ):
        return None
    has_headline = any(
        block.element.heading_level == 1
        for block in blocks
        if block.element.furniture == largest
    )
    return largest if has_headline else None


def _assign_zones(blocks: list[Block]) -> list[int]:
    """Return the ``zone`` feature of each block, based on the page section that contains it."""
    content_wrappers = {None, _find_content_wrapper(blocks)}
    words_by_marking = Counter()
    for block in blocks:
        words_by_marking[block.element.marking] += (
            block.prose if block.element.furniture in content_wrappers else 0
        )
    min_words = _MIN_MARKED_SHARE * words_by_marking.total()
    content_marking = max(
        (
            marking
            for marking, word_count in words_by_marking.items()
            if word_count > min_words
        ),
        default=_UNMARKED,
    )

    def get_zone(element: _Element) -> int:
        if element.furniture not in content_wrappers:
            return IN_FURNITURE
        return (
            content_marking
            if element.marking >= content_marking
            else _OUTSIDE_MARKED_PART
        )

    return [get_zone(block.element) for block in blocks]


def compute_block_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """Return a row of ``FEATURES`` for each block of a page.

    ``zone`` is ordinal. From lowest to highest: boilerplate, outside the marked content section, unmarked page,
    main section, article. A block's container is the parent of its element, and ``container_share`` is that
    container's share of the content's non-link words. The core is the container with the largest share.
    """
    zones = _assign_zones(blocks)
    words_by_container = Counter()
    for block, zone in zip(blocks, zones):
        words_by_container[block.element.container] += (
            block.prose if zone >= _UNMARKED else 0
        )
    total_words = words_by_container.total() or 1
    core_container = max(words_by_container, key=words_by_container.get, default=None)
    core_indices = [
        index
        for index, block in enumerate(blocks)
        if block.element.container == core_container
    ]

    padded_stats = [
        (0, 1.0),
        *((block.words, block.link_density) for block in blocks),
        (0, 1.0),
    ]
    return [
        (
            zones[index],
            *padded_stats[index + 1],
            *padded_stats[index],
            *padded_stats[index + 2],
            block.element.heading_level,
            block.text[-1] in '.!?…。"”',
            words_by_container[block.element.container] / total_words,
            min(index - core_indices[0], 0) + max(index - core_indices[-1], 0),
        )
        for index, block in enumerate(blocks)
    ]
