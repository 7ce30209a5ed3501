"""Split an HTML page into text blocks annotated with features from their markup."""

from __future__ import annotations

import re
from collections import Counter
from enum import Enum, auto
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements, grouped by how they affect text extraction.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    """audio button canvas datalist iframe noframes noscript object script select style svg template
    textarea title video""".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer menu".split())
# Also boilerplate, but some sites wrap whole pages in these or leave them unclosed.
WRAPPER_TAGS = frozenset("form header nav".split())

# Words in a class, id or role that indicate boilerplate, and full names that indicate the article.
BOILERPLATE_HINTS = frozenset(
    """ad ads adsbygoogle adsense advert advertisement advertising adverts alert alertdialog banner
    breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie
    cookies dialog disqus footer gdpr masthead menu menubar modal nav navbar navigation newsletter
    notice pagination popup promo related replies reply respond share sharing sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
ARTICLE_HINTS = frozenset(
    """article article-body article-content articlebody content entry entry-content hentry main
    main-content post post-body post-content story story-body""".split()
)

# Subsets of the boilerplate hints: advert markers, and common words that can appear in any name.
ADVERT_HINTS = frozenset(hint for hint in BOILERPLATE_HINTS if hint.startswith("ad"))
AMBIGUOUS_HINTS = frozenset(
    "alert notice related reply respond share sharing social".split()
)
# Generic layout words that only qualify a boilerplate hint.
LAYOUT_WORDS = frozenset(
    """area articles bar block body bottom box button buttons container content form item left link
    links list main page panel post posts primary right secondary section site slot stories text
    thread top user wrap wrapper""".split()
)

# Class prefixes that denote a layout modifier or a post's topic, regardless of what follows.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")
_NAME_WORD = re.compile("[A-Z]?[a-z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
}

# The line and column of an element's start tag.
Position = tuple[int, int]


class Zone(Enum):
    """The page region that an element belongs to."""

    UNMARKED = auto()
    ARTICLE = auto()
    ARTICLE_HEADER = auto()
    WRAPPER = auto()
    FURNITURE = auto()
    UNSEEN = auto()


class Block(NamedTuple):
    """Whitespace-normalized text between block-level tags.

    Attributes:
        link_density: the fraction of its alphanumeric characters that are inside links.
        article: the innermost enclosing article element, if any.
        furniture: the outermost element that marks it as boilerplate, if any.
        doubtful: the outermost element with an ambiguous boilerplate hint in its name, if any.
    """

    text: str
    link_density: float
    zone: Zone
    tag: str
    article: Position | None
    furniture: Position | None
    doubtful: Position | None


def split_into_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in document order. Malformed markup is tolerated."""
    html = _OVERLONG_REFERENCE.sub(r"&#\1", html)
    page = _BlockParser(html)
    misclassified = _find_misclassified_boilerplate(page)
    return (
        _BlockParser(html, unlabelled=misclassified) if misclassified else page
    ).blocks


def _find_misclassified_boilerplate(page: _BlockParser) -> frozenset[Position]:
    """Find elements around a title that were classified as boilerplate but hold the main content.

    Examples are a form around the whole page, or a class like "sidebar-left" or "comments-open".
    """
    titles = [block for block in page.blocks if block.tag == "h1"]
    if any(title.zone is Zone.ARTICLE for title in titles):
        return frozenset()
    non_link_chars: Counter[Position | None] = Counter()
    for block in page.blocks:
        non_link_chars[block.furniture] += len(block.text) * (1 - block.link_density)
    for title in titles:
        has_main_content = (
            title.article
            or 2 * non_link_chars[title.furniture] > non_link_chars.total()
        )
        if has_main_content and title.furniture in page.around_title:
            return page.around_title[title.furniture]
    return frozenset()


class _Element(NamedTuple):
    tag: str
    zone: Zone
    block_tag: str
    block_zone: Zone
    in_link: bool
    position: Position | None = None
    article: Position | None = None
    furniture_depth: int = 0
    doubtful: Position | None = None
    is_advert: bool = False


class _BlockParser(HTMLParser):
    """Parses one page, ignoring attributes and form tags at the `unlabelled` positions.

    Attributes:
        around_title: maps each boilerplate element that contains a title to the positions of the
            elements from it down to its first title.
    """

    def __init__(self, html: str, unlabelled: frozenset[Position] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.around_title: dict[Position, frozenset[Position]] = {}
        self._unlabelled = unlabelled
        self._open = [_Element("", Zone.UNMARKED, "", Zone.UNMARKED, False)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._after_break = False
        self.feed(html)
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            self._close("p")
            if self._open[-1].block_tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self._close(self._open[-1].block_tag)
        elif tag == "br":
            if self._after_break:
                self._end_block()
            self._parts.append(" ")
            self._after_break = True
        if tag not in VOID_TAGS:
            self._open.append(self._new_element(tag, dict(attrs)))
            self._open_tags[tag] += 1
        if tag == "h1" and (depth := self._open[-1].furniture_depth):
            boilerplate_pos = self._open[depth].position
            if boilerplate_pos not in self.around_title:
                self.around_title[boilerplate_pos] = frozenset(
                    e.position for e in self._open[depth:]
                )

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        is_inline_advert = (
            element.is_advert and element.block_zone is not Zone.FURNITURE
        )
        if element.zone is Zone.UNSEEN or is_inline_advert:
            return
        self._parts.append(data)
        self._after_break &= data.isspace()
        if element.in_link:
            self._link_chars += sum(map(str.isalnum, data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as a comment, as browsers do, instead of failing on unknown types."""
        return self.parse_bogus_comment(i, report)

    def _new_element(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        parent, position = self._open[-1], self.getpos()
        if position in self._unlabelled:
            labels = _Labels()
            zone = (
                parent.zone
                if tag == "form"
                else _classify_zone(tag, {}, labels, parent.zone)
            )
        else:
            labels = _extract_labels(tag, attributes)
            zone = _classify_zone(tag, attributes, labels, parent.zone)
        block = (
            (tag, zone) if tag in BLOCK_TAGS else (parent.block_tag, parent.block_zone)
        )
        # An unclosed link in a menu must not extend into the article.
        in_link = parent.in_link and parent.zone is not Zone.WRAPPER
        in_link |= tag == "a" and "href" in attributes
        article_pos = position if tag == "article" else parent.article
        is_boilerplate = zone in (Zone.WRAPPER, Zone.FURNITURE)
        depth = (parent.furniture_depth or len(self._open)) if is_boilerplate else 0
        inherited_pos = None if tag in ("article", "main") else parent.doubtful
        ambiguous_pos = inherited_pos or (
            position if labels.is_doubtful and tag in BLOCK_TAGS else None
        )
        is_advert = is_boilerplate and (
            parent.is_advert or bool(labels.hints & ADVERT_HINTS)
        )
        return _Element(
            tag,
            zone,
            *block,
            in_link,
            position,
            article_pos,
            depth,
            ambiguous_pos,
            is_advert,
        )

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._open[-1]
            link_density = self._link_chars and self._link_chars / sum(
                map(str.isalnum, text)
            )
            boilerplate_pos = self._open[element.furniture_depth].position
            context = (
                element.block_zone,
                element.block_tag,
                element.article,
                boilerplate_pos,
            )
            self.blocks.append(Block(text, link_density, *context, element.doubtful))
        self._parts, self._link_chars, self._after_break = [], 0, False

    def _close(self, tag: str) -> None:
        """Close the innermost element with this tag, if any, along with its unclosed descendants."""
        target_count = self._open_tags[tag] - 1
        while 0 <= target_count < self._open_tags[tag]:
            if self._open[-1].tag in BLOCK_TAGS:
                self._end_block()
            self._open_tags[self._open.pop().tag] -= 1


class _Labels(NamedTuple):
    """An element's full `names`, its boilerplate `hints`, and whether it has ambiguous hints."""

    names: frozenset[str] = frozenset()
    hints: frozenset[str] = frozenset()
    is_doubtful: bool = False


def _classify_zone(
    tag: str, attributes: dict[str, str | None], labels: _Labels, parent_zone: Zone
) -> Zone:
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style") or ""
    )
    if (
        parent_zone is Zone.UNSEEN
        or tag in NON_CONTENT_TAGS
        or (is_hidden and tag not in ("html", "body"))
    ):
        return Zone.UNSEEN
    if tag == "main" or (tag in HEADINGS and parent_zone is Zone.ARTICLE_HEADER):
        return Zone.ARTICLE

    if parent_zone is Zone.FURNITURE or tag in BOILERPLATE_TAGS or labels.hints:
        return Zone.FURNITURE
    if tag == "header" and parent_zone is Zone.ARTICLE:
        return Zone.ARTICLE_HEADER
    if tag in WRAPPER_TAGS or "header" in labels.names:
        return Zone.WRAPPER
    if tag == "article" or (
        parent_zone is Zone.UNMARKED and ARTICLE_HINTS & labels.names
    ):
        return Zone.ARTICLE
    return parent_zone


def _extract_labels(tag: str, attributes: dict[str, str | None]) -> _Labels:
    """Extract names and hints from class, id and role. CamelCase names are split into words.

    A name with extra words, like "market-share", may just describe the topic. It is only flagged as
    ambiguous if its hint is a common word, or if it is an id, which sites often derive from a
    heading.
    """
    if not attributes or tag in ("html", "body", *HEADINGS):
        return _Labels()
    names = set()
    hints = {(attributes.get("aria-label") or "").lower()}
    is_ambiguous = False
    for key in ("class", "id", "role", "itemprop"):
        for name in (attributes.get(key) or "").split():
            if name.lower().startswith(_MODIFIER_PREFIXES):
                continue
            names.add(name.lower())
            words = {word.lower() for word in _NAME_WORD.findall(name)}
            name_hints = BOILERPLATE_HINTS & {*words, *_NAME_WORD.findall(name.lower())}
            topic_words = words - BOILERPLATE_HINTS - LAYOUT_WORDS
            if (
                name_hints
                and topic_words
                and (key == "id" or name_hints <= AMBIGUOUS_HINTS)
            ):
                is_ambiguous = True
            else:
                hints |= name_hints
    return _Labels(frozenset(names), BOILERPLATE_HINTS & hints, is_ambiguous)
