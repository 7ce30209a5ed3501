"""Extract the main text of web pages with a two-pass block classifier (Pomikálek, 2011).

The first pass classifies each block independently. Prose is long and has a high stop word density;
menus and teasers have a high link density. Short blocks are ambiguous, so the second pass labels
them from their nearest classified neighbours, since main text and boilerplate both occur in runs.

The first pass also uses markup. Blocks in menus, footers, adverts, comments and the like are
boilerplate even if they look like prose, as are blocks outside a marked-up article. Text metrics
take precedence over ambiguous names such as "related-work". The second pass treats a marked-up
article's boundaries as main text, which preserves short or table-only articles.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum, auto

import pyarrow as pa
from pyspark.sql import DataFrame

from remitweave.llm.frames import compute_text_metrics
from remitweave.llm.html_blocks import HEADINGS, Block, Zone, split_into_blocks
from remitweave.llm.stop_words import STOP_WORDS
from remitweave.llm.words import as_list

# Comment section headings: "Comments (3)", "12 replies", "Leave a comment".
_COMMENTS = "comments|kommentare|commentaires|comentarios|comentários|commenti|reacties"
_COMMENTS_HEADING = re.compile(
    rf"(?:\d+ |readers?['’]? |user )?(?:{_COMMENTS})(?: \(\d+\))?:?"
    r"|(?:\d+|(?:add|leave|post) a) (?:comment|reply|replies|responses?)",
    re.IGNORECASE,
)
# Advert labels and cookie notice prefixes.
_NOTICE = re.compile(
    r"(?:advertisement|sponsored(?: content)?|anzeige|werbung|publicité|publicidad)\W*\Z"
    r"|(?:we|this (?:web)?site) uses? cookies",
    re.IGNORECASE,
)
_OTHER_SCRIPT = re.compile(r"[^\W\x00-\u024f]")
_WIDE_CHARACTER = re.compile(r"[\u3040-\u9fff\uac00-\ud7a3]")
# Short blocks with these tags continue the preceding prose.
_CONTINUING_TAGS = frozenset("blockquote dd dt li pre".split())


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass block classification.

    Attributes:
        short_chars: blocks below this length are classified from their neighbours.
        long_chars: prose of at least this length is main text; shorter prose needs a GOOD neighbour.
        stop_density: the fraction of `stop_words` above which a block is prose. Blocks mostly in
            a non-Latin script are classified by length and link density only.
        link_density: blocks with a higher fraction of characters in links are boilerplate.
        article_link_density: the link density limit inside a marked-up article, where linked
            headings and paragraphs are classified from their neighbours.
    """

    short_chars: int = 70
    long_chars: int = 200
    stop_density: float = 0.12
    link_density: float = 0.33
    article_link_density: float = 0.75
    stop_words: frozenset[str] = STOP_WORDS


class _Label(Enum):
    GOOD = auto()
    BAD = auto()
    LIKELY = auto()
    SHORT = auto()


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add the main `text` of each page's full `html`, and `n_chars`, its length in code points.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in page order. Null, empty and boilerplate-only pages produce an empty string.
    Rows are processed independently, so no shuffle is needed.
    """

    def extract_batch(htmls: pa.Array) -> dict[str, list]:
        texts = [main_text(html, rules) for html in as_list(htmls)]
        return {"text": texts, "n_chars": list(map(len, texts))}

    return pages.withColumns(
        compute_text_metrics(extract_batch, "text string, n_chars long", "html")
    )


def main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text of a single HTML page."""
    blocks = _with_article_marked(split_into_blocks(html), rules)
    labels = [_judge_alone(block, rules) for block in blocks]
    prose_regions = {
        None,
        *(b.doubtful for b, label in zip(blocks, labels) if label is _Label.GOOD),
    }
    labels = [
        label if b.doubtful in prose_regions else _Label.BAD
        for b, label in zip(blocks, labels)
    ]
    comments_start = _start_of_comments(blocks, labels)
    labels[comments_start:] = [_Label.BAD] * (len(labels) - comments_start)
    if _Label.GOOD not in labels:
        labels = [_Label.GOOD if label is _Label.LIKELY else label for label in labels]

    has_article = any(block.zone is Zone.ARTICLE for block in blocks)
    edge_label = _Label.GOOD if has_article else _Label.BAD
    # Treat non-article blocks as neutral so an inline advert does not split the article.
    context = [
        _Label.SHORT if has_article and block.zone is not Zone.ARTICLE else label
        for block, label in zip(blocks, labels)
    ]
    before = _nearest_decided(context, edge_label)
    after = _nearest_decided(context[::-1], edge_label)[::-1]
    keep_mask = map(_judge_in_context, blocks, labels, before, after)
    return "\n".join(block.text for block, keep in zip(blocks, keep_mask) if keep)


def _with_article_marked(blocks: list[Block], rules: BlockRules) -> list[Block]:
    """Return all blocks, assigning the article zone only where the content confirms the markup."""
    blocks = [
        b._replace(zone=Zone.ARTICLE) if _is_lead(b, rules) else b for b in blocks
    ]
    if article_block_ids := set(map(id, _marked_article(blocks, rules))):
        zones = (
            Zone.ARTICLE if id(block) in article_block_ids else Zone.FURNITURE
            for block in blocks
        )
    else:
        zones = (
            Zone.UNMARKED if block.zone is Zone.ARTICLE else block.zone
            for block in blocks
        )
    return [block._replace(zone=zone) for block, zone in zip(blocks, zones)]


def _is_lead(block: Block, rules: BlockRules) -> bool:
    """Return whether the block is a lead paragraph in the article header, not a byline or date."""
    is_header_text = (
        block.zone is Zone.ARTICLE_HEADER and block.link_density <= rules.link_density
    )
    return (
        is_header_text
        and _length(block.text) >= rules.short_chars
        and _is_prose(block.text, rules)
    )


def _marked_article(blocks: list[Block], rules: BlockRules) -> list[Block]:
    """Return the narrowest marked-up region containing the title or most of the prose, if any."""
    blocks = [block for block in blocks if block.zone in (Zone.UNMARKED, Zone.ARTICLE)]
    marked_blocks = [block for block in blocks if block.zone is Zone.ARTICLE]

    def count_prose_chars(region: list[Block]) -> int:
        return sum(len(b.text) for b in region if _judge_alone(b, rules) is _Label.GOOD)

    # Article elements next to or nested in the one with the title are teasers and comments.
    element_blocks = [block for block in marked_blocks if block.article]
    titled_articles = {block.article for block in element_blocks if block.tag == "h1"}
    main_blocks = [
        block for block in element_blocks if block.article in titled_articles
    ]
    if len(main_blocks) < len(element_blocks) and count_prose_chars(main_blocks):
        return main_blocks
    for region in filter(None, (element_blocks, marked_blocks)):
        if any(block.tag == "h1" for block in region):
            return region
        if 2 * count_prose_chars(region) >= count_prose_chars(blocks):
            titles = [
                block
                for block in blocks[: blocks.index(region[0])]
                if block.tag == "h1"
            ]
            return titles[-1:] + region
    return []


def _judge_alone(block: Block, rules: BlockRules) -> _Label:
    in_article = block.zone is Zone.ARTICLE
    if not in_article and (block.zone is not Zone.UNMARKED or "©" in block.text):
        return _Label.BAD
    if block.link_density > (
        rules.article_link_density if in_article else rules.link_density
    ):
        allows_links = block.tag == "h1" or (
            in_article and block.tag in ("p", *HEADINGS)
        )
        return _Label.SHORT if allows_links else _Label.BAD
    length = _length(block.text)
    if length < rules.long_chars and block.tag != "h1" and _NOTICE.match(block.text):
        return _Label.BAD
    if length < rules.short_chars or block.tag in HEADINGS:
        return _Label.SHORT
    if not _is_prose(block.text, rules):
        return _Label.LIKELY if in_article else _Label.BAD
    return _Label.GOOD if length >= rules.long_chars else _Label.LIKELY


def _length(text: str) -> int:
    """Return the weighted length; a CJK character carries about as much as three letters."""
    return len(text) + (0 if text.isascii() else 2 * len(_WIDE_CHARACTER.findall(text)))


def _is_prose(text: str, rules: BlockRules) -> bool:
    words = text.lower().replace(",", " ").replace(".", " ").split()
    if sum(map(rules.stop_words.__contains__, words)) > rules.stop_density * len(words):
        return True
    return 2 * len(_OTHER_SCRIPT.findall(text)) > len(text)


def _start_of_comments(blocks: list[Block], labels: list[_Label]) -> int:
    """Return the index of the trailing comment section's heading, or `len(blocks)` if absent.

    A comments heading is treated as part of the article if no prose precedes it, or if a later
    section of the same or a higher heading level contains prose.
    """
    prose_indices = (
        i for i, label in enumerate(labels) if label in (_Label.GOOD, _Label.LIKELY)
    )
    start, prose_follows, later_headings = len(blocks), False, set()
    for i in reversed(range(next(prose_indices, len(blocks)), len(blocks))):
        block = blocks[i]
        if block.tag not in HEADINGS:
            prose_follows |= labels[i] is _Label.GOOD
        elif labels[i] is _Label.BAD:
            continue
        elif _COMMENTS_HEADING.fullmatch(block.text) and all(
            block.tag < t for t in later_headings
        ):
            start, prose_follows, later_headings = i, False, set()
        elif prose_follows:
            later_headings.add(block.tag)
    return start


def _nearest_decided(
    labels: Iterable[_Label], edge_label: _Label
) -> list[tuple[bool, bool]]:
    """Return `(is_good, is_prose)` flags for the context preceding each block.

    `is_good` means the last GOOD or BAD label was GOOD. `is_prose` means it was GOOD or a LIKELY
    label has occurred since.
    """
    contexts = []
    is_good = edge_label is _Label.GOOD
    is_prose = edge_label is _Label.GOOD
    for label in labels:
        contexts.append((is_good, is_prose))
        if label is _Label.LIKELY:
            is_prose = True
        elif label is not _Label.SHORT:
            is_good = is_prose = label is _Label.GOOD
    return contexts


def _judge_in_context(
    block: Block, label: _Label, before: tuple[bool, bool], after: tuple[bool, bool]
) -> bool:
    (good_before, prose_before), (good_after, prose_after) = before, after
    if label in (_Label.GOOD, _Label.BAD):
        return label is _Label.GOOD
    if label is _Label.LIKELY or block.zone is Zone.ARTICLE or block.tag == "p":
        return good_before or good_after
    if (block.tag in HEADINGS and good_after) or (
        block.tag in _CONTINUING_TAGS and good_before
    ):
        return True
    return (good_before or good_after) and prose_before and prose_after
