"""Locate the article and boilerplate regions of a page from its HTML markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, product

from pressbox.llm.html_blocks import HEADING_TAGS, Element, Page

# Tags, and words in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset("""
    ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer foot
    footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo related replies reply respond share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget
    """.split())
# Common prefixes and suffixes of these words, as in "topnav" and "commentlist".
_POSITION_PREFIXES = "bottom left main page right site sub top user".split()
_CONTAINER_SUFFIXES = (
    "area bar block box container form list section slot wrap wrapper".split()
)
_BOILERPLATE_NAMES = frozenset(
    map(
        "".join,
        product(
            ["", *_POSITION_PREFIXES], _BOILERPLATE_WORDS, ["", *_CONTAINER_SUFFIXES]
        ),
    )
)
# Words indicating that a name describes state or topic, as in "has-sidebar" or "tag-social".
_QUALIFIERS = frozenset("category has no tag with without".split())
_NAME_PART_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Common comment section headings, with an optional comment count.
_COMMENTS_HEADING_RE = re.compile(
    r"(\d+ )?((reader|user)s?['’]? |(add|leave|post) a )?"
    r"(comments?|repl(y|ies)|(?<=\d )responses?"
    r"|kommentare?|commentaires?|coment[aá]rios?|commenti):?( \(?\d+\)?)?",
    re.IGNORECASE,
)
# Minimum number of prose characters between the title and a comment section.
_MIN_ARTICLE_LENGTH = 150


def classify_regions(page: Page) -> tuple[list[bool], bool]:
    """Return a per-block exclusion mask, and whether the other blocks are marked up as the article."""
    blocks = page.blocks
    prose_lengths = [len(block.text) * (1 - block.link_density) for block in blocks]
    in_article = _coverage_mask(filter(_is_article, page.elements), len(blocks))
    in_boilerplate = _coverage_mask(
        _find_boilerplate_elements(page, prose_lengths, in_article), len(blocks)
    )
    in_comments = _coverage_mask(
        _find_comment_sections(page, prose_lengths, in_boilerplate), len(blocks)
    )
    candidates = [
        i for i in range(len(blocks)) if not in_boilerplate[i] and not in_comments[i]
    ]
    article_indices = [i for i in candidates if in_article[i]]
    has_title = any(blocks[i].tag == "h1" for i in article_indices)
    # An article element with no title and only a small share of the text is just a teaser.
    has_article_markup = has_title or 4 * sum(
        prose_lengths[i] for i in article_indices
    ) > sum(prose_lengths[i] for i in candidates)
    if has_article_markup:
        candidates = [
            i
            for i in candidates
            if in_article[i] or (blocks[i].tag == "h1" and not has_title)
        ]
    included = set(candidates).intersection(
        _find_article_range(page, prose_lengths, candidates)
    )
    return [i not in included for i in range(len(blocks))], has_article_markup


def _find_boilerplate_elements(
    page: Page, prose_lengths: Sequence[float], in_article: Sequence[bool]
) -> list[Element]:
    """Find elements whose tag, class, id or role indicates boilerplate, skipping page wrappers."""
    cumulative_prose = [0, *accumulate(prose_lengths)]
    cumulative_titles = [0, *accumulate(block.tag == "h1" for block in page.blocks)]
    main = next((element for element in page.elements if element.tag == "main"), None)

    def wraps_page(element: Element) -> bool:
        if (
            2 * (cumulative_prose[element.end] - cumulative_prose[element.start])
            <= cumulative_prose[-1]
        ):
            return False
        if main and element.start <= main.start < main.end <= element.end:
            return True
        if not cumulative_titles[-1]:
            return element.tag == "form"
        return cumulative_titles[element.end] > cumulative_titles[element.start]

    def is_boilerplate(element: Element) -> bool:
        if element.start == element.end or element.tag in ("html", "body", "main"):
            return False
        words = _extract_name_words(element, page.blocks[element.start].text)
        if "header" in (element.tag, *words) and words.isdisjoint(
            {"article", "entry", "post"}
        ):
            return not in_article[element.start]
        has_boilerplate_name = (
            element.tag in _BOILERPLATE_TAGS or not _BOILERPLATE_NAMES.isdisjoint(words)
        )
        return has_boilerplate_name and not wraps_page(element)

    return list(filter(is_boilerplate, page.elements))


def _find_comment_sections(
    page: Page, prose_lengths: Sequence[float], in_boilerplate: Sequence[bool]
) -> Iterator[Element]:
    """Yield the spans from a heading such as "3 comments" to the end of its parent element.

    A matching heading is skipped if no article text precedes it (a byline) or if another section
    follows it (one of the article's own topics).
    """
    prose_since_title = [0.0]
    for block, length, is_boilerplate in zip(
        page.blocks, prose_lengths, in_boilerplate
    ):
        prose_since_title.append(
            0
            if block.tag == "h1"
            else prose_since_title[-1] + length * (not is_boilerplate)
        )
    next_section = dict.fromkeys(HEADING_TAGS, len(page.blocks))
    for i, block in reversed(list(enumerate(page.blocks))):
        if block.tag not in HEADING_TAGS:
            continue
        if (
            block.tag == "h1"
            or block.link_density
            or not _COMMENTS_HEADING_RE.fullmatch(block.text)
        ):
            next_section.update({tag: i for tag in HEADING_TAGS if tag >= block.tag})
        elif (
            prose_since_title[i] >= _MIN_ARTICLE_LENGTH
            and next_section[block.tag] >= block.parent.end
        ):
            yield Element("section", {}, i, block.parent.end)


def _find_article_range(
    page: Page, prose_lengths: Sequence[float], candidates: Sequence[int]
) -> range:
    """Return the block range of the smallest element enclosing the title and the article body.

    The body is the element with the most paragraph text. The range is never just part of an
    article element, nor one of several sections with the same tag and class.
    """
    prose_by_parent: Counter[Element] = Counter()
    for i in candidates:
        prose_by_parent[page.blocks[i].parent] += prose_lengths[i] * (
            page.blocks[i].tag == "p"
        )
    body = max(+prose_by_parent, key=prose_by_parent.get, default=None)
    title_indices = [
        i for i in candidates if page.blocks[i].tag == "h1" and body and i < body.end
    ]
    if not title_indices:
        return range(len(page.blocks))
    start = min(title_indices[-1], body.start)
    ancestors = [
        elem for elem in page.elements if elem.start <= start and body.end <= elem.end
    ]
    article_depths = [
        depth for depth, elem in enumerate(ancestors, 1) if elem.tag == "article"
    ]
    signature_counts = Counter(map(_element_signature, page.elements))
    for element in reversed(ancestors[: max(article_depths, default=len(ancestors))]):
        if (
            _element_signature(element) is None
            or signature_counts[_element_signature(element)] == 1
        ):
            return range(element.start, element.end)
    return range(len(page.blocks))


def _element_signature(element: Element) -> tuple[str, str] | None:
    classes = element.attributes.get("class", "")
    return (
        (element.tag, classes)
        if classes or element.tag in ("article", "section")
        else None
    )


def _is_article(element: Element) -> bool:
    names = (
        element.tag,
        element.attributes.get("role"),
        element.attributes.get("itemprop"),
    )
    return not {"article", "articleBody", "main"}.isdisjoint(names)


def _extract_name_words(element: Element, text: str) -> set[str]:
    """Return the lowercase words in an element's class, id and role attributes.

    A heading id that just repeats its ``text`` is ignored, since it is an anchor and not a role.
    """
    names = {key: element.attributes.get(key, "") for key in ("class", "id", "role")}
    if element.tag in HEADING_TAGS and _split_identifier(
        names["id"]
    ) == _split_identifier(text):
        del names["id"]
    parts = map(_split_identifier, " ".join(names.values()).split())
    return {word for words in parts if _QUALIFIERS.isdisjoint(words) for word in words}


def _split_identifier(name: str) -> list[str]:
    return [part.lower() for part in _NAME_PART_RE.findall(name)]


def _coverage_mask(elements: Iterable[Element], num_blocks: int) -> list[bool]:
    deltas = [0] * (num_blocks + 1)
    for element in elements:
        deltas[element.start] += 1
        deltas[element.end] -= 1
    return [depth > 0 for depth in accumulate(deltas[:-1])]
