"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass classifies each block by length, link density and stop-word density, leaving short
and doubtful blocks undecided. The second pass resolves these from the nearest decided blocks
(Pomikálek, "Removing boilerplate and duplicate content from web corpora", 2011).

User comments and cookie notices look like prose, so the first pass also uses the markup around
each block. Pages are processed independently, with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pressbox.llm.arrays import text_udf
from pressbox.llm.frames import with_derived_columns
from pressbox.llm.html_blocks import HEADING_TAGS, Block, Page
from pressbox.llm.page_regions import classify_regions

# The most common function words in English, German, French, Spanish, Italian and Portuguese.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he his i in is it not of on or she that the
    their they this to was we were which will with you
    auch auf das dem den der des die ein eine er es für im ist mit nicht sich sie und von zu
    au avec ce dans de du elle en est et il la le les ne par pas pour que qui sur un une
    al como con del el las lo los más no para por se su una y
    che della di e è non per
    com da do em não o os um uma
    """.split())

_WORD_RE = re.compile(r"[^\W\d_]+")

GOOD = "good"
BAD = "bad"
DOUBTFUL = "doubtful"
SHORT = "short"

_BLOCKS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "text": pa.string(),
            "link_density": pa.float64(),
            "stop_density": pa.float64(),
            "label": pa.string(),
            "kept": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class BlockThresholds:
    """Thresholds for the first (context-free) pass. Lengths are in characters."""

    stop_words: frozenset[str] = STOP_WORDS
    short_below: int = 70
    long_from: int = 150
    min_stop_density: float = 0.08
    good_stop_density: float = 0.16
    max_link_density: float = 0.5

    def stop_density(self, text: str) -> float:
        """Return the fraction of words (runs of letters) in ``text`` that are stop words."""
        words = _WORD_RE.findall(text.lower())
        return (
            sum(map(self.stop_words.__contains__, words)) / len(words) if words else 0.0
        )

    def label(self, block: Block, stop_density: float, lenient: bool) -> str:
        """Classify a single block. If ``lenient``, low stop-word density is doubtful, not bad."""
        if block.link_density > self.max_link_density:
            return BAD
        if len(block.text) < self.short_below:
            return SHORT
        if len(block.text) >= self.long_from and stop_density >= self.good_stop_density:
            return GOOD
        return DOUBTFUL if lenient or stop_density >= self.min_stop_density else BAD


def extract_main_text(
    pages: DataFrame, thresholds: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Add the main ``text`` of each row's ``html``, and ``n_chars``, its length in code points.

    Character references are decoded, whitespace within a block is collapsed, and the kept blocks
    are joined with newlines in page order. A null, empty or boilerplate-only page yields empty
    text. Pages are parsed in full regardless of length or nesting depth. Duplicate rows get the
    same text, no other column is read, and empty input returns no rows.
    """
    kept_texts = F.filter(
        _extract_classified_blocks(thresholds), lambda block: block["kept"]
    )["text"]
    return with_derived_columns(
        pages,
        F.array_join(kept_texts, "\n"),
        lambda text: {"text": text, "n_chars": F.length(text).cast("long")},
    )


def classify_blocks(
    pages: DataFrame, thresholds: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Add all ``blocks`` of each page, to show why ``extract_main_text`` keeps or drops them.

    Each block has its text, both densities, its first-pass ``label`` and a ``kept`` flag.
    """
    return pages.withColumn("blocks", _extract_classified_blocks(thresholds))


def _extract_classified_blocks(thresholds: BlockThresholds) -> Column:
    def classify_page(html: bytes) -> list[tuple]:
        page = Page(html.decode(errors="replace"))
        densities = [thresholds.stop_density(block.text) for block in page.blocks]
        excluded, has_article_markup = classify_regions(page)
        labels = _classify_context_free(
            page.blocks, densities, excluded, has_article_markup, thresholds
        )
        keep_mask = _classify_context_sensitive(
            page.blocks, labels, excluded, has_article_markup
        )
        classified = zip(page.blocks, densities, labels, keep_mask)
        return [
            (block.text, block.link_density, *result) for block, *result in classified
        ]

    def classify_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            map(classify_page, html_batch.to_pylist()),
            _BLOCKS_ARROW_TYPE,
            size=len(html_batch),
        )

    html = F.coalesce("html", F.lit("")).cast("binary")
    return text_udf(classify_batch, from_arrow_type(_BLOCKS_ARROW_TYPE).simpleString())(
        html
    )


def _classify_context_free(
    blocks: Sequence[Block],
    densities: Sequence[float],
    excluded: Sequence[bool],
    has_article_markup: bool,
    thresholds: BlockThresholds,
) -> list[str]:
    """Label each block. If none is good, promote the longest undecided one (the first on ties)."""
    is_known_language = any(
        density >= thresholds.min_stop_density
        and len(block.text) >= thresholds.short_below
        and not is_excluded
        for block, density, is_excluded in zip(blocks, densities, excluded)
    )
    lenient = has_article_markup or not is_known_language
    labels = [
        (
            BAD
            if is_excluded
            else thresholds.label(
                block, density, lenient or block.tag in {"p", "pre", *HEADING_TAGS}
            )
        )
        for block, density, is_excluded in zip(blocks, densities, excluded)
    ]
    candidates = [i for i, label in enumerate(labels) if label != BAD]
    if candidates and GOOD not in labels:
        labels[max(candidates, key=lambda i: len(blocks[i].text))] = GOOD
    return labels


def _classify_context_sensitive(
    blocks: Sequence[Block],
    labels: Sequence[str],
    excluded: Sequence[bool],
    has_article_markup: bool,
) -> list[bool]:
    """Return a keep flag per block, resolving undecided ones from their nearest decided neighbors.

    If the two neighbors disagree, a block is kept when it is doubtful, the title, a heading before
    good content, part of a marked-up article, or in the same element as the good neighbor. The
    boundary of a marked-up article counts as good.
    """
    decided = [i if label in (GOOD, BAD) else None for i, label in enumerate(labels)]
    prev_decided = list(accumulate(decided, _forward_fill))
    next_decided = list(accumulate(reversed(decided), _forward_fill))[::-1]

    def is_good(neighbor: int | None) -> bool:
        return (
            has_article_markup
            if neighbor is None or excluded[neighbor]
            else labels[neighbor] == GOOD
        )

    def should_keep(i: int) -> bool:
        if decided[i] is not None:
            return labels[i] == GOOD
        block = blocks[i]
        next_is_good = is_good(next_decided[i])
        if is_good(prev_decided[i]) == next_is_good:
            return next_is_good
        if block.tag in HEADING_TAGS:
            return next_is_good or block.tag == "h1"
        if has_article_markup or labels[i] == DOUBTFUL:
            return True
        good_block = blocks[next_decided[i] if next_is_good else prev_decided[i]]
        shares_element = good_block.parent.start <= i < good_block.parent.end
        return shares_element and (
            block.tag == good_block.tag or block.tag in ("li", "p", "blockquote")
        )

    return [should_keep(i) for i in range(len(blocks))]


def _forward_fill(earlier: int | None, own: int | None) -> int | None:
    return earlier if own is None else own
