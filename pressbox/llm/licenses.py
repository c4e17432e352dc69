"""Detect licence texts and notices by matching templates on the Dice coefficient of word bigrams.

A licence is usually a small part of its document, so the text is first narrowed to candidate
passages: runs of bigrams that occur in some template, with only short gaps. Size bounds prune most
templates for a passage, and the rest are scored with a sliding window of the template's length.
Related licences have similar wording, so only the best non-overlapping matches are kept.

The scan is a single column expression and requires no shuffle.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressbox.llm.frames import let, with_derived_columns
from pressbox.llm.license_templates import TEMPLATES

# A passage ends when the next template bigram is more than MAX_GAP positions away. It is then
# extended by MARGIN bigrams on each side.
MAX_GAP = 10
MARGIN = 2

_TEMPLATES_SCHEMA = """array<struct<
    license: string, bigrams: array<string>, essential: array<string>, length: int, needed: int
>>"""
# ``rank`` is ``-dice`` times the number of matched bigrams, so the best candidate sorts first.
_CANDIDATES_SCHEMA = (
    "array<struct<rank: double, license: string, first: int, last: int, dice: double>>"
)
_MATCHES_SCHEMA = "array<struct<license: string, dice: double>>"


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add all detected ``licenses``, plus the top-ranked ``license`` and its ``dice`` score.

    ``templates`` maps each licence to its text variants. A match must contain every word that the
    template puts in square brackets, such as the version. Matching ignores case, punctuation and
    layout, and treats "licence" as "license". Matches are ranked by Dice coefficient times the
    number of matched bigrams, so a full licence outranks a short notice. Ties are broken by name,
    then by position.

    If nothing matches, as with null, empty or one-word text, the list is empty, ``license`` is null
    and ``dice`` is 0. Each row is scanned independently and without truncation. Empty input returns
    no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    prepared_templates = _prepare_templates(
        docs.sparkSession, templates, Fraction(str(threshold))
    )
    prefilter_bigrams = _select_prefilter_bigrams(prepared_templates)

    def match_bigrams(bigrams: Column) -> Column:
        passages = F.filter(
            _find_candidate_passages(bigrams, prepared_templates),
            lambda passage: F.exists(
                passage, lambda bigram: bigram.isin(prefilter_bigrams)
            ),
        )
        passage_matches = F.transform(
            passages,
            lambda passage: _select_non_overlapping(
                _candidates(passage, prepared_templates, threshold)
            ),
        )
        return _best_per_license(F.flatten(passage_matches))

    def find_matches(words: Column) -> Column:
        matches = F.when(
            _contains_any_bigram(words, prefilter_bigrams),
            let(_to_bigrams(words), match_bigrams),
        )
        return matches.otherwise(F.array().cast(_MATCHES_SCHEMA))

    return with_derived_columns(
        docs,
        let(_tokenize(F.col("text")), find_matches),
        lambda matches: {
            "license": F.get(matches, 0)["license"],
            "dice": F.zeroifnull(F.get(matches, 0)["dice"]),
            "licenses": matches,
        },
    )


def _tokenize(text: Column) -> Column:
    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)


def _to_bigrams(words: Column) -> Column:
    return F.array_compact(
        F.transform(words, lambda word, idx: _bigram_at(words, word, idx))
    )


def _bigram_at(words: Column, word: Column, idx: Column) -> Column:
    return F.concat(word, F.lit(" "), F.get(words, idx + 1))


def _prepare_templates(
    spark: SparkSession, templates: Mapping[str, Sequence[str]], threshold: Fraction
) -> list[dict]:
    """Tokenize templates like documents and return their bigrams and minimum overlap, ``needed``."""

    def extract_bigrams(text: Column) -> Column:
        return let(_tokenize(text), _to_bigrams)

    def parse_template(text: Column) -> Column:
        bracketed = F.regexp_extract_all(text, F.lit(r"\[([^\]]*)\]"))
        return F.array(
            extract_bigrams(text), F.flatten(F.transform(bracketed, extract_bigrams))
        )

    names = [name for name, variants in templates.items() for _ in variants]
    texts = _foldable_literal(
        [text for variants in templates.values() for text in variants], "array<string>"
    )
    (parsed,) = spark.range(1).select(F.transform(texts, parse_template)).first()
    if not parsed or not all(bigrams for bigrams, _ in parsed):
        raise ValueError("There must be templates, and each needs two words at least")
    return [
        {
            "license": name,
            "bigrams": sorted(set(bigrams)),
            "essential": required_bigrams,
            "length": len(bigrams),
            "needed": math.ceil(len(set(bigrams)) * threshold / (2 - threshold)),
        }
        for name, (bigrams, required_bigrams) in zip(names, parsed)
    ]


def _select_prefilter_bigrams(templates: list[dict]) -> list[str]:
    """Select bigrams such that every match contains at least one of them.

    Each template contributes one required bigram or, if it has none, one more bigram than a match
    is allowed to miss.
    """
    prefilter_bigrams = set()
    for template in templates:
        max_missing = (
            0
            if template["essential"]
            else len(template["bigrams"]) - template["needed"]
        )
        longest_first = sorted(
            template["essential"] or template["bigrams"], key=len, reverse=True
        )
        prefilter_bigrams.update(longest_first[: max_missing + 1])
    return sorted(prefilter_bigrams)


def _contains_any_bigram(words: Column, bigrams: list[str]) -> Column:
    first_words = sorted({bigram.split(" ")[0] for bigram in bigrams})

    def starts_bigram(word: Column, idx: Column) -> Column:
        return word.isin(first_words) & _bigram_at(words, word, idx).isin(bigrams)

    return F.size(F.filter(words, starts_bigram)) > 0


def _find_candidate_passages(bigrams: Column, templates: list[dict]) -> Column:
    vocabulary = sorted(
        {bigram for template in templates for bigram in template["bigrams"]}
    )

    def slice_with_margin(first: Column, last: Column) -> Column:
        start = F.greatest(first - MARGIN, F.lit(0))
        return F.slice(bigrams, start + 1, last + MARGIN - start + 1)

    def split_on_gaps(positions: Column) -> Column:
        def find_boundaries(direction: int) -> Column:
            def is_boundary(position: Column, idx: Column) -> Column:
                return ~(
                    F.abs(F.get(positions, idx + direction) - position) <= MAX_GAP
                ).eqNullSafe(True)

            return F.filter(positions, is_boundary)

        return F.zip_with(find_boundaries(-1), find_boundaries(1), slice_with_margin)

    hit_positions = F.transform(
        bigrams, lambda bigram, idx: F.when(bigram.isin(vocabulary), idx)
    )
    return let(F.array_compact(hit_positions), split_on_gaps)


def _candidates(passage: Column, templates: list[dict], threshold: float) -> Column:
    """Return each template's best matching window in the passage, if it has one."""

    def find_best_window(template: Column) -> Column:
        def score_window_at(start: Column) -> Column:
            window = F.slice(passage, start, template["length"])
            return let(
                F.array_distinct(window),
                lambda distinct_bigrams: match_window(distinct_bigrams, start),
            )

        def match_window(window: Column, start: Column) -> Column:
            def build_match(overlap: Column) -> Column:
                dice = 2 * overlap / (F.size(window) + F.size(template["bigrams"]))
                has_required = (
                    F.size(F.array_except(template["essential"], window)) == 0
                )
                span = (start, start + template["length"])
                match = F.struct(-dice * overlap, template["license"], *span, dice)
                return F.when((dice >= threshold) & has_required, match)

            return let(
                F.size(F.array_intersect(window, template["bigrams"])), build_match
            )

        last_start = F.greatest(F.size(passage) - template["length"] + 1, F.lit(1))
        return F.array_min(
            F.transform(F.sequence(F.lit(1), last_start), score_window_at)
        )

    def prune_templates(distinct_bigrams: Column) -> Column:
        def could_match(template: Column) -> Column:
            has_required = F.forall(
                template["essential"],
                lambda bigram: F.array_contains(distinct_bigrams, bigram),
            )
            shared = F.array_intersect(distinct_bigrams, template["bigrams"])
            min_overlap = template["needed"]
            return (
                (F.size(distinct_bigrams) >= min_overlap)
                & has_required
                & (F.size(shared) >= min_overlap)
            )

        return F.filter(_foldable_literal(templates, _TEMPLATES_SCHEMA), could_match)

    windows = F.transform(
        let(F.array_distinct(passage), prune_templates), find_best_window
    )
    return F.array_compact(windows).cast(_CANDIDATES_SCHEMA)


def _select_non_overlapping(candidates: Column) -> Column:
    """Greedily select candidates in rank order, skipping any that overlap one already selected."""

    def append_if_disjoint(selected: Column, candidate: Column) -> Column:
        def overlaps(other: Column) -> Column:
            return (other["first"] <= candidate["last"]) & (
                candidate["first"] <= other["last"]
            )

        return F.when(F.exists(selected, overlaps), selected).otherwise(
            F.array_append(selected, candidate)
        )

    return F.aggregate(
        F.sort_array(candidates), F.array().cast(_CANDIDATES_SCHEMA), append_if_disjoint
    )


def _best_per_license(matches: Column) -> Column:
    def deduplicate_by_license(ranked: Column) -> Column:
        def get_best_match(name: Column) -> Column:
            return F.struct(
                name,
                F.filter(ranked, lambda match: match["license"] == name)[0]["dice"],
            )

        return F.transform(F.array_distinct(ranked["license"]), get_best_match).cast(
            _MATCHES_SCHEMA
        )

    return let(F.sort_array(matches), deduplicate_by_license)


def _foldable_literal(value: list, schema: str) -> Column:
    """Encode a large constant as a single plan node that is constant-folded before tasks run."""
    return F.from_json(F.lit(json.dumps(value)), schema)
