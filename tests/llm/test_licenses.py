"""Tests for license detection. All notices and copyright holders are synthetic."""

from __future__ import annotations

import random
import re
import textwrap
from itertools import pairwise

import pytest

from pressbox.llm.license_templates import TEMPLATES
from pressbox.llm.licenses import MARGIN, MAX_GAP, scan_licenses
from tests.builders import index_by_key
from tests.llm.corpus import (
    assert_preserves_conflicting_columns,
    count_rows_by,
    documents,
    prose,
    add_conflicting_columns,
)


def test_each_template_matches_its_license(spark):
    rows = [
        (0, text, name) for name, variants in TEMPLATES.items() for text in variants
    ]
    actual = count_rows_by(
        scan_licenses(documents(spark, rows)), "lang", "license", "dice"
    )
    assert set(actual) == {(name, name, 1.0) for name in TEMPLATES}


def test_detects_licenses_embedded_in_text(spark):
    prefix, suffix = prose(1, 50_000), prose(2, 300)
    modified_mit = TEMPLATES["MIT"][0].replace(
        "THE AUTHORS OR COPYRIGHT HOLDERS", "WREN ASHBY"
    )
    header = textwrap.indent(
        f"Copyright (c) 2020 Wren Ashby\n{modified_mit}", " * ", lambda _: True
    )
    cases = [
        (f"/*\n{header} */\n{suffix}", ["MIT"]),
        (f"{prefix}\nRELEASED under the  M-I-T licence\n{suffix}", []),
        (f"{prefix}\nRELEASED under the  MIT licence\n{suffix}", ["MIT"]),
        (
            f"© 2020 Ashby Ltd. All rights reserved. {suffix}",
            ["LicenseRef-All-Rights-Reserved"],
        ),
        (
            "Released under the MIT License\n" * 2 + "Released under the ISC License",
            ["ISC", "MIT"],
        ),
        (
            "The cyclist had no license, and all rights of way were reserved for the bus.",
            [],
        ),
    ]
    docs = documents(spark, enumerate(text for text, _ in cases))
    actual = index_by_key(scan_licenses(docs), "doc_id")
    for n, (_, expected) in enumerate(cases):
        assert [match["license"] for match in actual[n]["licenses"]] == expected
    assert 0.9 < actual[0]["dice"] < 1


def test_distinguishes_similar_licenses(spark):
    reserved = "LicenseRef-All-Rights-Reserved"
    gnu = "This work is licensed under the GNU"
    cc_notice = (
        "This work is licensed under a Creative Commons {} International License."
    )
    lgpl_notice = TEMPLATES["LGPL-2.1"][1].replace("program", "library")
    cases = {
        f"{gnu} General Public License, version 3.": ["GPL-3.0"],
        f"{gnu} General Public License, version 1.": [],
        f"{gnu} Lesser General Public License, version 3.": ["LGPL-3.0"],
        f"{gnu} Affero General Public License v3.0.": ["AGPL-3.0"],
        lgpl_notice: ["LGPL-2.1"],
        "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\nIt incorporates the terms and "
        "conditions of version 3 of the GNU General Public License.": ["LGPL-3.0"],
        cc_notice.format("Attribution 4.0"): ["CC-BY-4.0"],
        cc_notice.format("Attribution-NonCommercial 4.0"): ["CC-BY-NC-4.0"],
        cc_notice.format("Attribution 2.5"): [],
        "Creative Commons Legal Code\n\nCC0 1.0 Universal": ["CC0-1.0"],
        f"Wren. All rights reserved. {TEMPLATES['BSD-3-Clause'][0]}": [
            "BSD-3-Clause",
            reserved,
        ],
        TEMPLATES["ISC"][0] + TEMPLATES["BSD-2-Clause"][0]: ["BSD-2-Clause", "ISC"],
        "This project is licensed under the MIT License.": ["MIT"],
        "// SPDX-License-Identifier: MIT\nint main() {}": ["MIT"],
        "We met under the MIT dome. This project is licensed under the Ashby License.": [],
    }
    actual = scan_licenses(documents(spark, enumerate(cases))).collect()
    assert {
        row.text: [match.license for match in row.licenses] for row in actual
    } == cases


def reference_license_matches(
    text: str, templates: dict, threshold: float
) -> list[tuple]:
    """Compare every window of every passage with every template, without pruning."""

    def bigrams(text: str) -> list[tuple]:
        return list(pairwise(re.findall(r"\w+", text)))

    named_variants = [
        (name, variant) for name, variants in templates.items() for variant in variants
    ]
    vocabulary = {
        bigram for _, variant in named_variants for bigram in bigrams(variant)
    }
    spans = []
    selected_matches = []
    for pos in (
        pos for pos, bigram in enumerate(bigrams(text)) if bigram in vocabulary
    ):
        spans.append(
            (spans.pop()[0] if spans and pos - spans[-1][1] <= MAX_GAP else pos, pos)
        )
    for first, last in spans:
        passage = bigrams(text)[max(first - MARGIN, 0) : last + MARGIN + 1]
        candidates, covered = [], set()
        for name, variant in named_variants:
            template_bigrams = set(bigrams(variant))
            length = len(bigrams(variant))
            matches = []
            required_bigrams = {
                bigram
                for part in re.findall(r"\[.*?\]", variant)
                for bigram in bigrams(part)
            }
            for start in range(max(len(passage) - length, 0) + 1):
                window = set(passage[start : start + length])
                dice = (
                    2
                    * len(window & template_bigrams)
                    / (len(window) + len(template_bigrams))
                )
                if dice >= threshold and required_bigrams <= window:
                    matches.append(
                        (
                            -dice * len(window & template_bigrams),
                            name,
                            start,
                            start + length,
                            dice,
                        )
                    )
            candidates += sorted(matches)[:1]
        for match in sorted(candidates):
            if covered.isdisjoint(word_positions := range(match[2], match[3] + 1)):
                covered.update(word_positions)
                selected_matches.append(match)
    dice_by_license = {}
    for _, name, *_, dice in sorted(selected_matches):
        dice_by_license.setdefault(name, dice)
    return list(dice_by_license.items())


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruning_preserves_all_matches(spark, threshold):
    rng = random.Random(1)
    templates = {f"T{size}": [prose(size, size)] for size in (3, 6, 11, 30)}
    templates |= {
        f"V{n}": [f"{prose(11, 11)} [version {n}]", prose(n, 5) * 2] for n in (1, 2)
    }
    all_variants = [variant for variants in templates.values() for variant in variants]

    def generate_noisy_notice() -> str:
        words = rng.choice(all_variants).split()
        sampled_words = [
            word
            for word in words[rng.randrange(len(words) // 2) :]
            if rng.random() > 0.05
        ]
        return " ".join(
            sampled_words + prose(rng.random(), rng.randrange(len(words))).split()
        )

    texts = [
        ". ".join(generate_noisy_notice() for _ in range(n % 3 + 1)) for n in range(400)
    ]
    scanned = scan_licenses(
        documents(spark, enumerate(texts)), templates, threshold
    ).collect()
    assert 40 < sum(bool(row.licenses) for row in scanned) < 400
    for row in scanned:
        expected = reference_license_matches(row.text, templates, threshold)
        assert row.licenses == expected
        assert (row.license, row.dice) == (expected[0] if expected else (None, 0))


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    docs = add_conflicting_columns(
        documents(spark, [(1, None), (None, ""), (2, "License"), (2, "License")])
    )
    scanned = scan_licenses(docs)
    assert count_rows_by(scanned, "license", "dice") == {(None, 0): 4}
    assert_preserves_conflicting_columns(scanned, "license")


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
