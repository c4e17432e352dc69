"""Normalize manually entered text: names, positions and column labels."""

from __future__ import annotations

import itertools
import re
import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps accented Latin letters to their base letters.
_UNACCENTED_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and not unicodedata.is_normalized("NFD", letter)
}
_NICKNAME_PATTERN = r'"[^"]*"(?=\s+\p{L})|\([^)]*\)'
_GENERATION_SUFFIX_PATTERN = r"(?:[\s,]+(?:jr|sr|ii|iii|iv|v)\.?)+[^\p{L}\p{N}]*\z"


def normalize_text(column: str) -> Column:
    """Trim and lowercase a text column."""
    return F.lower(F.trim(column))


def position(column: str = "player_position") -> Column:
    """Trim and uppercase a roster position, returning null if it is blank or ``?``."""
    position = F.upper(F.trim(column))
    return F.when(~position.isin("", "?"), position)


def normalize_name(column: str) -> Column:
    """Lowercase a name and strip accents, nicknames, suffixes, punctuation and whitespace."""
    unaccented = F.translate(
        normalize_text(column),
        "".join(_UNACCENTED_LETTERS),
        "".join(_UNACCENTED_LETTERS.values()),
    )
    base_name = F.regexp_replace(
        F.regexp_replace(unaccented, _NICKNAME_PATTERN, " "),
        _GENERATION_SUFFIX_PATTERN,
        "",
    )
    return F.nullif(F.regexp_replace(base_name, r"[^\p{L}\p{N}]", ""), F.lit(""))


def deletion_hashes(text: Column) -> Column:
    """Hash the text and each of its single-character deletion variants.

    Two strings that differ by one substitution, deletion, insertion or adjacent swap share a hash.
    """
    length = F.length(text)

    def hash_without_char(position: Column) -> Column:
        return F.xxhash64(
            F.concat(F.left(text, position - 1), F.right(text, length - position))
        )

    return F.array_distinct(
        F.transform(F.sequence(F.lit(1), length + 1), hash_without_char)
    )


def column_names(
    labels: Iterable[str], reserved_names: Iterable[str] = ()
) -> list[str]:
    """Convert labels to unique snake_case column names, adding a numeric suffix on collision."""
    used_names = set(reserved_names)
    names = []
    for label in labels:
        base_name = re.sub(r"\W+", "_", label.lower()).strip("_") or "field"
        candidates = itertools.chain(
            [base_name], (f"{base_name}_{n}" for n in itertools.count(2))
        )
        names.append(next(name for name in candidates if name not in used_names))
        used_names.add(names[-1])
    return names
