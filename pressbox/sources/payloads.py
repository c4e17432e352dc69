"""Validate raw responses, parsing each body once.

A response is *valid* if its body is a non-empty JSON array whose entries are all complete. Any
other response is rejected in full, for one of three reasons:

* ``unreadable``: a missing body, malformed JSON, or JSON that is not an array;
* ``incomplete``: an entry is not an object or is missing a required field;
* ``empty``: the body is well formed but contains no data.

A *validated* table has the original response columns, the parsed ``entries`` and a ``reason``.
Valid rows have a null reason and a null body; rejected rows keep the body and have null entries.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from pressbox.functions.values import JSON_NUMBER_PATTERN
from pressbox.schemas import BOOLEAN, TEXT, schema

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}

# The whitespace that JSON allows between tokens.
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"

# Spark parses numbers as doubles and reformats them: 1.50 becomes 1.5, 0.0005 becomes 5.0E-4. To
# prevent this, each number that is not a plain integer is wrapped before parsing as a string in an
# array, prefixed with a sentinel code point that Unicode reserves for internal use. The array keeps
# it from being mistaken for a string or an object.
_NUMBER_SENTINEL = "\ufdd0"
_REFORMATTABLE_NUMBER_PATTERN = rf"[:,\[ \t\r\n][-0-9](?:(?<=-)0|[0-9]*[.eE])[-+.0-9eE]*+{_WHITESPACE_PATTERN}[,}}\]]"
_OTHER_TOKENS_PATTERN = (
    r'(?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?[0-9]++(?![.eE]))*+'
)
_NEXT_REFORMATTABLE_NUMBER_PATTERN = rf"\G({_OTHER_TOKENS_PATTERN})({JSON_NUMBER_PATTERN})(?={_WHITESPACE_PATTERN}[,}}\]])"
_WRAPPED_NUMBER_PATTERN = rf'\[\\"{_NUMBER_SENTINEL}({JSON_NUMBER_PATTERN})\\"\]'


@dataclass(frozen=True)
class EntryRules:
    """The declared type of a feed's entries and the validation checks applied to each one.

    With ``exact_numbers``, numbers read as strings keep their original JSON representation.
    """

    entry_type: DataType
    is_complete: Callable[[Column], Column] = F.isnotnull
    holds_data: Callable[[Column], Column] = F.isnotnull
    exact_numbers: bool = False

    @property
    def envelope_type(self) -> StructType:
        body_type = ArrayType(ArrayType(self.entry_type))
        return schema(wrapped=BOOLEAN, body=body_type, closed=BOOLEAN, unparsed=TEXT)


def wrap_in_envelope(
    body: Column, rules: EntryRules, **numeric_fields: Column
) -> Column:
    """Wrap a body as ``{"body": [<body>], "closed": true}``, after any numeric fields given.

    On a bare body, Spark's parser takes a lone object for an array of one and ignores whatever
    follows the array. Inside the envelope both are noticed. A body that could close the envelope
    itself is left out, which makes it unreadable.
    """
    body_json = F.concat(F.lit('"body":['), body)
    if rules.exact_numbers:
        wrapped = F.regexp_replace(
            body, _NEXT_REFORMATTABLE_NUMBER_PATTERN, f'$1["{_NUMBER_SENTINEL}$2"]'
        )
        flagged_json = F.concat(F.lit('"wrapped":true,"body":['), wrapped)
        body_json = F.when(
            body.rlike(_REFORMATTABLE_NUMBER_PATTERN), flagged_json
        ).otherwise(body_json)
    body_json = F.when(_can_escape_envelope(body), '"body":[').otherwise(body_json)
    fields = [
        F.concat(F.lit(f'"{name}":'), value, F.lit(","))
        for name, value in numeric_fields.items()
    ]
    return F.concat(F.lit("{"), *fields, body_json, F.lit('],"closed":true}'))


def screen(payloads: DataFrame, rules: EntryRules) -> DataFrame:
    """Parse and validate the ``body`` of each response in a batch or streaming DataFrame."""
    parsed = F.from_json(
        wrap_in_envelope(F.col("body"), rules), rules.envelope_type, STRICT_JSON_OPTIONS
    )
    validated_df = validate_envelopes(
        payloads.withColumn("parsed", _prevent_inlining(parsed)), rules
    )
    return validated_df.withColumn(
        "body", F.when(F.col("reason").isNotNull(), F.col("body"))
    )


def validate_envelopes(envelopes: DataFrame, rules: EntryRules) -> DataFrame:
    """Validate the ``parsed`` envelope column and replace it with ``entries`` and ``reason``."""
    parsed = F.col("parsed")
    entries = F.get(parsed.body, 0)
    matches_schema = parsed.unparsed.isNull()
    # Reparse only the bodies that did not match the schema, to check whether they are valid JSON.
    loosely_parsed = F.from_json(
        parsed.unparsed, EntryRules(TEXT).envelope_type, STRICT_JSON_OPTIONS
    )
    is_readable = F.when(matches_schema, _is_single_array(parsed)).otherwise(
        F.exists(F.array(loosely_parsed), _is_single_array)
    )
    is_complete = matches_schema & F.forall(entries, rules.is_complete).eqNullSafe(True)
    reason = (
        F.when(~is_readable, "unreadable")
        .when(~is_complete, "incomplete")
        .when(~F.exists(entries, rules.holds_data), "empty")
    )
    if rules.exact_numbers:
        entries_json = F.regexp_replace(
            F.to_json(entries), _WRAPPED_NUMBER_PATTERN, "$1"
        )
        unwrapped = F.from_json(entries_json, ArrayType(rules.entry_type))
        entries = F.when(parsed.wrapped, unwrapped).otherwise(entries)
    return (
        envelopes.withColumn("reason", _prevent_inlining(reason))
        .withColumn("entries", F.when(F.col("reason").isNull(), entries))
        .drop("parsed")
    )


def get_rejected_responses(validated_df: DataFrame) -> DataFrame:
    """Return the rejected responses with their rejection reason and raw body."""
    return validated_df.filter(F.col("reason").isNotNull()).drop("entries")


def explode_entries(validated_df: DataFrame) -> DataFrame:
    """Return one row per ``entry`` of each valid response, with a 1-based ``entry_no``."""
    return (
        validated_df.select("*", F.posexplode("entries").alias("entry_no", "entry"))
        .withColumn("entry_no", F.col("entry_no") + 1)
        .drop("entries", "body", "reason")
    )


def explode_entries_with_receipts(validated_df: DataFrame) -> DataFrame:
    """Explode the ``entries`` of ``wanted`` responses and add a receipt row for every response.

    The receipt row has a null entry and holds the response's columns in ``receipt``, which is null
    on all other rows.
    """
    receipt = F.struct(*validated_df.drop("entries").columns)
    selected_entries = F.coalesce(F.when(F.col("wanted"), F.col("entries")), F.array())
    exploded = F.posexplode(F.array_prepend(selected_entries, F.lit(None))).alias(
        "entry_no", "entry"
    )
    return (
        validated_df.select("*", exploded)
        .withColumn("receipt", F.when(F.col("entry_no") == 0, receipt))
        .drop("entries", "body", "reason", "wanted")
    )


def get_entry_fields(entry: Column) -> Column:
    """Return an entry's fields, keeping the last value for duplicate keys as is usual in JSON."""
    keys = F.map_keys(entry)
    fields = F.map_entries(entry)

    def is_last_occurrence(field: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), field["key"])

    all_distinct = F.size(F.array_distinct(keys)) == F.size(keys)
    return F.when(all_distinct, fields).otherwise(F.filter(fields, is_last_occurrence))


def _can_escape_envelope(body: Column) -> Column:
    """Check whether a body is invalid JSON that could still parse as an array in the envelope.

    This requires closing or reopening the envelope's bracket right next to one of the body's own.
    The few bodies with such consecutive brackets are parsed in a brace-only wrapper, which they
    cannot escape this way.
    """
    object_json = F.concat(F.lit('{"body":'), body, F.lit(',"closed":true}'))
    parsed = F.from_json(
        object_json, schema(closed=BOOLEAN, unparsed=TEXT), STRICT_JSON_OPTIONS
    )
    # Substring checks are much faster than the regex and rule out all but pretty-printed bodies.
    prefilter = reduce(
        operator.or_, map(body.contains, ["\n", "\r", "\t", "[ ", "] ", "[[", "]]"])
    )
    return prefilter & body.rlike(r"([\[\]])\s*+\1") & parsed.unparsed.isNotNull()


def _is_single_array(parsed: Column) -> Column:
    is_json = parsed.unparsed.isNull() & parsed.closed.isNotNull()
    return is_json & F.get(parsed.body, 0).isNotNull() & (F.size(parsed.body) == 1)


def _prevent_inlining(value: Column) -> Column:
    """Wrap an expression in a generator so Catalyst does not inline it into downstream filters."""
    return F.explode(F.array(value))
