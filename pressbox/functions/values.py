"""Parse stat line values and JSON fields from strings into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, TimestampType

from pressbox.catalog import FRACTIONAL_CATEGORY, PAIR_MEASURE

# Season totals are truncated, so fractional sums must be exact: ten values of 0.1 must sum to 1.
DECIMAL_TYPE = "DECIMAL(28, 18)"
# The highest precision at which sums can be added together without losing scale.
DECIMAL_SUM_TYPE = "DECIMAL(37, 18)"

# The three valid stat value formats: 12, 1.5 and 18/27.
_DIGITS_PATTERN = r"[+-]?[0-9]{1,9}"
_INTEGER_PATTERN = rf"\A *{_DIGITS_PATTERN} *\z"
_FRACTIONAL_PATTERN = rf"\A *{_DIGITS_PATTERN}(?:\.[0-9]+)? *\z"
_PAIR_PATTERN = rf"\A *{_DIGITS_PATTERN} */ *{_DIGITS_PATTERN} *\z"

# SQL predicates on a stat line. The last is null when the value is null. Most values are a single
# digit, so they take a fast path that skips the regex.
IS_PAIR_SQL = (
    f"(stat_type = '{PAIR_MEASURE.stat_type}' AND category = '{PAIR_MEASURE.category}')"
)
ALLOWS_FRACTION_SQL = f"category = '{FRACTIONAL_CATEGORY}'"
IS_WELL_FORMED_SQL = f"""CASE
    WHEN {IS_PAIR_SQL} THEN stat_value RLIKE r'{_PAIR_PATTERN}'
    WHEN octet_length(stat_value) = 1 THEN stat_value >= '0' AND stat_value <= '9'
    WHEN {ALLOWS_FRACTION_SQL} THEN stat_value RLIKE r'{_FRACTIONAL_PATTERN}'
    ELSE stat_value RLIKE r'{_INTEGER_PATTERN}'
END"""

JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_DECIMAL_NUMBER_PATTERN = (
    r"\A\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"
)
# An ISO 8601 timestamp with four capture groups: date, hour and minute, seconds, offset.
_TIMESTAMP_PATTERN = (
    r"\A *(\d{4}-\d\d-\d\d)"
    r"(?:[T ](\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?)? *\z"
)


def try_parse_value(text: Column, data_type: DataType) -> Column:
    """Parse a JSON field as ``data_type``, returning null for invalid values such as ``TBD``."""
    if isinstance(data_type, TimestampType):
        return _parse_timestamp(text)
    if isinstance(data_type, DoubleType):
        return F.when(text.rlike(_DECIMAL_NUMBER_PATTERN), text).try_cast(data_type)
    return text.try_cast(data_type)


def format_value(value: Column, data_type: DataType) -> Column:
    """Serialize a value in the feed's string format, using ISO 8601 in UTC for timestamps."""
    if not isinstance(data_type, TimestampType):
        return value.cast("string")
    csv_options = {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX",
        "timeZone": "UTC",
    }
    return F.when(value.isNotNull(), F.to_csv(F.struct(value), csv_options))


def _parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string. A missing offset means UTC, regardless of the session time zone."""

    def extract_group(group: int, default: str | None) -> Column:
        extracted = F.regexp_extract(text, _TIMESTAMP_PATTERN, group)
        return F.when(extracted != "", extracted).otherwise(default)

    normalized = F.concat(
        extract_group(1, None),
        F.lit("T"),
        extract_group(2, "00:00"),
        extract_group(3, ":00"),
        extract_group(4, "Z"),
    )
    return normalized.try_cast(TimestampType())


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Null input returns null."""
    return F.abs(number) < float("inf")
