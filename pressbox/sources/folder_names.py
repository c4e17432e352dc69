"""Encode and decode partition values in folder names, such as ``school=North%20State``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File systems limit names to 255 bytes. Longer values continue in a subfolder with the same key.
_MAX_SEGMENT_LENGTH = 200


def encode_partition_folder(key: str) -> Column:
    """Build a column's partition folder, escaping all but ASCII letters, digits and ``._-``."""
    escaped = F.url_encode(F.col(key).cast("string"))
    for character, escape in (("+", "%20"), ("*", "%2A")):
        escaped = F.replace(escaped, F.lit(character), F.lit(escape))
    segments = F.regexp_replace(
        escaped, f"(.{{{_MAX_SEGMENT_LENGTH}}})(?=.)", f"$1/{key}="
    )
    return F.concat(F.lit(f"{key}="), segments)


def extract_partition_value(uri: str, key: str) -> Column:
    """Extract the partition value for ``key`` from a file's ``uri``, or null if it is absent."""
    segments = F.regexp_extract_all(uri, F.lit(f"/{key}=([^/]*)(?=/)"))
    return F.when(
        F.size(segments) > 0, unescape_uri_segment(F.array_join(segments, ""))
    )


def unescape_uri_segment(segment: Column) -> Column:
    """Percent-decode a URI segment, then the name itself unless it has an invalid ``%`` escape."""
    return percent_decode(percent_decode(segment))


def percent_decode(text: Column) -> Column:
    """Decode one layer of percent-encoding if all escapes are valid. Plus signs are preserved."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
