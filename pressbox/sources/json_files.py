"""Box-score responses stored as JSON files, partitioned by request parameters.

The layout is ``season=2020/season_type=regular/week=3/``. Each file holds one response per line,
which keeps the file count low and the files splittable regardless of the number of responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressbox.schemas import INT, LONG, TEXT, schema
from pressbox.sources import boxscores, payloads
from pressbox.sources.feeds import WEEK_KEYS


def write_boxscore_files(boxscore_payloads: DataFrame, path: str) -> None:
    """Append responses to their partitions without parsing or validating them."""
    # JSON allows a tab exactly where it allows a line break, so this preserves the body's meaning.
    single_line_body = F.regexp_replace(F.coalesce("body", F.lit("")), r"[\r\n]", "\t")
    line = payloads.wrap_in_envelope(
        F.col("body"), boxscores.ENTRY_RULES, payload_id=F.col("payload_id")
    )
    (
        boxscore_payloads.hint("rebalance", *WEEK_KEYS)
        .withColumn("body", single_line_body)
        .select(*WEEK_KEYS, line.alias("value"))
        .write.mode("append")
        .partitionBy(*WEEK_KEYS)
        .text(path)
    )


def validate_boxscore_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw files with the declared nested schema and validate each response."""
    envelope_type = boxscores.ENTRY_RULES.envelope_type
    read_schema = schema(
        envelope_type, payload_id=LONG, season=INT, season_type=TEXT, week=INT
    )
    # An explicit encoding makes Spark convert numbers to the same strings as it does for a table.
    responses = spark.read.options(
        **payloads.STRICT_JSON_OPTIONS, encoding="UTF-8"
    ).json(path, read_schema)
    parsed = F.struct(*envelope_type.names).alias("parsed")
    # A malformed body nulls the line's other fields, so recover the id from the raw text's prefix.
    recovered_id = F.regexp_extract(
        "unparsed", r'\A\{"payload_id":(-?\d+),', 1
    ).try_cast(LONG)
    payload_id = F.coalesce(recovered_id, "payload_id").alias("payload_id")
    envelopes = responses.select(payload_id, *WEEK_KEYS, parsed).fillna(
        {"season_type": ""}
    )
    return payloads.validate_envelopes(envelopes, boxscores.ENTRY_RULES)
