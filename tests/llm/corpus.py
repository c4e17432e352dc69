"""Helpers for building and checking test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The operators' intermediate and output column names, plus names that need quoting in SQL.
CONFLICTING_COLUMNS = [
    *"variant start end size name level index row node lot copies tokens block leader".split(),
    *"kept score license component_id n_removed contaminated taken count Found".split(),
    "a.b",
    "two words",
]


def prose(
    seed: int, num_words: int, syllables: str = "ka lo mi tu ser an é ön ri po"
) -> str:
    """Generate random words, with a very low chance of any multi-word sequence repeating."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=3)) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split(" ")
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` tuples with optional ``lang`` and ``source``."""
    columns = {
        "doc_id": pa.int64(),
        **dict.fromkeys(["text", "lang", "source"], pa.string()),
    }
    table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    return spark.createDataFrame(table).repartition(partitions)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each name in ``CONFLICTING_COLUMNS``."""
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def count_rows_by(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each distinct combination of values in the given columns."""
    return Counter(map(tuple, df.select(*columns).collect()))


def assert_preserves_conflicting_columns(result: DataFrame, *overwritten: str) -> None:
    """Assert that each conflicting column appears once and only ``overwritten`` ones changed."""
    assert len(set(result.columns)) == len(result.columns)
    row = result.first()
    assert {name for name in CONFLICTING_COLUMNS if row[name] != "mine"} == set(
        overwritten
    )
