"""Import existing CSV files into a store to avoid refetching historical data.

These files often use feed-style column labels: a field's path in the box score, or its stat type.
Both those labels and this library's column names are accepted.
"""

from __future__ import annotations

from pressbox.schemas import INPUT_SCHEMAS, SKILL_STATS
from pressbox.session import materialize
from pressbox.sources.csv_files import read_csv
from pressbox.sources.labels import LINE_LABELS, index_by_label
from pressbox.sources.store import FeedStore

# Maps feed-style labels to column names for each importable table.
FEED_LABELS = {
    "stat_lines": LINE_LABELS,
    "skill_seasons": index_by_label(SKILL_STATS.names),
    "player_ages": {"Name": "player_name", "Age": "age"},
}


def import_csv(table: str, path: str, store: FeedStore) -> None:
    """Import CSV files into a table, overwriting the seasons they contain.

    ``player_ages`` has no season column, so it is overwritten in full.
    """
    schema = INPUT_SCHEMAS[table]
    df = read_csv(
        store.spark, path, schema, aliases=FEED_LABELS[table], empty_as_null=True
    )
    if "season" in schema.names:
        store.table(table, schema).replace(df, "import")
        return
    # Overwrite mode clears the target folder first, so every row must be read before writing.
    materialized_df = materialize(df)
    if not materialized_df.isEmpty():
        materialized_df.write.mode("overwrite").parquet(f"{store.root}/{table}")
