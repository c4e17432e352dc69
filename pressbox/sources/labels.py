"""Column labels used in a data folder, based on the feed's source field names."""

from __future__ import annotations

from collections.abc import Iterable

from pressbox.catalog import MEASURES

# Header of a stat-line file: maps each field's path in the box score to its column name.
LINE_LABELS = {
    "id": "player_id",
    "name": "player_name",
    "stat": "stat_value",
    "game.id": "game_id",
    "game.teams.school": "school",
    "game.teams.categories.name": "category",
    "game.teams.categories.types.name": "stat_type",
    "season": "season",
}

_STAT_TYPE_LABELED_COLUMNS = ("pass_ints", "carries", "receptions", "fumbles")


def label_of(column: str) -> str:
    """Return the label for a stat-line or player-table column, such as ``team_statCAR``."""
    if column.startswith("team_"):
        return f"team_{label_of(column.removeprefix('team_'))}"
    if column not in MEASURES:
        return next(
            (label for label, name in LINE_LABELS.items() if name == column), column
        )
    category, stat_type = MEASURES[column].statistic
    if column in _STAT_TYPE_LABELED_COLUMNS:
        return f"stat{stat_type}"
    if column.startswith("def_"):
        return f"def{stat_type}"
    if category.endswith("Returns"):
        return (
            category if stat_type == "NO" else f"{category}_{column.rpartition('_')[2]}"
        )
    return column


def index_by_label(columns: Iterable[str]) -> dict[str, str]:
    """Return a mapping from label to column name."""
    return {label_of(column): column for column in columns}
