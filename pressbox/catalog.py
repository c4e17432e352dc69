"""Shared box-score definitions: table keys, placeholder values and the measure catalogue.

A stat line identifies its statistic by ``category`` and ``stat_type``. The catalogue assigns a
column name to each aggregated pair. All wide tables are generated from it.
"""

from __future__ import annotations

from dataclasses import dataclass

GAME_KEY = ("season", "game_id")
TEAM_GAME_KEY = ("season", "game_id", "school")
PLAYER_GAME_KEY = ("season", "game_id", "school", "player_id")
PLAYER_SEASON_KEY = ("season", "player_id")
SCHOOL_SEASON_KEY = ("season", "school")

# Default scope of a run when no seasons are specified.
ALL_SEASONS = tuple(range(2004, 2021))
SEASON_TYPES = ("regular", "postseason")
LAST_POSTSEASON_WEEK = 2

# The feed's placeholders for plays not attributed to a player and for missing values.
TEAM_ENTRY_NAMES = (" Team", "Team", "- Team")
MISSING_VALUE_MARKER = "--"

# Sacks and tackles can be shared, so this is the only category that allows fractional values.
FRACTIONAL_CATEGORY = "defensive"

# In these categories, any stat line counts as participation, even if its type is not catalogued.
OPEN_CATEGORIES = ("defensive", "interceptions", "fumbles")

# Categories that count towards games played, mapped to their game count columns.
GAME_COUNT_COLUMNS = {
    "passing": "pass_games",
    "rushing": "rush_games",
    "receiving": "rec_games",
    "defensive": "def_games",
    "interceptions": "int_games",
}


@dataclass(frozen=True)
class Measure:
    """The source statistic of a measure. ``side`` selects part 1 or 2 of a value like ``18/27``."""

    category: str
    stat_type: str
    side: int | None = None

    @property
    def statistic(self) -> tuple[str, str]:
        return self.category, self.stat_type

    @property
    def fractional(self) -> bool:
        return self.category == FRACTIONAL_CATEGORY


MEASURES = {
    "completions": Measure("passing", "C/ATT", side=1),
    "attempts": Measure("passing", "C/ATT", side=2),
    "pass_yds": Measure("passing", "YDS"),
    "pass_tds": Measure("passing", "TD"),
    "pass_ints": Measure("passing", "INT"),
    "carries": Measure("rushing", "CAR"),
    "rush_yds": Measure("rushing", "YDS"),
    "rush_tds": Measure("rushing", "TD"),
    "receptions": Measure("receiving", "REC"),
    "rec_yds": Measure("receiving", "YDS"),
    "rec_tds": Measure("receiving", "TD"),
    "punt_returns": Measure("puntReturns", "NO"),
    "punt_return_yds": Measure("puntReturns", "YDS"),
    "punt_return_tds": Measure("puntReturns", "TD"),
    "kick_returns": Measure("kickReturns", "NO"),
    "kick_return_yds": Measure("kickReturns", "YDS"),
    "kick_return_tds": Measure("kickReturns", "TD"),
    "def_pd": Measure("defensive", "PD"),
    "def_qb_hur": Measure("defensive", "QB HUR"),
    "def_sacks": Measure("defensive", "SACKS"),
    "def_solo": Measure("defensive", "SOLO"),
    "def_td": Measure("defensive", "TD"),
    "def_tfl": Measure("defensive", "TFL"),
    "def_tot": Measure("defensive", "TOT"),
    "def_int": Measure("interceptions", "INT"),
    "fumbles": Measure("fumbles", "FUM"),
}

CATEGORIES = tuple(dict.fromkeys(measure.category for measure in MEASURES.values()))
# The only statistic whose value contains two numbers.
PAIR_MEASURE = MEASURES["completions"]
YARDAGE_MEASURES = ("pass_yds", "rush_yds", "rec_yds")


def get_measure_names(*categories: str) -> tuple[str, ...]:
    """Return the measure names for the given categories, in catalogue order."""
    unknown = [category for category in categories if category not in CATEGORIES]
    if unknown:
        raise ValueError(
            f"Unknown category {unknown[0]!r}; choose from {', '.join(CATEGORIES)}"
        )
    return tuple(
        name for name, measure in MEASURES.items() if measure.category in categories
    )


def get_stat_types(category: str) -> tuple[str, ...]:
    """Return the catalogued stat types for a category."""
    return tuple(
        dict.fromkeys(MEASURES[name].stat_type for name in get_measure_names(category))
    )


def get_team_columns(*measures: str) -> tuple[str, ...]:
    """Return the team total column names for the given measures."""
    return tuple(f"team_{name}" for name in measures)


TEAM_MEASURES = get_measure_names(
    "passing", "rushing", "receiving", "defensive", "interceptions"
)
