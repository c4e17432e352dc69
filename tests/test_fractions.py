"""Integer and fractional defensive values are summed separately; their totals must stay exact."""

from __future__ import annotations

from decimal import Decimal

import pytest

from pressbox.operators import pivots, players
from pressbox.operators.lines import aggregate_measures
from tests.builders import make_df, make_stat_line

SACKS = {
    1: (["2", " +3 ", "-1"], "4"),
    2: (["0.1"] * 10, "1"),
    3: (["1", "1.5", "2.0", None, "1.", "1/2"], "4.5"),
    4: (["1", "0.999999999999999999"], "1.999999999999999999"),
    5: (["-2", "0.5"], "-1.5"),
    6: (["999999999"] * 12 + ["0.5"], "11999999988.5"),
    7: ([None], "0"),
}
TOTALS = {case_id: Decimal(total) for case_id, (_, total) in SACKS.items()}


@pytest.fixture(scope="module")
def sacks(spark):
    lines = [
        make_stat_line(
            game_id=n,
            player_id=n,
            category="defensive",
            stat_type="SACKS",
            stat_value=value,
        )
        for n, (values, _) in SACKS.items()
        for value in values
    ]
    return make_df(spark, "stat_lines", lines)


def test_totals_preserve_decimal_precision(sacks):
    assert (
        dict(aggregate_measures(sacks, ["player_id"], ["def_sacks"]).collect())
        == TOTALS
    )


def test_master_table_truncates_only_after_aggregation(sacks):
    rows = players.player_seasons(sacks).collect()
    actual = {row.player_id: (row.def_sacks, row.team_def_sacks) for row in rows}
    assert actual == {
        player_id: (int(total), int(total)) for player_id, total in TOTALS.items()
    }


def test_category_pivot_sums_integer_and_fractional_values(sacks):
    pivot_df = pivots.by_team_game(sacks, "defensive").select("game_id", "stat_sacks")
    assert dict(pivot_df.collect()) == {
        game_id: float(total) for game_id, total in TOTALS.items()
    }
