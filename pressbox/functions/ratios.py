"""Share and rate expressions with explicit division-by-zero handling."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A receiver's market shares of receptions, yards and touchdowns, and yards per team pass attempt
# (a proxy for yards per route run). Each value is (numerator, denominator).
RECEIVING_RATIOS = {
    "ms_rec": ("receptions", "team_receptions"),
    "ms_rec_yds": ("rec_yds", "team_rec_yds"),
    "ms_rec_td": ("rec_tds", "team_rec_tds"),
    "est_yprr": ("rec_yds", "team_attempts"),
}


def ieee_ratio(numerator: str, denominator: str) -> Column:
    """Divide with IEEE 754 semantics: 0/0 is NaN, and any other x/0 is infinity with x's sign."""
    return F.coalesce(
        F.try_divide(numerator, denominator), F.signum(numerator) * float("inf")
    )


def receiving_ratios(
    divide: Callable[[str, str], Column] = ieee_ratio,
) -> dict[str, Column]:
    """Return the four receiving ratios by name. Pass ``F.try_divide`` to get null for x/0."""
    return {name: divide(*operands) for name, operands in RECEIVING_RATIOS.items()}
