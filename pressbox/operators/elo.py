"""Elo ratings that start afresh each season and move once a week.

Weeks must be played in order, but seasons are independent. So each week of the calendar is one
step, which plays the games of that week in all seasons.
"""

from __future__ import annotations

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from pressbox.catalog import SCHOOL_SEASON_KEY
from pressbox.operators import schedule
from pressbox.operators.skew import MAX_GROUP_ROWS
from pressbox.schemas import BOOLEAN, DOUBLE, INT, LONG, TEXT, schema
from pressbox.session import (
    cached,
    create_iterative_session,
    materialize,
    bind_to_session,
    short_lived_tables,
)
from pressbox.sources.scans import create_empty_df

INITIAL_RATING = 1500.0
# A lead of this many points makes a win ten times as likely as a loss.
ELO_SCALE = 400.0
# So many weeks are chained in one plan before the standings are written out.
_WEEKS_PER_JOB = 6
# The school comes first, as a sort tells rows apart quickly only by its first key.
_SCHOOL_KEY = ["school", "season"]

WEEKLY_RATINGS_SCHEMA = schema(
    season=INT,
    postseason=BOOLEAN,
    week=INT,
    school=TEXT,
    games=LONG,
    rating_before=DOUBLE,
    rating_after=DOUBLE,
)
_WEEK_SCHEMA = StructType(
    [field for field in WEEKLY_RATINGS_SCHEMA if field.name not in SCHOOL_SEASON_KEY]
)


def weekly_ratings(games: DataFrame, k_factor: float = 20.0) -> DataFrame:
    """Each school's rating before and after every week in which it played.

    A week moves the rating by ``k_factor`` times the mean of result minus expected result. A game
    that the schedule places in no week is left out.
    """
    result = (F.signum(F.col("points_for") - F.col("points_against")) + 1) / 2
    weeks = [create_empty_df(games.sparkSession, WEEKLY_RATINGS_SCHEMA)]
    with short_lived_tables(games.sparkSession) as write_out, ExitStack() as held:
        meetings = write_out(
            schedule.get_team_results(games)
            .dropna(subset=["season_type", "week"])
            .withColumn("postseason", F.col("season_type") == "postseason")
            .groupBy("season", "postseason", "week", "school", "opponent")
            .agg(F.count("*").alias("games"), F.sum(result).alias("points"))
            .sortWithinPartitions("postseason", "week")
        )
        sizes = meetings.groupBy("postseason", "week", *SCHOOL_SEASON_KEY).count()
        loads = (
            sizes.groupBy("postseason", "week")
            .agg(F.sum("count"), F.max("count"))
            .collect()
        )
        # Only a school with a vast number of opponents in one week needs its join to be split.
        # Otherwise the meetings are partitioned once, just as each week leaves the standings.
        if all(busiest <= MAX_GROUP_ROWS for *_, busiest in loads):
            largest_week = max((rows for *_, rows, _ in loads), default=0)
            meetings = bind_to_session(
                create_iterative_session(games.sparkSession, largest_week), meetings
            )
            by_school = meetings.repartition(*_SCHOOL_KEY)
            meetings = held.enter_context(
                cached(by_school.sortWithinPartitions("week"))
            )
        schools = meetings.select(*SCHOOL_SEASON_KEY).distinct()
        standings = schools.withColumn("rating", F.lit(INITIAL_RATING))
        calendar = sorted((load.postseason, load.week) for load in loads)
        for first in range(0, len(calendar), _WEEKS_PER_JOB):
            standings = standings.withColumn(
                "weeks", F.array().cast(ArrayType(_WEEK_SCHEMA))
            )
            for postseason, week in calendar[first : first + _WEEKS_PER_JOB]:
                played = meetings.filter(f"postseason = {postseason} AND week = {week}")
                standings = _update_ratings(standings, played, k_factor)
            standings = materialize(standings)
            weeks.append(standings.select(*SCHOOL_SEASON_KEY, F.inline("weeks")))
        return reduce(DataFrame.unionByName, weeks)


def _update_ratings(
    standings: DataFrame, meetings: DataFrame, k_factor: float
) -> DataFrame:
    """Move each ``rating`` by one week's meetings, and add that week to the school's ``weeks``.

    The two rows of a meeting show each other their ratings, so the standings are read only once.
    Every week has the same columns, and so runs the same compiled code.
    """
    meeting = "PARTITION BY least(school, opponent), greatest(school, opponent), season"
    lead = f"2 * rating - sum(rating) OVER ({meeting})"
    surprise = "sum(points - games * expected) / sum(games)"
    after = f"max(rating) + zeroifnull({float(k_factor)!r}D * {surprise})"
    week = (
        "struct(max(postseason) AS postseason, max(week) AS week, sum(games) AS games,"
        f" max(rating) AS rating_before, {after} AS rating_after)"
    )
    return (
        standings.join(meetings, _SCHOOL_KEY, "left")
        .selectExpr("*", f"1 / (1 + pow(10, -({lead}) / {ELO_SCALE}D)) AS expected")
        .groupBy(*_SCHOOL_KEY)
        .agg(F.expr("first(weeks) AS weeks"), F.expr(f"{week} AS played"))
        .selectExpr(
            *SCHOOL_SEASON_KEY,
            "played.rating_after AS rating",
            "if(played.games > 0, concat(weeks, array(played)), weeks) AS weeks",
        )
    )
