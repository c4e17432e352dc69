"""Team strength: ratings from scores and from yardage, and the strength of a player's opponents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.catalog import (
    GAME_KEY,
    PLAYER_GAME_KEY,
    PLAYER_SEASON_KEY,
    SCHOOL_SEASON_KEY,
    TEAM_GAME_KEY,
)
from pressbox.functions.values import is_finite
from pressbox.operators import schedule
from pressbox.operators.equations import solve_per_season
from pressbox.operators.lines import is_clean, is_appearance
from pressbox.operators.skew import join_lookup
from pressbox.operators.teams import compute_game_yards
from pressbox.session import materialize, run_concurrently


def provider_ratings(team_ratings: DataFrame) -> DataFrame:
    """Average the distinct finite provider ratings into one ``rating`` per school and season."""
    return (
        team_ratings.filter(is_finite(F.col("rating")))
        .groupBy(*SCHOOL_SEASON_KEY)
        .agg(F.expr("avg(DISTINCT rating) AS rating"))
    )


def find_rating_revisions(
    team_ratings: DataFrame, landed_ratings: DataFrame
) -> DataFrame:
    """Return the latest landed rating per school-season if it is new or differs from the stored one."""
    latest_rating = F.max(F.struct("fetched_at", "payload_id", "entry_no", "rating"))[
        "rating"
    ]
    change = F.round(F.col("landed_rating") - F.col("stored_rating"), 6)
    stored_ratings = provider_ratings(team_ratings).withColumnRenamed(
        "rating", "stored_rating"
    )
    return (
        landed_ratings.dropna(subset=["school", "rating"])
        .groupBy(*SCHOOL_SEASON_KEY)
        .agg(latest_rating.alias("landed_rating"))
        .join(stored_ratings, list(SCHOOL_SEASON_KEY), "left")
        .select(
            *SCHOOL_SEASON_KEY, "stored_rating", "landed_rating", change.alias("change")
        )
        .filter(~F.col("change").eqNullSafe(0))
    )


def compute_opponent_strength(
    lines: DataFrame, games: DataFrame, team_ratings: DataFrame
) -> DataFrame:
    """Compute the mean opponent rating per season for each passer, rusher and receiver."""
    matchups = F.array_distinct(
        F.array(
            F.struct(
                F.col("home_team").alias("school"), F.col("away_team").alias("opponent")
            ),
            F.struct(
                F.col("away_team").alias("school"), F.col("home_team").alias("opponent")
            ),
        )
    )
    # Look up opponent ratings per team-game first, so that player-games need only one join.
    opponent_ratings = join_lookup(
        games.select(*GAME_KEY, "home_team", "away_team")
        .distinct()
        .select(*GAME_KEY, F.inline(matchups)),
        provider_ratings(team_ratings).withColumnRenamed("school", "opponent"),
        ("season", "opponent"),
    )
    return (
        lines.filter(is_clean() & is_appearance("passing", "rushing", "receiving"))
        .select(*PLAYER_GAME_KEY, "category")
        .distinct()
        .join(opponent_ratings, list(TEAM_GAME_KEY), "left")
        .groupBy(*PLAYER_SEASON_KEY, "category")
        .agg(
            F.count("*").alias("games"),
            F.count("rating").alias("rated_games"),
            F.round(F.avg("rating"), 6).alias("opp_rating"),
        )
    )


def compute_schedule_strength(games: DataFrame, team_ratings: DataFrame) -> DataFrame:
    """Compute each school's mean opponent rating over played, remaining and all games.

    A game counts as played once it has both scores. Unrated opponents are excluded from the means.
    """
    opponent_ratings = provider_ratings(team_ratings).withColumnRenamed(
        "school", "opponent"
    )
    is_played = F.col("points_for").isNotNull() & F.col("points_against").isNotNull()
    aggregations = []
    for name, condition in {"played": is_played, "remaining": ~is_played}.items():
        rating = F.when(condition, F.col("rating"))
        aggregations += [
            F.count_if(condition).alias(f"{name}_games"),
            F.count(rating).alias(f"{name}_rated"),
            F.round(F.avg(rating), 6).alias(f"{name}_sos"),
        ]
    return (
        join_lookup(
            schedule.explode_team_fixtures(games),
            opponent_ratings,
            ("season", "opponent"),
        )
        .groupBy(*SCHOOL_SEASON_KEY)
        .agg(*aggregations, F.round(F.avg("rating"), 6).alias("overall_sos"))
    )


def simple_ratings(games: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Rate each school as its mean margin plus the mean rating of its opponents.

    Ratings average zero within each connected component of a season's schedule graph.
    """
    margin = (F.col("points_for") - F.col("points_against")).alias("margin")
    results = schedule.get_team_results(games).select(
        *SCHOOL_SEASON_KEY, "opponent", margin
    )
    school = F.col("school")
    opponent = F.col("opponent")
    terms = F.array(
        _build_equation_term(school, school, 1, F.col("margin")),
        _build_equation_term(school, opponent, -1),
    )
    solution, components = run_concurrently(
        games.sparkSession,
        lambda: solve_per_season(results.select("season", F.inline(terms)), tolerance),
        lambda: schedule.find_schedule_components(games),
    )
    raw_ratings = materialize(
        solution.toDF(*SCHOOL_SEASON_KEY, "value").join(
            components, list(SCHOOL_SEASON_KEY)
        )
    )
    component_means = raw_ratings.groupBy("season", "component").agg(
        F.avg("value").alias("level")
    )
    ratings_with_means = join_lookup(
        raw_ratings, component_means, ("season", "component")
    )
    return (
        results.groupBy(*SCHOOL_SEASON_KEY)
        .agg(F.count("*").alias("games"), F.avg("margin").alias("mean_margin"))
        .join(
            ratings_with_means.selectExpr(
                *SCHOOL_SEASON_KEY, "value - level AS rating"
            ),
            list(SCHOOL_SEASON_KEY),
        )
    )


def adjusted_yards(lines: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Estimate the yards per game each school would gain and allow against an average opponent.

    A ridge regression with a penalty of 1 models each team-game's yards above the season mean as
    the sum of the school's offense effect and the opponent's defense effect.
    """
    team_games = materialize(_pair_opponent_yards(lines))
    season_means = team_games.groupBy("season").agg(F.avg("yards").alias("mean"))
    schools = team_games.groupBy(*SCHOOL_SEASON_KEY).agg(F.count("*").alias("games"))

    def build_effect_key(unit: str, school_col: str) -> Column:
        return F.concat(F.lit(unit), school_col)

    offense = build_effect_key("O", "school")
    defense = build_effect_key("D", "opponent")
    centered_yards = F.col("yards") - F.col("mean")
    fit_terms = F.array(
        _build_equation_term(offense, offense, 1, centered_yards),
        _build_equation_term(offense, defense, 1),
        _build_equation_term(defense, offense, 1),
        _build_equation_term(defense, defense, 1, centered_yards),
    )
    penalty_terms = F.array(
        *(
            _build_equation_term(
                build_effect_key(unit, "school"), build_effect_key(unit, "school"), 1
            )
            for unit in "OD"
        )
    )
    terms = join_lookup(team_games, season_means, ["season"]).select(
        "season", F.inline(fit_terms)
    )
    terms = terms.union(schools.select("season", F.inline(penalty_terms)))

    def extract_effect(unit: str) -> Column:
        return F.max(F.when(F.col("row").startswith(unit), F.col("value")))

    effects = (
        solve_per_season(terms, tolerance)
        .groupBy("season", F.substr("row", F.lit(2)).alias("school"))
        .agg(extract_effect("O").alias("offense"), extract_effect("D").alias("defense"))
    )
    return join_lookup(
        schools.join(effects, list(SCHOOL_SEASON_KEY)), season_means, ["season"]
    ).select(
        *SCHOOL_SEASON_KEY,
        "games",
        (F.col("mean") + F.col("offense")).alias("adj_offense"),
        (F.col("mean") + F.col("defense")).alias("adj_defense"),
    )


def _pair_opponent_yards(lines: DataFrame) -> DataFrame:
    """Return each team's yards and opponent, for games in which exactly two teams have yards."""
    team_yards = F.struct("school", "yards")

    def with_opponent(team_col: str, opponent_col: str) -> Column:
        return F.col(team_col).withField("opponent", F.col(f"{opponent_col}.school"))

    return (
        compute_game_yards(lines)
        .groupBy(*GAME_KEY)
        .agg(
            F.count("*").alias("sides"),
            F.min(team_yards).alias("one"),
            F.max(team_yards).alias("other"),
        )
        .filter("sides = 2")
        .select(
            "season",
            F.inline(
                F.array(with_opponent("one", "other"), with_opponent("other", "one"))
            ),
        )
    )


def _build_equation_term(
    row: Column, column: Column, weight: float, target: Column | float = 0
) -> Column:
    return F.struct(
        row.alias("row"),
        column.alias("column"),
        F.lit(weight).alias("weight"),
        F.lit(target).cast("double").alias("target"),
    )
