"""Career metrics keyed on player id alone, to tolerate name variants and multi-school seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressbox.catalog import PLAYER_SEASON_KEY, get_measure_names, get_team_columns
from pressbox.functions.ratios import RECEIVING_RATIOS, receiving_ratios
from pressbox.operators.careers import (
    PARTIAL_CAREER_CUTOFF_SEASON,
    PRODUCTIVE_RECEPTIONS_THRESHOLD,
    SKILL_MEASURES,
)
from pressbox.operators.skew import with_blockwise_running_sums, join_lookup
from pressbox.session import materialize

# A main target accounts for at least 1/N of the team's receiving yards.
MAIN_TARGET_SHARE_DENOMINATOR = 5


def deduplicate_player_seasons(skill_stats: DataFrame) -> DataFrame:
    """Return one row per player-season. Duplicate rows repeat the same totals, so take the max."""
    return skill_stats.groupBy(*PLAYER_SEASON_KEY).agg(
        F.min("player_name").alias("player_name"),
        *(F.max(name).alias(name) for name in SKILL_MEASURES),
    )


def receiver_profiles(
    skill_stats: DataFrame,
    receptions_threshold: int = PRODUCTIVE_RECEPTIONS_THRESHOLD,
    cutoff_season: int = PARTIAL_CAREER_CUTOFF_SEASON,
) -> DataFrame:
    """Build exactly one profile per productive receiver.

    Undefined ratios are null and are ignored by the aggregates.
    """
    receiving_measures = get_measure_names("receiving")
    output_metrics = (*receiving_measures, *RECEIVING_RATIOS)
    return (
        deduplicate_player_seasons(skill_stats)
        .withColumns(receiving_ratios(F.try_divide))
        .groupBy("player_id")
        .agg(
            F.max_by("player_name", "season").alias("player_name"),
            F.count("*").alias("seasons"),
            F.max("season").alias("last_season"),
            *(F.max(name).alias(f"{name}_max") for name in output_metrics),
            *(
                F.sum(name).alias(name)
                for name in (
                    *receiving_measures,
                    *get_team_columns(*receiving_measures, "attempts"),
                )
            ),
        )
        .filter(
            (F.col("receptions_max") > receptions_threshold)
            & (F.col("last_season") > cutoff_season)
        )
        .withColumns(receiving_ratios(F.try_divide))
        .select(
            "player_id",
            "player_name",
            "seasons",
            *(f"{name}_max" for name in output_metrics),
            *(F.col(name).alias(f"{name}_career") for name in output_metrics),
        )
    )


def build_rusher_profiles(skill_stats: DataFrame) -> DataFrame:
    """Compute each rusher's career totals, team shares and peak season by carry share."""
    rushing_measures = (*get_measure_names("rushing"), "fumbles")
    carry_share = F.try_divide("carries", "team_carries")
    sort_key = F.when(
        carry_share.isNotNull(),
        F.struct(carry_share.alias("share"), -F.col("season"), "season"),
    )
    return (
        deduplicate_player_seasons(skill_stats)
        .groupBy("player_id")
        .agg(
            F.max(sort_key).alias("peak"),
            *(
                F.sum(name).alias(name)
                for name in (*rushing_measures, "team_carries", "team_rush_yds")
            ),
        )
        .filter("carries > 0")
        .select(
            "player_id",
            *rushing_measures,
            F.try_divide("rush_yds", "carries").alias("yds_per_carry"),
            carry_share.alias("carry_share"),
            F.try_divide("rush_yds", "team_rush_yds").alias("rush_yds_share"),
            F.col("peak.share").alias("peak_carry_share"),
            F.col("peak.season").alias("peak_season"),
        )
    )


def find_breakout_seasons(
    skill_stats: DataFrame, receptions_threshold: int = PRODUCTIVE_RECEPTIONS_THRESHOLD
) -> DataFrame:
    """Return the first season in which each receiver was both productive and a main target."""
    is_breakout = (
        (F.col("receptions") > receptions_threshold)
        & (F.col("team_rec_yds") > 0)
        & (F.col("rec_yds") * MAIN_TARGET_SHARE_DENOMINATOR >= F.col("team_rec_yds"))
    )
    running_window = Window.partitionBy("player_id").orderBy("season")
    career_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        deduplicate_player_seasons(skill_stats)
        .select(
            *PLAYER_SEASON_KEY,
            F.min("season").over(career_window).alias("first_season"),
            F.min(F.when(is_breakout, F.col("season")))
            .over(career_window)
            .alias("breakout_season"),
            F.count("*").over(running_window).alias("career_year"),
            F.try_divide("rec_yds", "team_rec_yds").alias("ms_rec_yds"),
            F.count_if(is_breakout).over(career_window).alias("breakout_seasons"),
        )
        .filter("season = breakout_season")
        .drop("season")
    )


def compute_dominator_ratings(skill_stats: DataFrame) -> DataFrame:
    """Compute each player's peak and final-season dominator rating.

    The rating is the mean of the player's shares of team receiving yards and touchdowns. It falls
    back to the yardage share if the team had no receiving touchdowns in the player's games.
    """
    yards_share = F.try_divide("rec_yds", "team_rec_yds")
    dominator = (
        yards_share + F.coalesce(F.try_divide("rec_tds", "team_rec_tds"), yards_share)
    ) / 2
    return (
        deduplicate_player_seasons(skill_stats)
        .groupBy("player_id")
        .agg(
            F.max_by("player_name", "season").alias("player_name"),
            F.max("season").alias("last_season"),
            F.max(dominator).alias("peak_dominator"),
            F.max_by(dominator, "season").alias("final_dominator"),
        )
    )


def compute_share_trends(skill_stats: DataFrame) -> DataFrame:
    """Compute each receiver's yardage share, its season percentile and year-over-year change."""
    shares = materialize(
        deduplicate_player_seasons(skill_stats)
        .filter("receptions > 0 AND team_rec_yds > 0")
        .select(
            *PLAYER_SEASON_KEY,
            F.try_divide("rec_yds", "team_rec_yds").alias("ms_rec_yds"),
        )
    )
    prev_season_window = (
        Window.partitionBy("player_id").orderBy("season").rangeBetween(-1, -1)
    )
    with_prev_share = shares.withColumn(
        "prev_ms_rec_yds", F.max("ms_rec_yds").over(prev_season_window)
    )
    return join_lookup(
        with_prev_share, _compute_percentiles(shares), ("season", "ms_rec_yds")
    ).select(
        *PLAYER_SEASON_KEY,
        "ms_rec_yds",
        "season_percentile",
        "prev_ms_rec_yds",
        (F.col("ms_rec_yds") - F.col("prev_ms_rec_yds")).alias("share_change"),
    )


def _compute_percentiles(shares: DataFrame) -> DataFrame:
    """Compute the exact percentile of each distinct share without sorting a season in one task.

    ``atan`` is monotonic and bounded, so it preserves order while mapping every share, including
    outliers, to one of about 30,000 blocks.
    """
    counts = shares.groupBy("season", "ms_rec_yds").count()
    blocks = counts.withColumn("block", F.floor(F.atan("ms_rec_yds") * 10_000))
    running_counts = with_blockwise_running_sums(
        blocks, ["season"], ["ms_rec_yds"], {"at_most": F.col("count")}
    )
    season_counts = counts.groupBy("season").agg(F.sum("count").alias("receivers"))
    return join_lookup(running_counts, season_counts, ["season"]).select(
        "season",
        "ms_rec_yds",
        F.try_divide("at_most", "receivers").alias("season_percentile"),
    )
