"""Match the manually maintained age list, which has names but no ids, to players."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressbox.functions.text import deletion_hashes, normalize_text, normalize_name
from pressbox.functions.values import is_finite
from pressbox.operators import trajectories
from pressbox.operators.careers import CAREER_KEY, PRODUCTIVE_RECEPTIONS_THRESHOLD
from pressbox.operators.skew import join_lookup
from pressbox.session import materialize


def join_receiver_ages(
    skill_stats: DataFrame,
    ages: DataFrame,
    receptions_threshold: int = PRODUCTIVE_RECEPTIONS_THRESHOLD,
) -> DataFrame:
    """Join ages to productive receivers by name. ``status`` flags missing or ambiguous ages."""
    receivers = (
        skill_stats.groupBy(*CAREER_KEY)
        .agg(
            F.max("season").alias("last_season"),
            F.max("receptions").alias("receptions_max"),
        )
        .filter(F.col("receptions_max") > receptions_threshold)
        .withColumn("spelling", normalize_text("player_name"))
    )
    age_lookup = _aggregate_ages_by(
        ages, normalize_text("player_name").alias("spelling")
    )
    return (
        join_lookup(receivers, age_lookup, ["spelling"])
        .drop("spelling")
        .fillna({"status": "unlisted"})
    )


def prospect_board(
    skill_stats: DataFrame,
    ages: DataFrame,
    age_season: int | None = None,
    min_confidence: float = 1.0,
) -> DataFrame:
    """Return dominator ratings and breakout ages for productive receivers with a known age.

    ``age_season`` is the season in which the ages were recorded. If omitted, each age is assumed to
    be as of the player's last season, as on a list of draft prospects. Names are matched to
    productive receivers with ``match_player_names`` and must reach ``min_confidence``; the default
    excludes fuzzy matches. Ambiguous names and players with conflicting ages are dropped.
    """
    productive_ids = skill_stats.filter(
        F.col("receptions") > PRODUCTIVE_RECEPTIONS_THRESHOLD
    ).select("player_id")
    matches = match_player_names(
        ages, skill_stats.join(productive_ids, "player_id", "left_semi")
    )
    confident_matches = matches.filter("player_id IS NOT NULL").filter(
        F.col("confidence") >= min_confidence
    )
    matched_ages = ages.join(
        confident_matches.selectExpr("listed_name AS player_name", "player_id"),
        "player_name",
    )
    player_ages = _aggregate_ages_by(matched_ages, F.col("player_id")).filter(
        "age IS NOT NULL"
    )
    as_of_season = F.col("last_season") if age_season is None else F.lit(age_season)
    return (
        player_ages.join(
            trajectories.compute_dominator_ratings(skill_stats), "player_id"
        )
        .join(trajectories.find_breakout_seasons(skill_stats), "player_id", "left")
        .withColumn("born", as_of_season - F.col("age"))
        .select(
            *CAREER_KEY,
            "last_season",
            F.round(F.col("last_season") - F.col("born"), 6).alias("age"),
            "peak_dominator",
            "final_dominator",
            "breakout_season",
            F.round(F.col("breakout_season") - F.col("born"), 6).alias("breakout_age"),
        )
    )


def match_player_names(ages: DataFrame, skill_stats: DataFrame) -> DataFrame:
    """Match each distinct name in ``ages`` to a player, using the first of three tiers that matches.

    ``exact`` ignores case and surrounding spaces. ``normalized`` also ignores accents, punctuation,
    nicknames and suffixes. ``misspelt`` also allows one substituted, deleted, inserted or moved
    letter, regardless of name length. Any other name is ``unmatched``.

    ``candidates`` counts the players that match equally well. If there are several, the name is
    ``ambiguous`` and gets no player. ``confidence`` is the fraction of unedited letters divided by
    the number of candidates, so fuzzy matches on short names score low.
    """
    name_keys = {
        "spelling": normalize_text("player_name"),
        "key": normalize_name("player_name"),
    }
    listed_names = materialize(
        _aggregate_ages_by(
            ages.dropna(subset="player_name"), F.col("player_name")
        ).withColumns(name_keys)
    )
    careers = materialize(
        skill_stats.select(*CAREER_KEY).distinct().withColumns(name_keys)
    )
    careers = careers.withColumns({"edits": F.lit(0), "letters": F.length("key")})
    unmatched_keys = listed_names.select("key").subtract(
        careers.select("key").distinct()
    )
    tiers = {
        "exact": (_group_by_name_key(careers, "spelling"), "spelling"),
        "normalized": (_group_by_name_key(careers, "key"), "key"),
        "misspelt": (
            _group_by_name_key(_match_by_edit_distance(unmatched_keys, careers), "key"),
            "key",
        ),
    }
    for tier, (matches, join_key) in tiers.items():
        listed_names = join_lookup(
            listed_names, matches.withColumnRenamed("match", tier), [join_key]
        )
    first_tier = F.coalesce(*(F.when(F.col(tier).isNotNull(), tier) for tier in tiers))
    match = F.coalesce(*tiers)
    is_unique = match["candidates"] == 1
    name_length = F.greatest(F.length("key"), match["letters"], F.lit(1))
    return listed_names.select(
        F.col("player_name").alias("listed_name"),
        "age",
        *(F.when(is_unique, match[name]).alias(name) for name in CAREER_KEY),
        F.when(is_unique, first_tier).when(~is_unique, "ambiguous").alias("match_type"),
        match["edits"].alias("edit_distance"),
        F.zeroifnull(match["candidates"]).alias("candidates"),
        F.zeroifnull((1 - match["edits"] / name_length) / match["candidates"]).alias(
            "confidence"
        ),
    ).fillna({"match_type": "unmatched"})


def _aggregate_ages_by(ages: DataFrame, group_key: Column) -> DataFrame:
    age = F.when(is_finite(F.col("age")), F.col("age"))
    is_unique = F.min(age) == F.max(age)
    status = (
        F.when(is_unique, "matched").when(~is_unique, "ambiguous").otherwise("no_age")
    )
    unique_age = F.when(is_unique, F.min(age))
    return ages.groupBy(group_key).agg(unique_age.alias("age"), status.alias("status"))


def _group_by_name_key(careers: DataFrame, join_key: str) -> DataFrame:
    """Aggregate to one row per name key to prevent join fan-out when players share a name."""
    match = F.struct(
        *(F.min(name).alias(name) for name in (*CAREER_KEY, "edits", "letters")),
        F.count_distinct("player_id").alias("candidates"),
    )
    return careers.groupBy(join_key).agg(match.alias("match"))


def _match_by_edit_distance(keys: DataFrame, careers: DataFrame) -> DataFrame:
    """Find the careers closest to each key by edit distance, blocking on single-letter deletions.

    Both sides are deduplicated, so a bucket holds at most one key per letter and position.
    """

    def explode_buckets(df: DataFrame) -> DataFrame:
        distinct_keys = df.select("key").dropna().distinct()
        return distinct_keys.withColumn(
            "bucket", F.explode(deletion_hashes(F.col("key")))
        )

    return (
        explode_buckets(keys)
        .join(explode_buckets(careers).withColumnRenamed("key", "known_key"), "bucket")
        .select("key", "known_key", F.levenshtein("key", "known_key").alias("edits"))
        .distinct()
        .withColumn("fewest", F.min("edits").over(Window.partitionBy("key")))
        .filter("edits = fewest")
        .join(
            careers.selectExpr(*CAREER_KEY, "letters", "key AS known_key"), "known_key"
        )
    )
