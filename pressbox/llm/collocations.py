"""Mine frequent phrases using only relational operations, and rank them as collocations.

Implements SETM (Houtsma and Swami, "Set-oriented mining for association rules", 1995). For each
phrase length, the occurrences of frequent phrases are stored in a table sorted by segment ID
(``piece``) and position. A merge join on adjacent positions extends the occurrences by one word.
These are counted per phrase, and infrequent phrases are pruned before the next iteration.

The tables are bucketed by ``piece``, so the merge join needs no shuffle. Phrase IDs are assigned
by a join rather than by hashing, so all counts are exact.
"""

from __future__ import annotations

import string
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.llm.frames import union_all
from pressbox.llm.scratch import bucketed, keep, workspace
from pressbox.operators.skew import (
    with_blockwise_running_sums,
    assign_range_blocks,
    join_lookup,
)
from pressbox.session import settings_for_now

# Phrases never span these punctuation marks or a line break.
SEGMENT_DELIMITER_PATTERN = r"[.,;:!?\x0A-\x0D]"
WORD_PATTERN = r"[^\x20\x09]+"
UNKNOWN_LANGUAGE = "und"

# Allows tables bucketed by piece to be joined on (piece, position) without a shuffle.
_MERGE_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
# Per-row overhead in a broadcast table, excluding the text.
_ROW_BYTES = 64
_PHRASES_PER_BLOCK = 500_000
_RANKING_COLUMNS = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def mine_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    absorbed_percent: int = 100,
    top: int = 2000,
    broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Return the ``top`` multi-word phrases per language, ranked by association strength.

    Each ``phrase`` from ``find_frequent_phrases`` occurs ``a`` times among its language's ``n``
    words. A split into two parts that occur ``l`` and ``r`` times scores
    ``floor(1000 * a * n / (l * r))``, in exact arithmetic. The phrase's ``score`` is the minimum
    over its splits, with ties going to the first split. A phrase is dropped if a longer frequent
    phrase containing it occurs at least ``absorbed_percent`` percent as often.

    ``rank`` starts at 1, ordered by descending score, descending ``a``, then the phrase's bytes.
    For nulls, duplicate rows, long texts and empty tables, see ``find_frequent_phrases``.
    """
    phrases = find_frequent_phrases(docs, min_count, max_words, broadcast_bytes)
    return rank_collocations(phrases, absorbed_percent, top)


def find_frequent_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Find n-grams of up to ``max_words`` words that occur at least ``min_count`` times per ``lang``.

    ``words`` holds the n-gram, ``a`` its count including overlaps, and ``n`` the language's total
    word count. Only A to Z are lowercased. A null language becomes ``und``, and a null or empty
    text has no words. Duplicate rows are counted, and IDs and other columns are ignored. Texts are
    never truncated. Empty input returns no rows.

    The frequent phrases of each length are broadcast if they fit in ``broadcast_bytes``, and
    shuffled otherwise.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("min_count and max_words must be 1 or more")
    spark = docs.sparkSession
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    num_buckets = min(int(spark.conf.get(key)) for key in conf_keys)
    with settings_for_now(spark, _MERGE_JOIN_CONF), ExitStack() as temp_tables:
        segments = temp_tables.enter_context(workspace(spark))(_distinct_segments(docs))
        word_totals = keep(
            segments.groupBy("lang").agg(F.sum(F.expr("n_words * copies")).alias("n"))
        )
        frequent_dfs = [keep(_find_frequent_words(_explode_words(segments), min_count))]
        occurrences = _explode_words(segments.repartition(num_buckets, "piece"))
        join_keys = ["lang", "word"]
        while len(frequent_dfs) < max_words and not frequent_dfs[-1].isEmpty():
            pruned_df = _semi_join_frequent(
                occurrences, frequent_dfs[-1], join_keys, num_buckets, broadcast_bytes
            )
            with bucketed(pruned_df, num_buckets, "piece", "position") as bucketed_df:
                temp_tables.close()
                occurrences = temp_tables.enter_context(workspace(spark))(
                    _extend_phrases(bucketed_df)
                )
            join_keys = ["head", "tail"]
            frequent_dfs.append(
                keep(
                    _find_frequent_extensions(occurrences, frequent_dfs[-1], min_count)
                )
            )
    return union_all(df.select("lang", "words", "a") for df in frequent_dfs).join(
        word_totals, "lang"
    )


def rank_collocations(
    phrases: DataFrame, absorbed_percent: int = 100, top: int = 2000
) -> DataFrame:
    """Rank the output of ``find_frequent_phrases`` as described in ``mine_collocations``."""
    scored = keep(
        _find_weakest_splits(_drop_subsumed_phrases(phrases, absorbed_percent), phrases)
    )
    # Compute ranks blockwise to avoid sending an entire language to a single task.
    sort_order = [F.desc("score"), F.desc("a"), "phrase"]
    blocks = assign_range_blocks(scored, ["lang", *sort_order], _PHRASES_PER_BLOCK)
    ranked = with_blockwise_running_sums(
        blocks, ["lang"], sort_order, {"rank": F.lit(1)}
    )
    return ranked.filter(F.col("rank") <= top).select(*_RANKING_COLUMNS)


def _distinct_segments(docs: DataFrame) -> DataFrame:
    """Deduplicate segments per language and assign IDs, so repeated text is mined only once."""
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return (
        docs.select(
            F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias(
                "lang"
            ),
            F.explode(F.split("text", SEGMENT_DELIMITER_PATTERN)).alias("text"),
        )
        .groupBy("lang", "text")
        .agg(F.count("*").alias("copies"))
        .withColumns(
            {
                "text": lowercased,
                "n_words": F.size(_split_words()),
                "piece": _generate_row_id(),
            }
        )
    )


def _explode_words(segments: DataFrame) -> DataFrame:
    words = F.posexplode(_split_words()).alias("position", "word")
    return segments.select("piece", "copies", "lang", words)


def _count_frequent(
    occurrences: DataFrame, group_cols: list[str], min_count: int
) -> DataFrame:
    counts = occurrences.groupBy(*group_cols).agg(F.sum("copies").alias("a"))
    return counts.filter(F.col("a") >= min_count)


def _find_frequent_words(occurrences: DataFrame, min_count: int) -> DataFrame:
    counts = _count_frequent(occurrences, ["lang", "word"], min_count)
    return counts.withColumns({"words": F.array("word"), "phrase": _generate_row_id()})


def _find_frequent_extensions(
    occurrences: DataFrame, shorter_phrases: DataFrame, min_count: int
) -> DataFrame:
    heads = shorter_phrases.selectExpr("phrase AS head", "lang", "words")
    tails = shorter_phrases.selectExpr(
        "phrase AS tail", "element_at(words, -1) AS word"
    )
    return (
        _count_frequent(occurrences, ["head", "tail"], min_count)
        .join(heads, "head")
        .join(tails, "tail")
        .withColumns(
            {
                "words": F.array_append("words", F.col("word")),
                "phrase": _generate_row_id(),
            }
        )
    )


def _semi_join_frequent(
    occurrences: DataFrame,
    frequent_df: DataFrame,
    join_keys: list[str],
    num_buckets: int,
    broadcast_bytes: int,
) -> DataFrame:
    """Keep only occurrences of frequent phrases, replacing the join keys with the phrase ID."""
    phrase_ids = frequent_df.select(*join_keys, "phrase")
    (estimated_bytes,) = phrase_ids.agg(
        F.sum(F.octet_length(F.concat_ws("", *join_keys)) + _ROW_BYTES)
    ).first()
    if estimated_bytes <= broadcast_bytes:
        return occurrences.join(F.broadcast(phrase_ids), join_keys).drop(*join_keys)
    # Adaptive query execution splits partitions skewed by very common words.
    return (
        occurrences.join(phrase_ids, join_keys)
        .drop(*join_keys)
        .repartition(num_buckets, "piece")
    )


def _extend_phrases(occurrences: DataFrame) -> DataFrame:
    """Self-join to pair each frequent ``head`` with a frequent ``tail`` at the next position.

    The two overlap in all but one word, so together they identify a phrase that is one word longer.
    """
    heads = occurrences.withColumnRenamed("phrase", "head")
    tails = occurrences.selectExpr(
        "piece", "position - 1 AS position", "phrase AS tail"
    )
    return heads.join(tails.hint("merge"), ["piece", "position"])


def _drop_subsumed_phrases(phrases: DataFrame, absorbed_percent: int) -> DataFrame:
    """Return the multi-word phrases that are not subsumed by a longer phrase.

    Counts never increase as a phrase grows, so only one-word extensions need to be checked.
    """
    subphrases = F.expr(
        "array(slice(words, 1, size(words) - 1), slice(words, 2, size(words)))"
    )
    extensions = (
        phrases.filter(F.size("words") > 2)
        .select("lang", F.explode(subphrases).alias("words"), "a")
        .groupBy("lang", "words")
        .agg(F.max("a").alias("longer"))
    )
    candidates = join_lookup(
        phrases.filter(F.size("words") > 1), extensions, ["lang", "words"]
    )
    is_subsumed = _to_decimal("longer") * 100 >= _to_decimal("a") * absorbed_percent
    return candidates.filter(~is_subsumed.eqNullSafe(True))


def _find_weakest_splits(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    split_pos = F.col("cut")
    parts = {
        "first": F.slice("words", 1, split_pos),
        "rest": F.slice("words", split_pos + 1, F.size("words")),
    }
    score = F.call_function(
        "div",
        _to_decimal("a") * _to_decimal("n") * 1000,
        _to_decimal("l") * _to_decimal("r"),
    )
    return (
        candidates.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1))
        )
        .withColumns(parts)
        .join(phrases.selectExpr("lang", "words AS first", "a AS l"), ["lang", "first"])
        .join(phrases.selectExpr("lang", "words AS rest", "a AS r"), ["lang", "rest"])
        .groupBy("lang", F.array_join("words", " ").alias("phrase"), "a", "n")
        .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "n", "weakest.*")
    )


def _split_words() -> Column:
    return F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)


def _to_decimal(column: str) -> Column:
    return F.col(column).cast("decimal(19, 0)")


def _generate_row_id() -> Column:
    """Generate a unique row ID. The task that writes the row assigns it, so retries are safe."""
    return F.monotonically_increasing_id()
