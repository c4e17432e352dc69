"""Detect benchmark items in documents, even if their numbers, names or units were changed.

Texts are converted to templates by masking those tokens with typed placeholders. Sliding windows
over the templates are then joined by hash. A match requires a one-to-one mapping of masked values:
tokens that are equal in the item must be equal in the document, and distinct ones stay distinct.

Every document window contains at least one seed, a shorter n-gram sampled at a fixed stride. Seeds
are joined first as a prefilter, and full windows are built only around those in the benchmark.
Items are banded by length, with separate seeds per band, so a very short item does not slow down
matching for the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, groupby
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.llm.frames import DOC_KEY, join_results, select_with_key, let
from pressbox.llm.scratch import Materializer, keep, workspace

# A run of letters, a number with its separators, or a percent, degree or currency sign.
TOKEN_PATTERN = r"[\p{L}\p{M}]++|\p{N}++(?:[.,]\p{N}++){0,8}|[%°\p{Sc}]"
PLACEHOLDERS = ("<number>", "<unit>", "<name>")


@dataclass(frozen=True)
class Lexicon:
    """Space-separated lowercase word lists used to classify tokens. Defaults to English."""

    # Spelled-out numbers.
    numbers: str = """
        zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen
        fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
        ninety hundred thousand million billion dozen
    """
    # Units of length, mass, volume, time, speed, money and proportion.
    units: str = """
        mm cm m km meter meters metre metres centimeter centimeters kilometer kilometers
        inch inches ft foot feet yard yards mile miles
        mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
        ml l liter liters litre litres cup cups pint pints quart quarts gallon gallons
        second seconds minute minutes hour hours day days week weeks month months year years
        mph kph $ € £ ¥ dollar dollars euro euros cent cents % percent ° degree degrees
    """
    # Common sentence openers, which are not treated as names when capitalised.
    openers: str = """
        a after all an and are as at before but by calculate can compute did do does each every
        find for from given he her his how i if in is it its let my no of on or she since so solve
        suppose that the their then there these they this to was we were what when where which while
        who why with you
    """


@dataclass(frozen=True)
class _LengthBand:
    """Ascending window ``lengths``, within a factor of two, that share the same seeds."""

    lengths: Sequence[int]

    @property
    def seed_length(self) -> int:
        return (self.lengths[0] + 1) // 2

    @property
    def step(self) -> int:
        """The largest seed stride that guarantees a seed in even the shortest window."""
        return self.lengths[0] - self.seed_length + 1

    @property
    def margin(self) -> int:
        """The maximum number of tokens a window can extend beyond a seed it contains."""
        return self.lengths[-1] - self.seed_length

    def seeds(self, template: Column, step: int) -> Column:
        def hash_seed(start: Column) -> Column:
            return F.xxhash64(
                F.lit(self.lengths[0]), F.slice(template, start, self.seed_length)
            )

        return F.transform(
            _window_starts(template, F.lit(self.seed_length), step), hash_seed
        )


def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    lexicon: Lexicon = Lexicon(),
    broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """Flag documents as ``contaminated`` if they match a benchmark item (``item_id``, ``text``).

    Also adds ``leaked_windows`` (matching window count), ``verbatim_windows`` (how many of those
    match verbatim), ``matched_tokens`` (longest matching window) and the sorted ``leaked_items``.
    A window shared by several items is attributed to the smallest id.

    Windows are ``window`` tokens long. Matching ignores punctuation, whitespace and conversion to
    all lowercase or all uppercase. Shorter items, down to a single token, must match in full. Token
    types whose values differ must make up less than half of a window, so a sequence of numbers only
    matches verbatim. Each text is matched both as is and with consecutive names merged into one,
    and each count is the maximum over the two variants.

    Null and empty texts never match, on either side, and long texts are not truncated. An item with
    a null id still flags documents but is not listed. Duplicate rows get the same result, and
    duplicate items count once. An empty benchmark flags no documents. Benchmark lookup tables are
    broadcast if they have at most ``broadcast_rows`` rows, and shuffled otherwise.
    """
    with workspace(docs.sparkSession) as materialize:
        items = materialize(_prepare_benchmark_items(benchmark, window, lexicon))
        lengths = sorted(
            row.length for row in items.select("length").distinct().collect()
        )
        bands = [
            _LengthBand(list(group))
            for _, group in groupby(lengths or [window], int.bit_length)
        ]

        def build_lookup(df: DataFrame) -> DataFrame:
            return _materialize_and_maybe_broadcast(df, broadcast_rows, materialize)

        item_windows = materialize(_explode_windows(items, F.array("length"), lexicon))
        seeds = build_lookup(_distinct_benchmark_seeds(items, bands, lexicon))
        candidates = _extract_document_seeds(docs, bands, lexicon).join(seeds, "seed")
        matches = (
            _explode_windows(
                candidates, _lookup_by_band([band.lengths for band in bands]), lexicon
            )
            .join(
                build_lookup(
                    item_windows.groupBy("pattern").agg(_min_item_id("alike"))
                ),
                "pattern",
                "left",
            )
            .join(
                build_lookup(item_windows.groupBy("wording").agg(_min_item_id("same"))),
                "wording",
                "left",
            )
            .filter("alike IS NOT NULL OR same IS NOT NULL")
        )
        leaks = keep(_aggregate_by_document(matches))
    return join_results(
        docs,
        leaks,
        lambda result: {
            "contaminated": result.isNotNull(),
            "leaked_windows": F.zeroifnull(result["windows"]).cast("long"),
            "verbatim_windows": F.zeroifnull(result["verbatim"]).cast("long"),
            "matched_tokens": F.zeroifnull(result["length"]).cast("long"),
            "leaked_items": F.coalesce(result["items"], F.array()),
        },
    )


def drop_benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, min_tokens: int = 1, **options: Any
) -> DataFrame:
    """Drop rows flagged by ``find_benchmark_leaks`` with ``options``, leaving the rest unchanged.

    Increase ``min_tokens`` to also keep rows whose longest match is below that length.
    """
    packed_df = docs.select("doc_id", "text", F.struct("*").alias("row"))
    flagged_df = find_benchmark_leaks(packed_df, benchmark, **options)
    return flagged_df.filter(F.col("matched_tokens") < max(min_tokens, 1)).select(
        "row.*"
    )


def tokenize(text: Column) -> Column:
    """Split text into tokens, preserving case. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)


def mask_tokens(tokens: Column, lexicon: Lexicon = Lexicon()) -> Column:
    """Lowercase tokens, masking them as ``<number>``, ``<unit>`` or ``<name>`` where applicable."""

    def mask_token(token: Column, lower: Column) -> Column:
        starts_with_digit = (token < ":") & (token >= "0")
        is_capitalised = (token != lower) & token.rlike(r"^\p{Lu}\p{Ll}")
        return (
            F.when(starts_with_digit | lower.isin(lexicon.numbers.split()), "<number>")
            .when(lower.isin(lexicon.units.split()), "<unit>")
            .when(is_capitalised & ~lower.isin(lexicon.openers.split()), "<name>")
            .otherwise(lower)
        )

    return F.zip_with(tokens, _lowercase_tokens(tokens), mask_token)


def _lowercase_tokens(tokens: Column) -> Column:
    return F.transform(tokens, lambda token: F.lower(token))


def _text_variants(text: Column, lexicon: Lexicon) -> Column:
    """Return the text, plus a variant merging any consecutive names ("Mary Ann" -> "MaryAnn")."""
    letter, separator = r"[\p{L}\p{M}]", r"[\s-]++"
    capitalised = rf"\p{{Lu}}\p{{Ll}}{letter}*+"
    lexicon_words = f"{lexicon.numbers} {lexicon.units} {lexicon.openers}".split()
    is_name = f"(?!(?iu:{'|'.join(filter(str.isalpha, lexicon_words))})(?!{letter}))"
    pair_start = f"(?={capitalised}{separator}{capitalised})(?<!{letter})"
    merged = F.regexp_replace(
        text, f"{pair_start}{is_name}({capitalised}){separator}{is_name}", "$1"
    )
    return F.array_distinct(F.array(text, merged))


def _prepare_benchmark_items(
    benchmark: DataFrame, window: int, lexicon: Lexicon
) -> DataFrame:
    """Tokenize each item's text variants and compute their window lengths.

    Includes all-lowercase and all-uppercase variants, since names cannot be detected in such text.
    """
    variants = F.array_union(
        _text_variants(F.col("text"), lexicon),
        F.array(F.lower("text"), F.upper("text")),
    )
    return (
        benchmark.select("item_id", F.explode(variants).alias("text"))
        .select("item_id", tokenize(F.col("text")).alias("tokens"))
        .withColumn("length", F.least(F.size("tokens"), F.lit(window)))
        .filter("length > 0")
    )


def _window_starts(tokens: Column, length: Column, step: int) -> Column:
    last_start = F.size(tokens) - length + 1
    return F.when(last_start >= 1, F.sequence(F.lit(1), last_start, F.lit(step)))


def _distinct_benchmark_seeds(
    items: DataFrame, bands: Sequence[_LengthBand], lexicon: Lexicon
) -> DataFrame:
    def compute_band_seeds(template: Column) -> Column:
        length = F.col("length")
        return F.coalesce(
            *(F.when(length.isin(b.lengths), b.seeds(template, 1)) for b in bands)
        )

    seeds = let(mask_tokens(F.col("tokens"), lexicon), compute_band_seeds)
    return items.select(F.explode_outer(seeds).alias("seed")).distinct()


def _extract_document_seeds(
    docs: DataFrame, bands: Sequence[_LengthBand], lexicon: Lexicon
) -> DataFrame:
    """Return one row per ``seed``, with ``tokens`` covering the band's windows that contain it."""
    seeds_per_band = let(
        mask_tokens(F.col("tokens"), lexicon),
        lambda template: F.array(*(band.seeds(template, band.step) for band in bands)),
    )
    seed_start = F.col("number") * _lookup_by_band([band.step for band in bands]) + 1
    context_start = F.greatest(
        seed_start - _lookup_by_band([band.margin for band in bands]), F.lit(1)
    )
    context = F.slice(
        "tokens",
        context_start,
        _lookup_by_band([b.seed_length + 2 * b.margin for b in bands]),
    )
    key_cols = [*DOC_KEY, "reading"]
    # Use outer explodes: an inner explode makes Spark re-evaluate its input to filter empty arrays.
    return (
        select_with_key(docs, readings=_text_variants(F.col("text"), lexicon))
        .select(*DOC_KEY, F.posexplode_outer("readings").alias("reading", "text"))
        .withColumn("tokens", tokenize(F.col("text")))
        .withColumn("per_band", seeds_per_band)
        .select(
            *key_cols, "tokens", F.posexplode_outer("per_band").alias("band", "seeds")
        )
        .select(
            *key_cols,
            "tokens",
            "band",
            F.posexplode_outer("seeds").alias("number", "seed"),
        )
        .select(
            *key_cols,
            "band",
            "seed",
            context_start.alias("context_start"),
            context.alias("tokens"),
        )
    )


def _lookup_by_band(values: list) -> Column:
    return F.lit(values)[F.col("band")]


def _explode_windows(df: DataFrame, lengths: Column, lexicon: Lexicon) -> DataFrame:
    """Explode ``tokens`` into one row per window and ``pattern`` hash, with a ``wording`` hash."""
    token_cols = {
        "plain": _lowercase_tokens(F.col("tokens")),
        "template": mask_tokens(F.col("tokens"), lexicon),
    }
    return (
        df.withColumns(token_cols)
        .withColumn("length", F.explode(lengths))
        .withColumn(
            "offset", F.explode(_window_starts(F.col("plain"), F.col("length"), 1))
        )
        .withColumns(
            {
                name: F.slice(name, F.col("offset"), F.col("length"))
                for name in token_cols
            }
        )
        .withColumns({"wording": F.xxhash64("plain"), "pattern": _pattern_hashes()})
        .withColumn("pattern", F.explode_outer("pattern"))
        .drop("tokens", *token_cols)
    )


def _pattern_hashes() -> Column:
    """Return hashes such that two windows share one iff they match up to value substitution.

    ``first_positions`` holds each token's first occurrence in the window. Two windows with the same
    template agree on it iff their values map one to one (Baker's parameterised match). If
    placeholders make up at least half of the window, one hash is emitted for each subset of
    placeholder types that stays below that threshold.
    """
    tokens = F.col("plain")
    template = F.col("template")
    first_positions = F.transform(tokens, lambda token: F.array_position(tokens, token))

    def hash_masked(*kinds: str) -> Column:
        literals = F.zip_with(
            template, tokens, lambda kind, token: F.when(~kind.isin(*kinds), token)
        )
        below_threshold = 2 * F.size(
            F.filter(template, lambda kind: kind.isin(*kinds))
        ) < F.size(template)
        return F.when(below_threshold, F.xxhash64(template, first_positions, literals))

    subset_hashes = [
        hash_masked(*kinds)
        for count in (1, 2)
        for kinds in combinations(PLACEHOLDERS, count)
    ]
    return let(
        hash_masked(*PLACEHOLDERS),
        lambda full_hash: F.when(full_hash.isNull(), F.array(*subset_hashes)).otherwise(
            F.array(full_hash)
        ),
    )


def _aggregate_by_document(matches: DataFrame) -> DataFrame:
    start = F.col("context_start") + F.col("offset")
    metrics = {
        "windows": F.size(F.collect_set(start)),
        "verbatim": F.size(F.collect_set(F.when(F.isnotnull("same"), start))),
        "length": F.max("length"),
    }
    item_ids = F.collect_set(F.coalesce("same", "alike")["item_id"]).alias("items")
    all_item_ids = F.sort_array(
        F.array_distinct(F.flatten(F.collect_list("items")))
    ).alias("items")
    return (
        matches.groupBy(*DOC_KEY, "reading")
        .agg(item_ids, *(metric.alias(name) for name, metric in metrics.items()))
        .groupBy(*DOC_KEY)
        .agg(all_item_ids, *(F.max(name).alias(name) for name in metrics))
    )


def _min_item_id(alias: str) -> Column:
    return F.struct(F.min("item_id").alias("item_id")).alias(alias)


def _materialize_and_maybe_broadcast(
    df: DataFrame, broadcast_rows: int, materialize: Materializer
) -> DataFrame:
    table = materialize(df)
    return F.broadcast(table) if table.count() <= broadcast_rows else table
