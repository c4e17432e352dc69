"""Format pairs of chosen and rejected conversations for preference training.

The common prefix of the two conversations is rendered once, as the prompt. The remaining turns on
each side form its completion, with a loss mask that marks the characters to train on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.llm.frames import let, with_derived_columns
from pressbox.llm.scratch import keep
from pressbox.operators.skew import (
    with_blockwise_running_sums,
    assign_range_blocks,
    join_lookup,
)

SIDES = ("chosen", "rejected")

_TURNS_SCHEMA = "array<struct<role: string, text: string>>"
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_OUTPUT_COLUMNS = (
    "shared_turns",
    "prompt",
    *SIDES,
    "chosen_mask",
    "rejected_mask",
    "trainable",
)
_TURNS_PER_BLOCK = 100_000
# Appending to an array copies it, so loss masks are built in chunks of this many turns.
_TURNS_PER_CHUNK = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters (ChatML by default) and the role to train on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    between_turns: str = "\n"
    learned_role: str = "assistant"
    missing_role: str = "unknown"


def format_pairs(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render rows whose ``chosen`` and ``rejected`` are arrays of turns with ``role`` and ``text``.

    Both columns are replaced by their completions. Adds the number of ``shared_turns``, the
    ``prompt``, and ``chosen_mask`` and ``rejected_mask``: the ``[start, end)`` character spans in a
    completion that cover the text and end marker of each ``learned_role`` turn. A pair is
    ``trainable`` if both masks are non-empty.

    Null arrays and texts are treated as empty, and a null role becomes ``missing_role``. Identical
    sides go entirely into the prompt, and a side that is a prefix of the other has an empty
    completion. Texts are never truncated or escaped. Masks are computed from the turns, so special
    tokens inside a text cannot shift them. Rows are rendered independently, and empty input returns
    no rows.
    """
    return _render_pairs(pairs, template)


def format_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Like ``format_pairs``, from rows of ``pair_id``, ``side``, ``turn``, ``role`` and ``text``.

    Returns exactly one row per pair, however many turns it has. For conversations too large to fit
    in a single value, use ``label_turns``.

    Turns are ordered by number (nulls first), with ties broken by role and text. Rows are
    deduplicated. Rows with a null ``pair_id``, or whose ``side`` is neither "chosen" nor
    "rejected", belong to no pair and are dropped. Other columns are ignored.
    """

    def collect_turns(side: str) -> Column:
        turn = F.when(F.col("side") == side, F.struct("turn", "role", "text"))
        return F.sort_array(F.collect_set(turn)).alias(side)

    pairs = (
        _filter_valid_turns(turns).groupBy("pair_id").agg(*map(collect_turns, SIDES))
    )
    return _render_pairs(pairs, template).select("pair_id", *_OUTPUT_COLUMNS)


def label_turns(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Like ``format_turns``, but with one row per turn, so no task has to hold a whole pair.

    A turn's ``section`` is "prompt", "chosen" or "rejected". To rebuild a section, concatenate its
    texts in ``number`` order. Offsets in ``mask`` are relative to the turn's own ``text``.
    """
    group_by = ["pair_id", "side"]
    order_by = ["turn", "role", "text"]
    blocks = assign_range_blocks(
        keep(_filter_valid_turns(turns).distinct()),
        [*group_by, *order_by],
        _TURNS_PER_BLOCK,
    )
    numbered = keep(
        with_blockwise_running_sums(blocks, group_by, order_by, {"number": F.lit(1)})
        .withColumn("own", F.array(F.struct("role", "text")))
        .select(*group_by, "number", _fill_null_turns("own", template).alias("own"))
    )
    divergence_points = (
        numbered.groupBy("pair_id", "number", "own")
        .count()
        .groupBy("pair_id")
        .agg(F.expr("min(number) FILTER (WHERE count = 1) AS fork"))
    )
    section = F.when(F.col("number") >= F.col("fork"), F.col("side")).otherwise(
        "prompt"
    )
    rendered = {
        "text": _render_turns(F.col("own"), template),
        "mask": _mask(F.col("own"), template),
    }
    return (
        join_lookup(numbered, divergence_points, ["pair_id"])
        .withColumns({"section": section, **rendered})
        .filter("section != 'prompt' OR side = 'chosen'")
        .select("pair_id", "section", "number", *rendered)
    )


def _filter_valid_turns(turns: DataFrame) -> DataFrame:
    is_valid = F.col("pair_id").isNotNull() & F.col("side").isin(*SIDES)
    return turns.select("pair_id", "side", "turn", "role", "text").filter(is_valid)


def _render_pairs(pairs: DataFrame, template: ChatTemplate) -> DataFrame:
    def build_example(sides: Column, prefix_length: Column) -> Column:
        completions = {
            side: F.slice(sides[side], prefix_length + 1, F.size(sides[side]))
            for side in SIDES
        }
        is_trainable = [
            F.array_contains(completions[side]["role"], template.learned_role)
            for side in SIDES
        ]
        return F.struct(
            prefix_length.alias("shared_turns"),
            _render_turns(F.slice(sides["chosen"], 1, prefix_length), template).alias(
                "prompt"
            ),
            *(_render_turns(completions[side], template).alias(side) for side in SIDES),
            *(
                _mask(completions[side], template).alias(f"{side}_mask")
                for side in SIDES
            ),
            (is_trainable[0] & is_trainable[1]).alias("trainable"),
        )

    def render_pair(sides: Column) -> Column:
        prefix_length = _common_prefix_length(sides["chosen"], sides["rejected"])
        return let(prefix_length, lambda length: build_example(sides, length))

    sides = F.struct(*(_fill_null_turns(side, template).alias(side) for side in SIDES))
    return with_derived_columns(
        pairs,
        let(sides, render_pair),
        lambda result: {name: result[name] for name in _OUTPUT_COLUMNS},
    )


def _fill_null_turns(col_name: str, template: ChatTemplate) -> Column:
    def fill_nulls(turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit(template.missing_role))
        return F.struct(
            role.alias("role"), F.coalesce(turn["text"], F.lit("")).alias("text")
        )

    return F.coalesce(F.transform(col_name, fill_nulls), F.array().cast(_TURNS_SCHEMA))


def _common_prefix_length(left: Column, right: Column) -> Column:
    matches = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")


def _render_header(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(
        F.lit(template.before_role), turn["role"], F.lit(template.after_role)
    )


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    suffix = F.lit(template.end_of_turn + template.between_turns)
    rendered = F.transform(
        turns,
        lambda turn: F.concat(_render_header(turn, template), turn["text"], suffix),
    )
    return F.array_join(rendered, "")


def _mask(turns: Column, template: ChatTemplate) -> Column:
    def add_turn(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(_render_header(turn, template))
        end = start + F.length(turn["text"]) + len(template.end_of_turn)
        extended_spans = F.array_append(
            state["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"] == template.learned_role, extended_spans).otherwise(
            state["spans"]
        )
        return F.struct(
            (end + len(template.between_turns)).alias("at"), spans.alias("spans")
        )

    def init_state(offset: Column) -> Column:
        return F.struct(
            offset.alias("at"), F.array().cast(_SPANS_SCHEMA).alias("spans")
        )

    def add_chunk(state: Column, chunk_start: Column) -> Column:
        def concat_spans(chunk_state: Column) -> Column:
            return chunk_state.withField(
                "spans", F.concat(state["spans"], chunk_state["spans"])
            )

        chunk = F.slice(turns, chunk_start + 1, _TURNS_PER_CHUNK)
        return F.aggregate(chunk, init_state(state["at"]), add_turn, concat_spans)

    chunk_starts = F.sequence(F.lit(0), F.size(turns), F.lit(_TURNS_PER_CHUNK))
    return F.aggregate(
        chunk_starts, init_state(F.lit(0)), add_chunk, lambda state: state["spans"]
    )
