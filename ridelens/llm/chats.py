"""Convert chat logs to training text using only built-in Spark functions.

Services often log the full conversation after every reply, so many logged conversations are prefixes of longer ones.
Rendering all of them would overrepresent the early turns in training. Each turn gets a rolling hash of the conversation
up to that turn, and an anti-join drops any conversation whose final hash matches a non-final turn of another.

Conversations are processed in chunks of about ``part_turns`` turns, so no task has to hold a long conversation in full.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    lead,
    length,
    lit,
    log2,
    pmod,
    row_number,
    shiftleft,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ridelens.joins import join_lookup
from ridelens.workspace import materialize

PART_TURNS = 1024

_ROLES = ["system", "user", "assistant"]
_NULL_TURN_SENTINEL = 1 << 62
_CHUNK_KEYS = ["conv_id", "block", "slice"]
_SORT_KEYS = ["turn", "speaker", "digest", "check"]
_PREFIX_KEYS = ["length", "low", "high"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters, defaulting to ChatML. Turns with a role in ``trained_roles`` are the training targets."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)


def maximal_conversations(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Return ``conv_id``, ``n_turns`` and ``n_copies`` for conversations that are not a prefix of a longer one.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``. Conversations are compared by their ordered roles
    and texts, regardless of the actual turn numbers. Duplicates collapse to the smallest ID and are counted in
    ``n_copies``. Duplicate rows count once, and rows with a null ``conv_id`` are dropped. A null role becomes
    ``unknown`` and a null text becomes empty. Null turn numbers sort last; ties are broken by role (system, user,
    assistant, others) and then by hash.
    """
    return _filter_maximal(_compute_prefix_hashes(_chunk_turns(turns, part_turns)[1]))


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Apply the chat template to :func:`maximal_conversations`, adding ``part``, ``text`` and ``trained_spans``.

    Each conversation yields one row with ``part`` 0, unless it has more than ``part_turns`` turns, or its turn numbers
    cross a multiple of ``part_turns`` or are partly null. It is then split into several rows, whose texts concatenate
    to the full conversation in ``part`` order. ``trained_spans`` holds the zero-based, end-exclusive character ranges
    of the row's target turns, including their closing delimiters. Delimiters within message text are not escaped.
    """
    messages, digests = _chunk_turns(turns, part_turns)
    prefixes = materialize(_compute_prefix_hashes(digests))
    parts = (
        prefixes.select(*_CHUNK_KEYS, "part")
        .distinct()
        .join(_filter_maximal(prefixes), "conv_id")
    )
    ordered = sort_array(collect_set(struct(*_SORT_KEYS, "role", "text")))
    rendered = _render(
        messages.groupBy(*_CHUNK_KEYS)
        .agg(ordered.alias("turns"))
        .join(parts, _CHUNK_KEYS),
        template,
    )
    return rendered.select(
        "conv_id", "part", "n_turns", "n_copies", "text", "trained_spans"
    )


def _chunk_turns(turns: DataFrame, part_turns: int) -> tuple[DataFrame, DataFrame]:
    """Assign turns to bounded-size chunks. Return all turns with their text, and deduplicated turns without it.

    A chunk is a ``block`` of turn numbers. If repeated turn numbers make a block too large, it is split into one
    ``slice`` per number, and further by speaker and leading digest bits, which preserves turn order.
    """
    role = coalesce(col("role"), lit("unknown"))
    text = coalesce(col("text"), lit(""))
    messages = turns.dropna(subset="conv_id").select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(_NULL_TURN_SENTINEL)).alias("turn"),
        pmod(array_position(lit(_ROLES), role) - 1, lit(len(_ROLES) + 1)).alias(
            "speaker"
        ),
        xxhash64(role, text).alias("digest"),
        xxhash64(lit(1), role, text).alias("check"),
        role.alias("role"),
        text.alias("text"),
    )
    digests = materialize(messages.drop("role", "text").distinct())
    block = expr(f"(turn - pmod(turn, {part_turns})) div {part_turns}")
    is_oversized = (
        F.sum("count").over(Window.partitionBy("conv_id", block)) > part_turns
    )
    bits = when(is_oversized, ceil(log2(ceil(col("count") / part_turns))).cast("int"))
    skewed = materialize(
        digests.groupBy("conv_id", "turn")
        .count()
        .withColumn("bits", bits)
        .drop("count")
        .dropna()
    )
    bucket = expr(
        "if(bits = 0, 0, shiftleft(2 * speaker + 1, 40) + shiftright(digest, 64 - bits))"
    )
    slice_id = shiftleft(pmod("turn", lit(part_turns)), 44) + bucket
    chunk_cols = {"block": block, "slice": coalesce(slice_id, lit(0))}
    return tuple(
        join_lookup(df, skewed, ["conv_id", "turn"], "left")
        .withColumns(chunk_cols)
        .drop("bits")
        for df in (messages, digests)
    )


def _compute_prefix_hashes(digests: DataFrame) -> DataFrame:
    """Compute the ``length`` and 128-bit hash of the conversation prefix at each turn, and flag the ``last`` turn."""
    numbered = _with_running_totals(digests, F.sum, operator.add, length=lit(1))
    # Hash each turn with its position so that the cumulative XOR is order-sensitive.
    terms = {"low": xxhash64("digest", "length"), "high": xxhash64("check", "length")}
    hashed = _with_running_totals(
        numbered.drop("part", "last"), bit_xor, lambda a, b: a.bitwiseXOR(b), **terms
    )
    return hashed.select(*_CHUNK_KEYS, "part", "last", *_PREFIX_KEYS)


def _with_running_totals(
    turns: DataFrame, total: Callable, combine: Callable, **terms: Column
) -> DataFrame:
    """Add running totals per conversation by combining a per-chunk window with the totals of preceding chunks."""
    by_conv = Window.partitionBy("conv_id").orderBy("block", "slice")
    by_chunk = Window.partitionBy(*_CHUNK_KEYS).orderBy(*_SORT_KEYS)
    preceding = by_conv.rowsBetween(Window.unboundedPreceding, -1)
    running = by_chunk.rowsBetween(Window.unboundedPreceding, 0)
    chunk_totals = turns.groupBy(*_CHUNK_KEYS).agg(
        *(total(term).alias(name) for name, term in terms.items())
    )
    chunk_offsets = chunk_totals.select(
        *_CHUNK_KEYS,
        (row_number().over(by_conv) - 1).alias("part"),
        lead("conv_id").over(by_conv).isNull().alias("last"),
        *(coalesce(total(name).over(preceding), lit(0)).alias(name) for name in terms),
    )
    totals = {
        name: combine(col(name), total(term).over(running))
        for name, term in terms.items()
    }
    is_last = col("last") & lead("conv_id").over(by_chunk).isNull()
    return turns.join(chunk_offsets, _CHUNK_KEYS).withColumns(
        {**totals, "last": is_last}
    )


def _filter_maximal(prefixes: DataFrame) -> DataFrame:
    """Drop prefixes of longer conversations. Both anti-join sides are deduplicated to avoid skew on common prefixes."""
    by_hash = prefixes.filter("last").groupBy(*_PREFIX_KEYS)
    deduped = by_hash.agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    non_final = prefixes.filter("NOT last").select(*_PREFIX_KEYS).distinct()
    return deduped.join(non_final, _PREFIX_KEYS, "left_anti").select(
        "conv_id", col("length").alias("n_turns"), "n_copies"
    )


def _render(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_header(turn: Column) -> Column:
        return concat(lit(template.before_role), turn["role"], lit(template.after_role))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["end"] + length(render_header(turn))
        end = start + length(turn["text"]) + len(template.after_text)
        appended = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"].isin(*template.trained_roles), appended).otherwise(
            acc["spans"]
        )
        return struct(end.alias("end"), spans.alias("spans"))

    texts = transform(
        "turns",
        lambda turn: concat(
            render_header(turn), turn["text"], lit(template.after_text)
        ),
    )
    initial = struct(
        lit(0).alias("end"),
        array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    spans = aggregate("turns", initial, accumulate_spans)["spans"]
    return parts.withColumns({"text": array_join(texts, ""), "trained_spans": spans})
