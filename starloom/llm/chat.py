"""Deduplicate cumulative chat log snapshots and render the conversations as training text.

A service that logs the whole history with every request stores each conversation many times, each
snapshot a prefix of the next. Every turn gets a rolling hash of the conversation up to that turn, and
an anti-join drops the conversations whose final hash matches a proper prefix of another. This step
shuffles only hashes; the text is shuffled once, for rendering. No Python runs on the executors.

The input has one row per turn: ``conv_id``, an integer ``turn``, ``role`` and ``text``.

- Turn numbers are used only for ordering. Null turns sort last, and ties are broken by content hash.
- Duplicate rows count once. A null role becomes ``unknown`` and a null text becomes an empty string.
- Rows with a null ``conv_id`` are dropped, as are any extra columns.
- Text is never truncated or modified. Empty input produces empty output.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    length,
    lit,
    max_by,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starloom.llm.expressions import running_sums
from starloom.operators.joins import broadcast_if_small, lookup_join
from starloom.session import checkpoint

TURNS_PER_PART = 1024

# Windows are partitioned into segments of 2^10 turns, so a very long conversation is spread over many tasks.
SEGMENT_BITS = 10
LAST_TURN = 2**63 - 1

# Two 64-bit columns form one 128-bit hash.
HASH_COLUMNS = ("hash_a", "hash_b")
PREFIX_KEY = ("position", *HASH_COLUMNS)


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters around each turn and the role to train on. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render every conversation that is not a prefix of a longer one, keeping the lowest id among duplicates.

    Returns ``conv_id``, ``part``, ``n_turns`` and ``n_copies`` (both for the whole conversation),
    ``text``, and ``trained_spans``: the code point ranges of the trained role's texts, end exclusive.
    A conversation of more than ``turns_per_part`` turns continues in parts 1, 2 and so on, so that row
    size does not grow with the turn count. Concatenating the parts in order gives the full text.
    """
    messages = _prepare_messages(turns)
    prefixes = _prefix_hashes(messages).withColumn(
        "part", expr(f"(position - 1) DIV {int(turns_per_part)}")
    )
    maximal_parts = lookup_join(
        prefixes.select("conv_id", "part").distinct(),
        _filter_maximal(prefixes),
        ["conv_id"],
    )

    overflow_turns = broadcast_if_small(
        prefixes.filter("part > 0").select("conv_id", "place", "part")
    )
    parts = (
        lookup_join(messages, overflow_turns, ["conv_id", "place"], "left")
        .groupBy("conv_id", coalesce("part", lit(0)).alias("part"))
        .agg(sort_array(collect_set(struct("place", "role", "text"))).alias("messages"))
    )
    return _render(parts.join(maximal_parts, ["conv_id", "part"]), template)


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``n_turns`` and ``n_copies`` for the conversations that `format_chats` renders."""
    return _filter_maximal(_prefix_hashes(_prepare_messages(turns)))


def _prepare_messages(turns: DataFrame) -> DataFrame:
    """Drop rows without a ``conv_id``, fill nulls and add ``place``, a turn's sort key and id in its conversation."""
    role = coalesce("role", lit("unknown"))
    text = coalesce("text", lit(""))
    content_hashes = (
        xxhash64(lit(name), role, text).alias(name) for name in HASH_COLUMNS
    )
    sort_key = struct(
        coalesce(col("turn").cast("long"), lit(LAST_TURN)).alias("turn"),
        *content_hashes,
    )
    return turns.filter(col("conv_id").isNotNull()).select(
        "conv_id", sort_key.alias("place"), role.alias("role"), text.alias("text")
    )


def _prefix_hashes(messages: DataFrame) -> DataFrame:
    """Compute each turn's 1-based ``position`` and the rolling hash of its conversation through that turn."""
    # A turn's hash includes its position, so the XOR of the hashes depends on the order of the turns.
    turns = _assign_positions(messages).withColumns(
        {name: xxhash64("position", f"place.{name}") for name in HASH_COLUMNS}
    )
    turns = turns.withColumn("segment", shiftright("position", SEGMENT_BITS))
    cumulative = _aggregate_preceding(
        turns,
        ["conv_id", "segment", "position"],
        HASH_COLUMNS,
        bit_xor,
        lambda a, b: a.bitwiseXOR(b),
    )
    hashes = (
        col("earlier")[name].bitwiseXOR(col(name)).alias(name) for name in HASH_COLUMNS
    )
    return checkpoint(cumulative.select("conv_id", "place", "position", *hashes))


def _assign_positions(messages: DataFrame) -> DataFrame:
    """Assign a ``position`` to each distinct turn. Segments skewed by tied turn numbers are split into hash buckets."""
    turn_keys = messages.select(
        "conv_id", "place", shiftright("place.turn", SEGMENT_BITS).alias("segment")
    )
    segment_cols = ["conv_id", "segment"]
    skewed_segments = (
        turn_keys.groupBy(*segment_cols)
        .count()
        .filter(col("count") > 1 << SEGMENT_BITS)
    )
    hash_bucket = array(
        col("place.turn"), shiftright(col("place")[HASH_COLUMNS[0]], 64 - SEGMENT_BITS)
    )
    bucket = (
        when(col("count").isNotNull(), hash_bucket).otherwise(array()).alias("cell")
    )
    turns = lookup_join(
        turn_keys.distinct(), broadcast_if_small(skewed_segments), segment_cols, "left"
    )
    turns = turns.select(*segment_cols, bucket, "place", lit(1).alias("turns"))
    cumulative = _aggregate_preceding(
        turns, [*segment_cols, "cell", "place"], ["turns"], F.sum, lambda a, b: a + b
    )
    return checkpoint(
        cumulative.select(
            "conv_id", "place", (col("earlier.turns") + 1).alias("position")
        )
    )


def _aggregate_preceding(
    df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    agg_fn: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add the struct ``earlier``: each value column aggregated over the conversation's preceding rows.

    Rows are ordered by ``key_cols``, and the window is partitioned by all but the last of them. The
    aggregate over preceding partitions is computed recursively from the partition totals.
    """
    group_cols = list(key_cols[:-1])
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(key_cols[-1])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding = {
        name: coalesce(agg_fn(name).over(window), lit(0)) for name in value_cols
    }
    if len(group_cols) > 1:
        totals = df.groupBy(*group_cols).agg(
            *(agg_fn(name).alias(name) for name in value_cols)
        )
        df = df.join(
            _aggregate_preceding(
                totals, group_cols, value_cols, agg_fn, combine
            ).select(*group_cols, "earlier"),
            group_cols,
        )
        preceding = {
            name: combine(col("earlier")[name], local_agg)
            for name, local_agg in preceding.items()
        }
    return df.withColumn(
        "earlier", struct(*(value.alias(name) for name, value in preceding.items()))
    )


def _filter_maximal(prefixes: DataFrame) -> DataFrame:
    final_hashes = prefixes.groupBy("conv_id").agg(
        *(max_by(name, "position").alias(name) for name in PREFIX_KEY)
    )
    deduped = final_hashes.groupBy(*PREFIX_KEY).agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    lengths = final_hashes.select("conv_id", col("position").alias("n_turns"))
    proper_prefixes = (
        lookup_join(prefixes, lengths, ["conv_id"])
        .filter("position < n_turns")
        .select(*PREFIX_KEY)
        .distinct()
    )
    return deduped.join(proper_prefixes, list(PREFIX_KEY), "left_anti").selectExpr(
        "conv_id", "position AS n_turns", "n_copies"
    )


def _render(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_message(message: Column) -> Column:
        header = concat(
            lit(template.before_role), message["role"], lit(template.after_role)
        )
        return concat(header, message["text"], lit(template.after_text))

    def get_trained_span(message: Column, turn_end: Column) -> Column:
        end = turn_end - len(template.after_text)
        span = struct((end - length(message["text"])).alias("start"), end.alias("end"))
        return when(message["role"] == template.trained_role, span)

    turn_ends = running_sums(transform("pieces", lambda turn_text: length(turn_text)))
    return parts.withColumn("pieces", transform("messages", render_message)).select(
        "conv_id",
        "part",
        "n_turns",
        "n_copies",
        array_join("pieces", "").alias("text"),
        array_compact(zip_with("messages", turn_ends, get_trained_span)).alias(
            "trained_spans"
        ),
    )
