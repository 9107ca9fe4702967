"""Render chat logs as training text, dropping logs that are prefixes of longer ones.

A service that logs the full history with every request stores a conversation once per exchange.
Each turn gets a rolling prefix hash. A log whose final hash occurs in the middle of another log is
a prefix of that log, and an anti-join drops it before rendering.

Turns are processed in parts of bounded size, so no task or row has to hold all of a very long
conversation, or of a skewed placeholder id with many duplicate turn numbers.
"""

from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymart.llm.expressions import digest, exclusive_scan, sanitise_text
from skymart.operators.materialize import broadcast_if_small, materialize
from skymart.operators.ordering import preceding_rows_window

_BLOCK_KEYS = ["conv_id", "block"]
_PART_KEYS = [*_BLOCK_KEYS, "slice"]
_TURN_SORT_COLUMNS = ["turn", "role", "digest"]
_HASH_COLUMNS = ["hash_a", "hash_b"]


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for a turn's role and text (ChatML by default), and the role that marks replies."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"
    reply_role: str = "assistant"

    def opening(self, turn: Column) -> Column:
        """Render the header that precedes the turn's text."""
        return F.concat(F.lit(self.before_role), turn.role, F.lit(self.before_text))

    def rendered(self, turn: Column) -> Column:
        """Render the full turn: header, text and end marker."""
        return F.concat(self.opening(turn), turn.text, F.lit(self.after_text))


def _sort_turns(turns: Column) -> Column:
    def with_digest(turn: Column) -> Column:
        role = turn.role.alias("role")
        text = turn.text.alias("text")
        return F.struct(turn.turn, role, digest(turn.text), text)

    return F.sort_array(F.transform(turns, with_digest))


def _assign_slices(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each turn's `slice` within its block, which is 0 unless ties make the block oversized.

    Tied turns are ordered by digest. Digests are uniformly distributed, so a digest approximates a
    turn's rank among its ties, and they can be range-split without shuffling them to one partition.
    """
    block_sizes = turns.groupBy(*_BLOCK_KEYS).count()
    oversized_blocks = broadcast_if_small(
        block_sizes.filter(F.col("count") > turns_per_part)
    )
    turns = turns.withColumn("tie", F.struct("turn", "role"))
    skewed_turns = (
        turns.join(oversized_blocks, _BLOCK_KEYS, "left_semi")
        .select(*_BLOCK_KEYS, "tie", "digest")
        .distinct()
    )
    preceding_count = F.sum("count").over(
        preceding_rows_window("tie", within=tuple(_BLOCK_KEYS))
    )
    tie_counts = (
        skewed_turns.groupBy(*_BLOCK_KEYS, "tie")
        .count()
        .withColumn("earlier", F.zeroifnull(preceding_count))
    )

    quantile = F.conv(F.hex(F.substring("digest", 1, 6)), 16, 10).cast("long") / 2**48
    approx_rank = F.zeroifnull(F.col("earlier") + F.floor(quantile * F.col("count")))
    joined = turns.join(broadcast_if_small(tie_counts), [*_BLOCK_KEYS, "tie"], "left")
    return joined.select(
        *_BLOCK_KEYS,
        F.floor(approx_rank / turns_per_part).alias("slice"),
        *_TURN_SORT_COLUMNS,
        "text",
    )


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Return a 128-bit hash of the prefix ending at each distinct turn, with an `is_last` flag."""
    turns = turns.select(*_PART_KEYS, *_TURN_SORT_COLUMNS).distinct()
    preceding_parts = preceding_rows_window("block", "slice", within=("conv_id",))
    running_window = (
        Window.partitionBy(*_PART_KEYS)
        .orderBy(*_TURN_SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    part_counts = turns.groupBy(*_PART_KEYS).count()
    part_counts = part_counts.select(
        *_PART_KEYS,
        F.count("*").over(preceding_parts).alias("part"),
        F.zeroifnull(F.sum("count").over(preceding_parts)).alias("earlier"),
        F.sum("count").over(Window.partitionBy("conv_id")).alias("length"),
    )
    position = F.col("earlier") + F.row_number().over(running_window)
    ranked_turns = turns.join(part_counts, _PART_KEYS).withColumn("place", position)

    # Each turn's hash includes its position, which makes the cumulative XOR order-sensitive.
    turn_hashes = {
        name: F.xxhash64(F.lit(name), "place", "role", "digest")
        for name in _HASH_COLUMNS
    }
    carry_hashes = ranked_turns.groupBy(*_PART_KEYS).agg(
        *(F.bit_xor(turn_hashes[name]).alias(name) for name in _HASH_COLUMNS)
    )
    carry_hashes = carry_hashes.withColumns(
        {
            name: F.zeroifnull(F.bit_xor(name).over(preceding_parts))
            for name in _HASH_COLUMNS
        }
    )
    return ranked_turns.join(carry_hashes, _PART_KEYS).select(
        *_PART_KEYS,
        "part",
        (F.col("place") == F.col("length")).alias("is_last"),
        *(
            F.col(name)
            .bitwiseXOR(F.bit_xor(turn_hashes[name]).over(running_window))
            .alias(name)
            for name in _HASH_COLUMNS
        ),
    )


def _find_maximal_parts(prefixes: DataFrame) -> DataFrame:
    """Return the parts of logs that no other log extends. Both anti-join inputs are deduplicated."""
    full_logs = prefixes.filter("is_last").groupBy(*_HASH_COLUMNS)
    full_logs = full_logs.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")
    )
    proper_prefixes = prefixes.filter("NOT is_last").select(*_HASH_COLUMNS).distinct()
    maximal_logs = full_logs.join(proper_prefixes, _HASH_COLUMNS, "left_anti").drop(
        *_HASH_COLUMNS
    )
    return prefixes.select(*_PART_KEYS, "part").distinct().join(maximal_logs, "conv_id")


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render the maximal conversations from rows of `conv_id`, `turn`, `role` and `text`.

    Returns one row per `conv_id` and zero-based `part`. Turns are grouped into parts by
    `turn` // `turns_per_part`, so a typical conversation is one row; groups with more than
    `turns_per_part` turns are split into parts of roughly that size. Each row has `n_turns`, the
    rendered `text`, `replies` as code point spans that include the end marker, and the number of
    identical logs as `copies`. Identical logs are deduplicated, keeping the lowest id.

    Duplicate rows count once. Null turn numbers sort first, and ties are broken by role and then by
    the SHA-256 of the text. A null role becomes `unknown` and a null text becomes empty. Rows with
    a null `conv_id` are dropped. Other columns are ignored.
    """
    turn_number = F.col("turn").cast("long")
    turns = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.greatest(F.floor(turn_number / turns_per_part), F.lit(0)).alias("block"),
        turn_number.alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("role"),
        digest(sanitise_text("text")).alias("digest"),
        sanitise_text("text").alias("text"),
    )
    turns = _assign_slices(turns, turns_per_part)
    maximal_parts = _find_maximal_parts(materialize(_compute_prefix_hashes(turns)))

    def get_reply_span(turn: Column, index: Column) -> Column:
        offset = F.col("offsets")[index]
        start = F.length(template.opening(turn))
        end = F.col("lengths")[index]
        span = F.struct((offset + start).alias("start"), (offset + end).alias("end"))
        return F.when(turn.role == template.reply_role, span)

    return (
        turns.groupBy(*_PART_KEYS)
        .agg(
            _sort_turns(F.collect_set(F.struct("turn", "role", "text"))).alias("turns")
        )
        .join(maximal_parts, _PART_KEYS)
        .withColumn(
            "lengths",
            F.transform("turns", lambda turn: F.length(template.rendered(turn))),
        )
        .withColumn("offsets", exclusive_scan(F.col("lengths"), add))
        .select(
            "conv_id",
            "part",
            "copies",
            F.size("offsets").alias("n_turns"),
            F.array_join(F.transform("turns", template.rendered), "").alias("text"),
            F.array_compact(F.transform("turns", get_reply_span)).alias("replies"),
        )
    )
