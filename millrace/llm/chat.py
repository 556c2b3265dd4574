"""Deduplicate logged conversations and render them as training text.

A chat service that logs the full history with every request stores many snapshots of a conversation, each a
prefix of the next. A rolling hash over the turns gives every prefix a 128-bit fingerprint, and an anti-join
keeps the conversations that are not a proper prefix of any other.

Only built-in DataFrame functions are used. Deduplication runs on hashes alone, so the text is shuffled only
for rendering. Prefixes are deduplicated before the join, so a system prompt shared by all conversations
reduces to one row. Very long conversations are scanned in segments and rendered in parts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.frames import materialize_if_nonempty
from millrace.llm.columns import bind, stored, text_or_empty
from millrace.operators.ordered import SegmentedWindow, Scan, row_number

TURNS_PER_PART = 1024

_MAX_TURN = 2**63 - 1
_HASH_HALVES = ("high", "low")
_TURN_ORDER = ("turn", "high_digest")
_WORD_JOINER = "\N{WORD JOINER}"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as `start`, role, newline, text, `end`, newline. Defaults to ChatML."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    # Roles whose text and end marker are included in the training loss.
    trained_roles: tuple[str, ...] = ("assistant",)

    def defused(self, text: Column) -> Column:
        """Escape the markers in `text` with an invisible word joiner to prevent turn injection."""
        for marker in (self.start, self.end):
            text = F.replace(
                text, F.lit(marker), F.lit(marker[:1] + _WORD_JOINER + marker[1:])
            )
        return text

    def render(self, turns: Column) -> Column:
        """Render an array of turns with role and text fields into a struct of `text` and `trained_spans`."""

        def render_turn(turn: Column) -> Column:
            body = F.concat(self.defused(turn["text"]), F.lit(self.end))
            text = F.concat(
                F.lit(self.start),
                self.defused(turn["role"]),
                F.lit("\n"),
                body,
                F.lit("\n"),
            )
            trained_chars = F.when(
                turn["role"].isin(*self.trained_roles), F.length(body)
            )
            return F.struct(text.alias("text"), trained_chars.alias("trained_chars"))

        def get_trained_span(rendered_turn: Column, end: Column) -> Column:
            span = F.struct(
                (end - 1 - rendered_turn["trained_chars"]).alias("start"),
                (end - 1).alias("end"),
            )
            return F.when(rendered_turn["trained_chars"].isNotNull(), span)

        def concat_turns(rendered_turns: Column) -> Column:
            def append_end_offset(acc: Column, text: Column) -> Column:
                return F.array_append(
                    acc, F.zeroifnull(F.try_element_at(acc, F.lit(-1))) + F.length(text)
                )

            end_offsets = F.aggregate(
                rendered_turns["text"],
                F.array().cast("array<bigint>"),
                append_end_offset,
            )
            spans = F.array_compact(
                F.zip_with(rendered_turns, end_offsets, get_trained_span)
            )
            return F.struct(
                F.array_join(rendered_turns["text"], "").alias("text"),
                spans.alias("trained_spans"),
            )

        return bind(F.transform(turns, render_turn), concat_turns)


def deduplicate_conversations(turns: DataFrame) -> DataFrame:
    """Return `conv_id`, `n_turns` and `n_copies` for each distinct conversation that is not a prefix of another.

    `turns` must have conv_id, an integer turn, role and text; other columns are ignored. Only the sequence of
    roles and texts is compared. Among duplicates the lowest id is kept, and `n_copies` counts all of them.

    Null roles become "unknown" and null texts become empty, after which duplicate rows count once. Null turn
    numbers sort last, and ties are broken by a hash of role and text. All rows with a null id form one
    conversation.
    """
    deduplicated = _drop_duplicates_and_prefixes(
        stored(_with_prefix_hashes(_normalise_turns(turns)))
    )
    return deduplicated.select("conversation.conv_id", "n_turns", "n_copies")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the conversations that `deduplicate_conversations` keeps.

    Returns `conv_id`, `part`, `n_turns`, `n_copies`, `text` and `trained_spans`. Each conversation is one row
    with part 0, unless it exceeds `turns_per_part` turns. It then continues in parts 1, 2, ..., whose texts
    concatenate to the full conversation. `trained_spans` are the zero-based, end-exclusive code point ranges
    of `text` on which to compute the loss.
    """
    normalised = _normalise_turns(turns)
    group_keys = ["conversation"]
    hashed = stored(_with_prefix_hashes(normalised))

    def get_part_index(position_column: str) -> Column:
        return F.floor((F.col(position_column) - 1) / turns_per_part)

    # Only turns beyond a conversation's first part need a part index from the join. The rest default to 0.
    join_keys = ["conversation", *_TURN_ORDER]
    overflow_turns = materialize_if_nonempty(
        hashed.select(*join_keys, get_part_index("position").alias("part")).filter(
            "part > 0"
        )
    )
    if overflow_turns is not None:
        normalised = normalised.join(overflow_turns, join_keys, "left").fillna(
            {"part": 0}
        )
        group_keys = [*group_keys, "part"]
    sorted_turns = F.sort_array(F.collect_set(F.struct(*_TURN_ORDER, "role", "text")))
    deduplicated = _drop_duplicates_and_prefixes(hashed).withColumn(
        "part", F.explode(F.sequence(F.lit(0), get_part_index("n_turns")))
    )
    grouped = (
        normalised.groupBy(*group_keys)
        .agg(sorted_turns.alias("turns"))
        .join(deduplicated, group_keys)
    )
    rendered = F.inline(F.array(template.render(F.col("turns"))))
    return grouped.select(
        "conversation.conv_id", "part", "n_turns", "n_copies", rendered
    )


def _normalise_turns(turns: DataFrame) -> DataFrame:
    """Fill nulls with defaults and add two digests of each turn's role and text."""
    normalised = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.coalesce(F.col("turn").cast("bigint"), F.lit(_MAX_TURN)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        text_or_empty("text").alias("text"),
    )
    return normalised.withColumns(
        {
            f"{half}_digest": F.xxhash64(F.lit(half), "role", "text")
            for half in _HASH_HALVES
        }
    )


def _exclusive_xor_scan(value: Column) -> Scan:
    return Scan(
        value,
        fold=lambda column, window: F.bit_xor(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        summary=lambda order: F.bit_xor(value),
        combine=lambda local, carry: F.zeroifnull(local).bitwiseXOR(
            F.zeroifnull(carry)
        ),
    )


def _with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Return each turn's position, its two hash terms and the hash (`high`, `low`) of the preceding turns.

    Each term includes the position, which makes the running XOR sensitive to turn order.
    """
    digests = stored(turns.drop("role", "text"))
    window = SegmentedWindow(digests, ["conversation"], _TURN_ORDER)
    terms = {
        f"{half}_term": F.xxhash64("position", f"{half}_digest")
        for half in _HASH_HALVES
    }
    numbered = window.scan(digests, position=row_number()).withColumns(terms)
    hashed = window.scan(
        numbered,
        **{half: _exclusive_xor_scan(F.col(f"{half}_term")) for half in _HASH_HALVES},
    )
    return hashed.select(
        "conversation", *_TURN_ORDER, "position", *terms, *_HASH_HALVES
    )


def _drop_duplicates_and_prefixes(hashed: DataFrame) -> DataFrame:
    """Deduplicate conversations by their full hash and drop those that are a proper prefix of another."""
    conversation_hashes = hashed.groupBy("conversation").agg(
        F.count("*").alias("n_turns"),
        *(F.bit_xor(f"{half}_term").alias(half) for half in _HASH_HALVES),
    )
    dedup_keys = ["n_turns", *_HASH_HALVES]
    min_conv_id = F.struct(F.min("conversation.conv_id").alias("conv_id")).alias(
        "conversation"
    )
    deduplicated = conversation_hashes.groupBy(*dedup_keys).agg(
        min_conv_id, F.count("*").alias("n_copies")
    )
    prefixes = hashed.select(
        (F.col("position") - 1).alias("n_turns"), *_HASH_HALVES
    ).distinct()
    return deduplicated.join(prefixes, dedup_keys, "left_anti").drop(*_HASH_HALVES)
