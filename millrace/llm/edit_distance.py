"""Bounded Levenshtein distance as a column expression, using a banded bit-parallel algorithm (Hyyrö, 2003).

Only the `2 * threshold + 1` diagonals around the main diagonal can hold a distance within the threshold. Each
column of that band is encoded as two bit vectors, marking the positive and negative deltas between adjacent
rows. A few bitwise operations advance the whole band by one character.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.llm.columns import bind

# The band plus the carry bit of one addition must fit in a signed 64-bit integer.
MAX_THRESHOLD = 30

# Indexing a UTF-8 string scans from its start, so strings are split into progressively smaller chunks.
_CHUNK_SIZES = (131_072, 2048, 32)
# Bytes per character in UTF-32, which allows constant-time indexing.
_WIDE = 4
# Number of step doublings an exponential search needs to span the largest value Spark can hold.
_LEAPS = 29
# Spark's built-in `levenshtein` is faster up to this many characters per allowed edit.
_SHORT_CHUNK_SIZE = 8


def common_prefix_length(a: Column, b: Column) -> Column:
    """Return the length of the common prefix of two strings, using binary search."""

    def binary_search(min_length: Column) -> Column:
        def extend_prefix(matched: Column, bit: Column) -> Column:
            candidate = matched + F.call_function("shiftleft", F.lit(1), bit)
            is_match = (candidate <= min_length) & F.startswith(
                b, F.substring(a, 1, candidate)
            )
            return F.when(is_match, candidate).otherwise(matched)

        return F.aggregate(
            F.sequence(F.log2(min_length + 1).cast("int"), F.lit(0)),
            F.lit(0),
            extend_prefix,
        )

    return bind(F.least(F.length(a), F.length(b)), binary_search)


def _strip_prefix_and_reverse(pair: Column) -> Column:
    """Strip the common prefix from two strings and reverse them. Both operations preserve edit distance."""

    def reverse_suffixes(prefix_length: Column) -> Column:
        return F.transform(
            pair, lambda text: F.reverse(F.substr(text, prefix_length + 1))
        )

    return bind(common_prefix_length(pair[0], pair[1]), reverse_suffixes)


def sketch(text: Column) -> Column:
    """Return a 64-bit sketch of the text, in which each character bigram flips one bit."""

    def hash_bigrams(characters: Column) -> Column:
        def bigram_mask(character: Column, at: Column) -> Column:
            bit_index = F.pmod(F.hash(character, F.get(characters, at + 1)), F.lit(64))
            return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)

        masks = F.transform(characters, bigram_mask)
        return F.aggregate(
            masks, F.lit(0).cast("bigint"), lambda acc, mask: acc.bitwiseXOR(mask)
        )

    return bind(F.split(text, ""), hash_bigrams)


def passes_sketch_filter(sketch_a: Column, sketch_b: Column, threshold: int) -> Column:
    """Prefilter by Hamming distance, with no false negatives: an edit removes and adds at most two bigrams each."""
    return F.bit_count(sketch_a.bitwiseXOR(sketch_b)) <= 4 * threshold


def _bitwise_or_all(*vectors: Column) -> Column:
    return reduce(lambda acc, vector: acc.bitwiseOR(vector), vectors)


def _build_band(vertical_pos: Column, vertical_neg: Column, distance: Column) -> Column:
    fields = {"rises": vertical_pos, "falls": vertical_neg, "distance": distance}
    return F.struct(
        *(value.cast("bigint").alias(name) for name, value in fields.items())
    )


def _advance_band(band: Column, matches: Column, goal: Column, width: int) -> Column:
    """Advance the band by one column. `goal` is the bit index of the diagonal that ends in the final cell."""
    vertical_pos = band["rises"]
    vertical_neg = band["falls"]
    mask = F.lit((1 << width) - 1)
    carry = (matches.bitwiseAND(vertical_pos) + vertical_pos).bitwiseXOR(vertical_pos)

    def next_band(diag_zero: Column) -> Column:
        horizontal_pos = _bitwise_or_all(
            vertical_neg, F.bitwise_not(_bitwise_or_all(diag_zero, vertical_pos))
        )
        shifted = F.shiftright(diag_zero, 1)
        return _build_band(
            _bitwise_or_all(
                diag_zero.bitwiseAND(vertical_pos),
                F.bitwise_not(_bitwise_or_all(shifted, horizontal_pos)),
            ).bitwiseAND(mask),
            shifted.bitwiseAND(horizontal_pos),
            band["distance"] + 1 - F.getbit(diag_zero, goal),
        )

    # A set bit in `diag_zero` means that the distance does not increase along that diagonal.
    return bind(
        _bitwise_or_all(carry, matches, vertical_neg).bitwiseAND(mask), next_band
    )


def _banded_distance(texts: Column, length_diff: Column, threshold: int) -> Column:
    """Compute the banded edit distance between `texts.rows` and `texts.columns`.

    `texts.rows` is left-padded with `threshold` characters. Excluding that padding, it is `length_diff`
    characters longer than `texts.columns`.
    """
    width = 2 * threshold + 1
    above_diagonal_mask = (1 << threshold) - 1

    def scan(band: Column, texts: Column, chunk_sizes: tuple[int, ...]) -> Column:
        rows, columns = texts["rows"], texts["columns"]

        def scan_chunk(band: Column, at: Column) -> Column:
            chunk = F.struct(
                F.substring(rows, at, chunk_sizes[0] + width - 1).alias("rows"),
                F.substring(columns, at, chunk_sizes[0]).alias("columns"),
            )
            return bind(chunk, lambda chunk: scan(band, chunk, chunk_sizes[1:]))

        def scan_character(band: Column, at: Column) -> Column:
            comparisons = (
                F.substring(rows, at + bit, 1) == F.substring(columns, at, 1)
                for bit in range(width)
            )
            matches = _bitwise_or_all(
                *(
                    F.when(equal, 1 << bit).otherwise(0)
                    for bit, equal in enumerate(comparisons)
                )
            )
            return bind(
                matches,
                lambda matches: _advance_band(
                    band, matches, length_diff + threshold, width
                ),
            )

        stride, step = (
            (chunk_sizes[0], scan_chunk) if chunk_sizes else (1, scan_character)
        )
        return F.aggregate(
            F.sequence(F.lit(1), F.length(columns), F.lit(stride)),
            band,
            lambda band, at: F.when(band["distance"] > threshold, band).otherwise(
                step(band, at)
            ),
        )

    initial = _build_band(
        F.lit((1 << width) - 1 - above_diagonal_mask),
        F.lit(above_diagonal_mask),
        F.abs(length_diff),
    )
    return F.when(texts["columns"] == "", initial).otherwise(
        scan(initial, texts, _CHUNK_SIZES)
    )["distance"]


def edit_distance(a: Column, b: Column, threshold: int) -> Column:
    """Return the Levenshtein distance between two strings, measured in code points.

    The result is `threshold + 1` if the distance exceeds the threshold or either string is null.
    """
    if not 0 <= threshold <= MAX_THRESHOLD:
        raise ValueError(f"the threshold must be from 0 to {MAX_THRESHOLD}")
    length_diff = F.length(a) - F.length(b)

    def compute_distance(trimmed_pair: Column) -> Column:
        inputs = F.struct(
            F.concat(F.lit(" " * threshold), trimmed_pair[0]).alias("rows"),
            trimmed_pair[1].alias("columns"),
            length_diff.alias("excess"),
        )
        return bind(
            inputs, lambda inputs: _banded_distance(inputs, inputs["excess"], threshold)
        )

    # Strip the common prefix and suffix, since only the text between them needs to be scanned.
    trimmed_pair = bind(
        bind(F.array(a, b), _strip_prefix_and_reverse), _strip_prefix_and_reverse
    )
    distance = F.when(
        F.abs(length_diff) <= threshold, bind(trimmed_pair, compute_distance)
    )
    return F.least(distance, F.lit(threshold + 1))


def _bind_both(
    first: Column, second: Column, func: Callable[[Column, Column], Column]
) -> Column:
    return F.zip_with(F.array(first), F.array(second), func)[0]


def _next_mismatch(a: Column, b: Column, at: Column, shift: Column) -> Column:
    """Return the byte position in `a` of the first mismatch at or after `at`, with `b` offset by `shift` bytes."""

    def is_match(start: Column, size: Column | int) -> Column:
        return F.substring(a, start, size) == F.substring(b, start + shift, size)

    def advance(position: Column, size: Column) -> Column:
        can_advance = (
            (size <= position - at)
            & (position <= F.length(a))
            & is_match(position, size)
        )
        return F.when(can_advance, position + size).otherwise(position)

    # Exponential search: steps double until one fails, then halve. Five suffice for fewer than 16 characters.
    sizes = [_WIDE << power for power in range(_LEAPS)]
    short_steps = F.array(*map(F.lit, sizes[1:3] + sizes[2::-1]))
    steps = F.when(
        is_match(at, sizes[4]), F.array(*map(F.lit, sizes[1:] + sizes[::-1]))
    ).otherwise(short_steps)
    match_end = F.least(F.aggregate(steps, at + 2 * _WIDE, advance), F.length(a) + 1)
    mismatch_after_first = F.when(is_match(at, 2 * _WIDE), match_end).otherwise(
        at + _WIDE
    )
    return F.when(is_match(at, _WIDE), mismatch_after_first).otherwise(at)


def _unmatched_trigrams(
    a: Column, b: Column, goal: Column, threshold: Column
) -> Column:
    """Return the positions of the non-overlapping trigrams of `a` that do not occur in `b` within the band.

    Each unmatched trigram requires at least one edit.
    """

    def find_unmatched(min_shift: Column, width: Column) -> Column:
        def is_unmatched(at: Column) -> Column:
            # The search is much faster without the first three bytes, which are mostly zero.
            trigram = F.substring(a, at + 3, 3 * _WIDE - 3)
            return ~F.contains(
                F.substring(b, F.greatest(at + min_shift, F.lit(1)), width), trigram
            )

        return F.filter(
            F.sequence(F.lit(1), F.length(a) + 1, F.lit(3 * _WIDE)), is_unmatched
        )

    return _bind_both(
        F.shiftright(goal - threshold, 1) * _WIDE,
        (threshold + 3) * _WIDE,
        find_unmatched,
    )


def _follow_diagonals(
    a: Column, b: Column, goal: Column, threshold: Column, spoilt: Column
) -> Column:
    """Return whether diagonal `goal` reaches the end of `a` within `threshold` edits.

    A wavefront holds the furthest positions (`ends`) reachable with a given number of edits, one per diagonal
    starting at `lowest`. It becomes null once the unmatched trigrams (`spoilt`) ahead of it outnumber the
    remaining edits.
    """

    def extend_matches(
        starts: Column, min_diagonal: Column, max_diagonal: Column
    ) -> Column:
        shifts = F.sequence(min_diagonal * _WIDE, max_diagonal * _WIDE, F.lit(_WIDE))
        ends = F.zip_with(
            starts, shifts, lambda at, shift: _next_mismatch(a, b, at, shift)
        )
        return F.struct(min_diagonal.alias("lowest"), ends.alias("ends"))

    def has_reached_end(wavefront: Column) -> Column:
        return F.zeroifnull(
            F.get(wavefront["ends"], goal - wavefront["lowest"])
        ) > F.length(a)

    def apply_edit(wavefront: Column, edits: Column) -> Column:
        # Prune diagonals that cannot reach the goal diagonal with the remaining edits.
        remaining_edits = threshold - edits
        padding = F.array_repeat(F.lit(None).cast("int"), 2)
        min_diagonal = F.greatest(-edits, goal - remaining_edits)
        max_diagonal = F.least(edits, goal + remaining_edits)

        def next_wavefront(ends: Column) -> Column:
            slice_start = min_diagonal - wavefront["lowest"] + 3
            count = max_diagonal - min_diagonal + 1
            inserted, replaced, deleted = (
                F.slice(ends, slice_start + offset, count) for offset in (-1, 0, 1)
            )
            replaced_or_deleted = F.zip_with(
                replaced, deleted, lambda x, y: F.greatest(x, y) + _WIDE
            )
            starts = F.zip_with(
                inserted, replaced_or_deleted, lambda x, y: F.greatest(x, y)
            )
            return extend_matches(starts, min_diagonal, max_diagonal)

        is_feasible = F.zeroifnull(
            F.try_element_at(spoilt, -remaining_edits - 2)
        ) < F.array_max(wavefront["ends"])
        unchanged = F.when(
            wavefront.isNull() | (edits == 0) | has_reached_end(wavefront), wavefront
        )
        return unchanged.when(
            is_feasible,
            bind(F.concat(padding, wavefront["ends"], padding), next_wavefront),
        )

    initial_wavefront = extend_matches(F.array(F.lit(1)), F.lit(0), F.lit(0))
    return F.aggregate(
        F.sequence(F.lit(0), threshold), initial_wavefront, apply_edit, has_reached_end
    )


def is_within(a: Column, b: Column, threshold: Column) -> Column:
    """Return whether the edit distance between two strings is within a per-row threshold of any size.

    Spark's `levenshtein` is quadratic in the string length, even with a threshold, so it is used only when the
    differing region is short. Otherwise, each diagonal of the band is extended to its next mismatch, one edit
    at a time (Ukkonen, 1985). The number of those steps is quadratic in the distance.
    """

    def check_diagonals(a: Column, b: Column) -> Column:
        goal = F.shiftright(F.length(b) - F.length(a), 2)
        unmatched = _unmatched_trigrams(a, b, goal, threshold)
        return (F.abs(goal) <= threshold) & bind(
            unmatched, partial(_follow_diagonals, a, b, goal, threshold)
        )

    def check_distance(trimmed_pair: Column) -> Column:
        a, b = trimmed_pair[0], trimmed_pair[1]
        diagonal_result = _bind_both(
            F.encode(a, "UTF-32"), F.encode(b, "UTF-32"), check_diagonals
        )
        builtin_result = F.call_function("levenshtein", a, b, threshold) >= 0
        mean_length = (F.length(a) + F.length(b)) / 2
        return F.when(
            mean_length / _SHORT_CHUNK_SIZE > threshold, diagonal_result
        ).otherwise(builtin_result)

    return bind(
        bind(bind(F.array(a, b), _strip_prefix_and_reverse), _strip_prefix_and_reverse),
        check_distance,
    )
