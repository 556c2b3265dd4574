"""Skew-resistant window functions over the ordered rows of each key.

Sampling identifies skewed keys and the boundaries at which to split them into segments. Each segment is
scanned with a regular window. Cross-segment state, such as the running sum or the value before a segment's
first row, is computed from one summary row per segment and joined back. The boundaries only affect load
balancing, never the result.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millrace.operators.skew import SAMPLES_PER_SLICE, SampleSource, sample_slices

SEGMENT_COLUMN = "_segment"


@dataclass(frozen=True)
class Scan:
    """An order-dependent window computation that applies to both rows and segment summaries."""

    value: Column
    # Aggregates a column over the rows preceding or following the current row in a window.
    fold: Callable[[Column, WindowSpec], Column]
    # Given the sort key, aggregates a whole segment into the input for `fold`.
    summary: Callable[[Column], Column]
    # Combines the result within the row's segment with the carry-over from the other segments.
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def running_sum(value: Column) -> Scan:
    """Sum up to and including the current row. Nulls are ignored and an empty sum is 0."""
    return Scan(
        value,
        fold=lambda column, window: F.sum(column).over(_preceding_frame(window)),
        summary=lambda order: F.sum(value),
        combine=lambda local, carry: F.zeroifnull(carry)
        + F.zeroifnull(local)
        + F.zeroifnull(value),
    )


def row_number() -> Scan:
    """Number the rows of each key, starting at 1."""
    return running_sum(F.lit(1))


def max_before(value: Column) -> Scan:
    """Compute the maximum value over the preceding rows."""
    return Scan(
        value,
        fold=lambda column, window: F.max(column).over(_preceding_frame(window)),
        summary=lambda order: F.max(value),
        combine=F.greatest,
    )


def _with_sort_key(value: Column, order: Column) -> Column:
    """A non-null value behind its order. Catalyst knows that copies cannot change a minimum or maximum."""
    return F.when(value.isNotNull(), F.struct(order, value.alias("value")))


def previous(value: Column) -> Scan:
    """Find the last non-null value in the preceding rows."""
    return Scan(
        value,
        fold=lambda column, window: F.last(column, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summary=lambda order: F.max(_with_sort_key(value, order))["value"],
        combine=F.coalesce,
    )


def next_non_null(value: Column) -> Scan:
    """Find the first non-null value in the following rows."""

    def lead_ignoring_nulls(column: Column, window: WindowSpec) -> Column:
        # `F.lead` has no ignoreNulls argument, and `F.first` over all following rows takes quadratic time.
        return F.call_function("lead", column, F.lit(1), F.lit(None), F.lit(True)).over(
            window
        )

    return Scan(
        value,
        fold=lead_ignoring_nulls,
        summary=lambda order: F.min(_with_sort_key(value, order))["value"],
        combine=F.coalesce,
    )


class SegmentedWindow:
    """A window that splits the rows of each key into ordered segments of balanced size.

    `like` only needs the same distribution as the rows scanned later, so pass the cheapest such DataFrame.
    Keys must not be null. The `order` columns must be non-null integers or timestamps. Rows with the same
    keys and order values must be exact duplicates, and are deduplicated.
    """

    def __init__(self, like: SampleSource, keys: Sequence[str], order: Sequence[str]):
        self._keys, self._order = list(keys), list(order)
        sample_df = sample_slices(like)
        dtypes = {} if sample_df is None else dict(sample_df.dtypes)
        sort_cols = (
            F.unix_micros(name) if dtypes.get(name) == "timestamp" else name
            for name in order
        )
        # The key hash only determines segment assignment, so collisions are harmless.
        self._digest = F.xxhash64(*keys)
        self._place = F.array(self._digest, *sort_cols)
        self._cuts = [] if sample_df is None else self._find_cuts(sample_df)

    def scan(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per scan. The result keeps its segments, so scanning it again needs no shuffle."""
        window = Window.partitionBy(*self._keys, SEGMENT_COLUMN).orderBy(*self._order)
        deduped_df = summary_input_df = df
        if SEGMENT_COLUMN not in df.columns:
            df = df.withColumn(SEGMENT_COLUMN, self._segment())
            deduped_df = self._without_copies(df, window)
            summary_input_df = df.distinct()
        scanned_df = deduped_df.withColumns(
            {name: scan.fold(scan.value, window) for name, scan in scans.items()}
        )
        carry_cols = dict.fromkeys(scans, F.lit(None))
        if self._cuts:
            # Safe to broadcast: at most two rows per boundary, and their number is capped at any data size.
            carry_df = F.broadcast(self._carry(summary_input_df, scans))
            scanned_df = scanned_df.join(
                carry_df, [*self._keys, SEGMENT_COLUMN], "left"
            )
            carry_cols = {name: F.col(f"_outside_{name}") for name in scans}
        result_cols = (
            scan.combine(F.col(name), carry_cols[name]).alias(name)
            for name, scan in scans.items()
        )
        return scanned_df.select(*df.columns, *result_cols)

    def _find_cuts(self, sample_df: DataFrame) -> list[list[int]]:
        """Return the sorted segment boundaries, one for each full slice of a skewed key."""
        positions_df = sample_df.select(
            self._digest.alias("digest"), self._place.alias("place")
        )
        ranked_df = positions_df.withColumn(
            "rank", F.row_number().over(Window.partitionBy("digest").orderBy("place"))
        )
        return sorted(
            row.place
            for row in ranked_df.filter(
                F.col("rank") % SAMPLES_PER_SLICE == 0
            ).collect()
        )

    def _without_copies(self, df: DataFrame, window: WindowSpec) -> DataFrame:
        """Deduplicate within the window, where duplicates are adjacent, to avoid an extra shuffle.

        Equal boundaries mean that one row's duplicates fill a slice, so they must be dropped before the shuffle.
        """
        if any(
            boundary == next_boundary
            for boundary, next_boundary in pairwise(self._cuts)
        ):
            return df.distinct()
        sort_key = F.struct(*self._order)
        flagged_df = df.withColumn(
            "_is_copy", F.lag(sort_key).over(window).eqNullSafe(sort_key)
        )
        return flagged_df.filter("NOT _is_copy").drop("_is_copy")

    def _is_busy(self) -> Column:
        return self._digest.isin(sorted({key_hash for key_hash, *_ in self._cuts}))

    def _segment(self) -> Column:
        """Count the boundaries at or before each row by binary search. Non-skewed keys get segment 0."""
        if not self._cuts:
            return F.lit(0)
        # JSON sends the boundaries to Spark in a single call, and the expression is constant-folded.
        boundaries = F.from_json(F.lit(json.dumps(self._cuts)), "array<array<bigint>>")
        strides = [1 << bit for bit in reversed(range(len(self._cuts).bit_length()))]

        def advance(index: Column, stride: Column) -> Column:
            return F.when(
                F.get(boundaries, index + stride - 1) <= self._place, index + stride
            ).otherwise(index)

        return F.when(
            self._is_busy(), F.aggregate(F.lit(strides), F.lit(0), advance)
        ).otherwise(0)

    def _carry(self, df: DataFrame, scans: Mapping[str, Scan]) -> DataFrame:
        """Compute the carry-over into each segment of a skewed key from that key's other segments."""
        summary_cols = (
            scan.summary(F.struct(*self._order)).alias(name)
            for name, scan in scans.items()
        )
        segments_df = (
            df.filter(self._is_busy())
            .groupBy(*self._keys, SEGMENT_COLUMN)
            .agg(*summary_cols)
        )
        window = Window.partitionBy(*self._keys).orderBy(SEGMENT_COLUMN)
        carry_cols = (
            scan.fold(F.col(name), window).alias(f"_outside_{name}")
            for name, scan in scans.items()
        )
        return segments_df.select(*self._keys, SEGMENT_COLUMN, *carry_cols)
