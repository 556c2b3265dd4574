"""As-of joins. Both sides are unioned and scanned once in time order, which avoids a pairwise range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.ordered import SegmentedWindow, next_non_null, previous
from millrace.sources.datasets import LOG_ORDER, TIME_ORDER

# On equal timestamps, lookup (right) rows sort before probe (left) rows.
_SOUGHT, _SEEKING = 0, 1


def _union_sides(probe_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    return probe_df.withColumn("_side", F.lit(_SEEKING)).unionByName(
        lookup_df.withColumn("_side", F.lit(_SOUGHT)), allowMissingColumns=True
    )


def join_as_of(
    events: DataFrame,
    changes: DataFrame,
    key: str,
    value_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Return one row per event, with struct `output_col` holding its key's `value_cols` as of its log_time.

    Both inputs are logs. A change is effective from its log_time, inclusive; ties go to the last change in
    log order. The struct is null before the key's first change. Rows with null keys are dropped.
    """
    updates = changes.select(key, *TIME_ORDER, F.struct(*value_cols).alias("_change"))
    combined = _union_sides(events, updates).filter(F.col(key).isNotNull())
    window = SegmentedWindow(combined, [key], ["log_time", "_side", *LOG_ORDER])
    scanned = window.scan(combined, **{output_col: previous(F.col("_change"))})
    return scanned.filter(F.col("_side") == _SEEKING).select(
        *events.columns, output_col
    )


def with_next_time(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate `df` and add `output_col`: the next strictly later `time_col` for its key in `lookup_df`.

    `ties` are integer tie-breaker columns that let rows with equal timestamps be split across tasks.
    """
    combined = _union_sides(
        df, lookup_df.select(*keys, time_col, *(F.lit(0).alias(tie) for tie in ties))
    )
    window = SegmentedWindow(combined, keys, [time_col, "_side", *ties])
    lookup_time = F.when(F.col("_side") == _SOUGHT, F.col(time_col))
    scanned = window.scan(combined, **{output_col: next_non_null(lookup_time)})
    return scanned.filter(F.col("_side") == _SEEKING).select(*df.columns, output_col)
