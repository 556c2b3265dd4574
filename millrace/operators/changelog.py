"""Changelog deduplication: by record, by key, and against an existing table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.sources.datasets import LOG_ORDER, POSITION_COLUMNS

Order = Sequence[str | Column]


def records(log: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the log position and `columns` of each record, dropping duplicate deliveries.

    Redelivered rows are identical, so a plain `distinct` on the projection is enough, and it removes
    duplicates map-side before the shuffle.
    """
    return log.select(*POSITION_COLUMNS, *columns).distinct()


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_func(values, F.struct(*order_by)).alias("_winner")
    )
    return deduplicated.select(*keys, "_winner.*")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order = LOG_ORDER
) -> DataFrame:
    """Return the latest row per key by `order_by`, preserving nulls. Supports batch and streaming input.

    Uses an aggregate rather than a window, so a hot key shuffles only one row per task.
    """
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order = LOG_ORDER
) -> DataFrame:
    """Return the earliest row per key by `order_by`."""
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def filter_new_rows(
    batch: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `batch` whose keys are not in `existing_df`, using a null-safe anti join.

    Pass the stored rows near the batch's time range to use an output table as deduplication state. Unlike
    watermarked state it never expires, and the cost scales with the batch.
    """
    seen = existing_df.select(*(F.col(key).alias(f"_seen_{key}") for key in keys))
    return batch.join(
        seen,
        [F.col(key).eqNullSafe(F.col(f"_seen_{key}")) for key in keys],
        "left_anti",
    )
