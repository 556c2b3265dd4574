"""Sessionization: grouping each key's activity into sessions separated by an inactivity gap."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.frames import is_known_empty
from millrace.functions.times import period_index, shift_time

# An aggregate function that can be applied to its own results, such as `F.sum` or `F.max`.
MergeFunction = Callable[[str], Column]


def merge_spans(
    spans: DataFrame, key: str, gap_seconds: int, **merges: MergeFunction
) -> DataFrame:
    """Merge each key's spans (first_time, last_time) that are at most `gap_seconds` apart.

    An event is a zero-length span, and existing sessions can be passed in again with new events. `merges`
    maps additional columns to their aggregate functions.

    Spans that start in the same `gap_seconds` time bucket always share a session, so they are pre-aggregated.
    The window then processes at most one row per key and bucket, however many events the key has.
    """
    merges = {"first_time": F.min, "last_time": F.max, **merges}
    agg_exprs = [merge(name).alias(name) for name, merge in merges.items()]
    buckets_df = spans.groupBy(
        key, period_index("first_time", gap_seconds).alias("_period")
    ).agg(*agg_exprs)

    window = Window.partitionBy(key).orderBy("_period")
    previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = buckets_df.withColumn(
        "_opens", F.col("first_time") > shift_time(previous_end, gap_seconds)
    )
    session_id = F.count_if("_opens").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        flagged_df.withColumn("_session", session_id)
        .groupBy(key, "_session")
        .agg(*agg_exprs)
        .drop("_session")
    )


def find_mergeable_sessions(
    sessions_df: DataFrame, spans: DataFrame, key: str, gap_seconds: int
) -> DataFrame:
    """Return the stored sessions that the new `spans` could extend or merge."""
    if is_known_empty(sessions_df):
        return sessions_df
    bounds_df = spans.groupBy(F.col(key).alias("_key")).agg(
        shift_time(F.min("first_time"), -gap_seconds).alias("_from"),
        shift_time(F.max("last_time"), gap_seconds).alias("_until"),
    )
    overlaps = F.expr("last_time >= _from AND first_time <= _until")
    return sessions_df.join(
        bounds_df, (F.col(key) == F.col("_key")) & overlaps, "left_semi"
    )
