"""Per-record late data detection, independent of batch boundaries.

A partition's clock (its stream time) is the maximum log_time it has delivered so far. A window closes when
that clock passes the window end plus a grace period, and records that arrive for it afterwards are late.
Spark's watermark advances only between batches, so it cannot determine this per record.

Scanning each partition in offset order would put all the data in a handful of tasks. But a window closes at
a specific offset: the lowest of any record timestamped at or after its end plus the grace period. That offset
can be derived from one row per partition and window, so the log is only aggregated and joined, never sorted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.frames import with_size_stats
from millrace.functions.numbers import null_unless
from millrace.functions.times import MICROS, floor_time, period_index
from millrace.operators.skew import lookup_join


def get_window_start_offsets(log: DataFrame, seconds: int) -> DataFrame:
    """Return the first offset per partition and window.

    This is enough to detect late records when grace periods are multiples of the window duration.
    """
    windows = log.groupBy(
        "log_partition", floor_time("log_time", seconds).alias("log_time")
    )
    return windows.agg(F.min("log_offset").alias("log_offset"))


def _get_window_close_offsets(
    log: DataFrame, seconds: int, grace_periods: Mapping[str, int]
) -> DataFrame:
    """Return the closing offset per partition, window and grace period, or null if the window is still open."""

    def get_first_offset(remainder: int) -> Column:
        reaches_cutoff = (
            F.pmod(F.unix_micros("log_time"), seconds * MICROS) >= remainder * MICROS
        )
        return F.min(null_unless("log_offset", reaches_cutoff)).alias(
            f"first_from_{remainder}"
        )

    def get_close_offset(grace_period: int) -> Column:
        # The grace period ends `remainder` seconds into the window that lies `distance` windows ahead.
        distance, remainder = divmod(seconds + grace_period, seconds)
        window_spec = Window.partitionBy("log_partition").orderBy(F.desc("_window"))
        cutoff_offset = F.min(f"first_from_{remainder}").over(
            window_spec.rangeBetween(-distance, -distance)
        )
        later_offset = F.min("first_from_0").over(
            window_spec.rangeBetween(Window.unboundedPreceding, -distance - 1)
        )
        return F.least(cutoff_offset, later_offset)

    remainders = sorted(
        {0, *(grace_period % seconds for grace_period in grace_periods.values())}
    )
    windows = log.groupBy(
        "log_partition", period_index("log_time", seconds).alias("_window")
    )
    close_offsets = (
        get_close_offset(grace_period).alias(name)
        for name, grace_period in grace_periods.items()
    )
    return windows.agg(*map(get_first_offset, remainders)).select(
        "log_partition", "_window", *close_offsets
    )


def flag_late(
    log: DataFrame, seconds: int, clock: DataFrame | None = None, **grace_periods: int
) -> DataFrame:
    """Flag rows that arrived after their window closed, with one boolean column per named grace period.

    Windows are tumbling and last `seconds`; grace periods are also in seconds. `clock` holds the records that
    advance each partition's stream time, or their summary from `get_window_start_offsets`. It must cover
    `log`, which is also the default.
    """
    close_offsets = with_size_stats(
        _get_window_close_offsets(
            log if clock is None else clock, seconds, grace_periods
        )
    )
    windowed = log.withColumn("_window", period_index("log_time", seconds))
    late_flags = (
        F.coalesce(F.col("log_offset") > F.col(name), F.lit(False)).alias(name)
        for name in grace_periods
    )
    return lookup_join(windowed, close_offsets, ["log_partition", "_window"]).select(
        *log.columns, *late_flags
    )
