"""Resampling of irregular readings onto a regular time grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.times import MICROS, period_index
from millrace.sources.datasets import LOG_ORDER


def resample(
    log_df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    seconds: int,
    longest_gap: int,
) -> DataFrame:
    """Resample `value_col` per key at each `grid_time` (a multiple of `seconds`), with an `interpolated` flag.

    A grid time uses the reading at exactly that time, or is linearly interpolated between consecutive readings
    at most `longest_gap` seconds apart. Otherwise it is omitted. Timestamp ties use the last reading in the log.

    Only the first and last reading of each time bucket are needed. They are found by aggregation, so the
    window processes one row per key and bucket, however many readings the key has.
    """
    time_micros = F.unix_micros(time_col)
    step_micros = seconds * MICROS
    point = F.struct(
        time_micros.alias("moment"), F.col(value_col).cast("double").alias("value")
    )
    buckets_df = (
        log_df.filter(time_micros.isNotNull())
        .groupBy(key, period_index(time_col, seconds).alias("step_no"))
        .agg(
            F.max_by(point, F.struct(-time_micros, *LOG_ORDER)).alias("first"),
            F.max_by(point, F.struct(time_micros, *LOG_ORDER)).alias("last"),
        )
    )
    lagged_df = buckets_df.withColumn(
        "before", F.lag("last").over(Window.partitionBy(key).orderBy("step_no"))
    )

    # A bucket's first reading generates the grid times after the previous reading, up to its own timestamp.
    before = F.col("before")
    after = F.col("first")
    grid_micros = F.col("tick")
    gap = after["moment"] - before["moment"]
    range_end = F.col("step_no") * step_micros
    range_start = F.when(gap <= longest_gap * MICROS, before["moment"] + 1).otherwise(
        after["moment"]
    )
    grid_times = F.explode(F.sequence(range_end, range_start, F.lit(-step_micros)))
    interpolated = (
        before["value"]
        + (after["value"] - before["value"]) * (grid_micros - before["moment"]) / gap
    )
    return (
        lagged_df.filter(range_start <= range_end)
        .withColumn("tick", grid_times)
        .select(
            key,
            F.timestamp_micros(grid_micros).alias("grid_time"),
            F.when(grid_micros == after["moment"], after["value"])
            .otherwise(interpolated)
            .alias(value_col),
            (grid_micros != after["moment"]).alias("interpolated"),
        )
    )
