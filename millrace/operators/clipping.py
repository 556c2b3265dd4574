"""Sigma clipping: per-key mean and standard deviation after iterative outlier removal."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.frames import materialize
from millrace.operators.skew import find_oversized_keys, lookup_join


def clip_outliers(
    df: DataFrame,
    key: str,
    value_col: str,
    sigma: float = 3.0,
    array_limit: int = 20_000,
) -> DataFrame:
    """Sigma-clip each key's values and return its `kept`, `removed`, `passes`, `mean` and `deviation`.

    Each pass removes the values more than `sigma` sample standard deviations from the mean, until one
    removes nothing; `passes` excludes that final pass. Duplicate rows count once. Keys with at most
    `array_limit` rows run all their passes on an array; larger keys take one distributed aggregation per pass.
    """
    if sigma < 1:
        raise ValueError("clipping at less than one deviation could remove every value")
    values = df.distinct().select(key, F.col(value_col).cast("double").alias("value"))
    hot_keys = find_oversized_keys(df, [key], array_limit)
    if hot_keys is None:
        clipped = _clip_arrays(values, key, sigma)
    else:
        regular_df = lookup_join(values, hot_keys, [key], "left_anti")
        skewed_df = materialize(lookup_join(values, hot_keys, [key], "left_semi"))
        clipped = _clip_arrays(regular_df, key, sigma).unionByName(
            _clip_by_bounds(skewed_df, hot_keys, sigma)
        )
    removed = F.col("total") - F.col("kept")
    return clipped.select(
        key, "kept", removed.alias("removed"), "passes", "mean", "deviation"
    )


def _with_moments(values: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Return `func(mean, stddev)` for an array, using Welford's method. `stddev` is null for a single value."""

    def update(moments: Column, value: Column) -> Column:
        count = moments["count"] + 1
        delta = value - moments["mean"]
        return F.struct(
            count.alias("count"),
            (moments["mean"] + delta / count).alias("mean"),
            (moments["squares"] + delta * delta * moments["count"] / count).alias(
                "squares"
            ),
        )

    def finish(moments: Column) -> Column:
        return func(
            moments["mean"],
            F.sqrt(F.try_divide(moments["squares"], moments["count"] - 1)),
        )

    initial_moments = F.struct(
        *(F.lit(0.0).alias(name) for name in ("count", "mean", "squares"))
    )
    return F.aggregate(values, initial_moments, update, finish)


def _clip_arrays(values: DataFrame, key: str, sigma: float) -> DataFrame:
    def build_state(inliers: Column, prev_size: Column, passes: Column) -> Column:
        return F.struct(
            inliers.alias("kept"),
            prev_size.alias("size_before"),
            passes.alias("passes"),
        )

    def clip_once(state: Column, _: Column) -> Column:
        def filter_inliers(mean: Column, stddev: Column) -> Column:
            threshold = sigma * F.coalesce(stddev, F.lit(0.0))
            return F.filter(
                state["kept"], lambda value: F.abs(value - mean) <= threshold
            )

        size = F.size(state["kept"])
        clipped = build_state(
            _with_moments(state["kept"], filter_inliers), size, state["passes"] + 1
        )
        return F.when(size == state["size_before"], state).otherwise(clipped)

    def build_summary(mean: Column, stddev: Column) -> Column:
        return F.struct(mean.alias("mean"), stddev.alias("deviation"))

    series = values.groupBy(key).agg(
        F.sort_array(F.collect_list("value")).alias("series")
    )
    # There cannot be more passes than values, so folding over the series gives enough iterations.
    final_state = F.aggregate(
        "series", build_state(F.col("series"), F.lit(-1), F.lit(-1)), clip_once
    )
    converged = series.withColumn("outcome", final_state).select(
        key,
        F.size("series").cast("bigint").alias("total"),
        F.size("outcome.kept").cast("bigint").alias("kept"),
        "outcome.passes",
        _with_moments(F.col("outcome.kept"), build_summary).alias("summary"),
    )
    return converged.select(key, "total", "kept", "passes", "summary.*")


def _clip_by_bounds(values: DataFrame, keys_df: DataFrame, sigma: float) -> DataFrame:
    """Clip by distributed aggregation. Inliers always form a range, so each pass needs two bounds per key."""
    (key,) = keys_df.columns
    low, high = (F.col("mean") + sign * sigma * F.col("deviation") for sign in (-1, 1))
    min_value = F.col("lowest")
    max_value = F.col("highest")
    has_converged = (min_value == max_value) | (
        (min_value >= low) & (max_value <= high)
    )

    unbounded = {
        "low": F.lit(-math.inf),
        "high": F.lit(math.inf),
        "total": F.lit(None).cast("bigint"),
    }
    bounds = keys_df.withColumns(unbounded)
    converged = []
    while not bounds.isEmpty():
        inliers = lookup_join(values, bounds, [key]).filter(
            "value BETWEEN low AND high"
        )
        statistics = materialize(
            inliers.groupBy(key).agg(
                F.coalesce(F.max("total"), F.count("*")).alias("total"),
                F.count("*").alias("kept"),
                F.avg("value").alias("mean"),
                F.stddev_samp("value").alias("deviation"),
                F.min("value").alias("lowest"),
                F.max("value").alias("highest"),
            )
        )
        converged.append(
            statistics.filter(has_converged).withColumn("passes", F.lit(len(converged)))
        )
        bounds = statistics.filter(~has_converged).select(
            key,
            "total",
            F.greatest(min_value, low).alias("low"),
            F.least(max_value, high).alias("high"),
        )
    return reduce(DataFrame.unionByName, converged).drop("lowest", "highest")
