"""Exponential smoothing as a parallel prefix sum."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.ordered import SegmentedWindow, row_number

# Floats span 84 orders of magnitude and double precision adds 16 more. A reading whose weight has decayed
# by this many orders of magnitude can no longer change any bit of the result.
_DECAY_CUTOFF_EXPONENT = 100


def smooth_exponentially(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    weight: float,
    name: str,
) -> DataFrame:
    """Deduplicate `df` and add the exponentially weighted moving average of `value_col` as column `name`.

    Each result is `weight * value + (1 - weight) * previous_result`, and a key's first row keeps its value.
    Unrolled, the recurrence is a running sum of values scaled by increasing powers of 1 / (1 - weight).
    Those powers would overflow, so each series is split into blocks that reset the exponent, and each block
    is warmed up with the preceding readings whose weight is still significant. Blocks are independent and
    of bounded size.
    """
    if not 0 < weight < 1:
        raise ValueError("weight must lie between 0 and 1")
    warmup_rows = math.ceil(_DECAY_CUTOFF_EXPONENT / -math.log10(1 - weight))
    block_size = warmup_rows + warmup_rows // 2

    row_num = F.col("_number")
    block = F.col("_block")
    reading = F.col(value_col).cast("double")
    output_block = F.floor(row_num / block_size)
    last_block = F.floor((row_num + warmup_rows) / block_size)
    numbered_df = SegmentedWindow(df, keys, order).scan(df, _number=row_number())
    exploded_df = numbered_df.withColumn(
        "_block", F.explode(F.sequence(output_block, last_block))
    )

    scale = F.pow(1 - weight, row_num - block * block_size)
    term = F.when(row_num == 1, reading).otherwise(weight * reading) / scale
    running_window = (
        Window.partitionBy(*keys, block)
        .orderBy(row_num)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    smoothed = F.when(row_num == 1, reading).otherwise(
        scale * F.sum(term).over(running_window)
    )
    return (
        exploded_df.withColumn(name, smoothed)
        .filter(block == output_block)
        .select(*df.columns, name)
    )
