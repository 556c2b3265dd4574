"""Top-N selection, overall or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.frames import with_size_stats
from millrace.operators.changelog import Order
from millrace.operators.skew import lookup_join

# Logs are pruned in blocks of 256 offsets.
_BLOCK_MASK = 0xFF


def top_n(df: DataFrame, order: Order, n: int) -> DataFrame:
    """Return the top `n` rows with their 1-based rank in `place`. The limit is applied before the window."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order)))
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, n: int
) -> DataFrame:
    """Return the top `n` rows of each group with their 1-based rank in `place`.

    Spark applies the limit in every task before the shuffle, so the size of a group does not matter.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def prune_to_log_start(
    log_df: DataFrame, n: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return a small superset of the first `n` records in log order, overall or per `keys`.

    Those records are in the first `n` non-empty offset blocks. A small aggregation finds these blocks,
    so the rest of the log is neither sorted nor shuffled.
    """
    blocks_df = log_df.select(
        *keys, F.col("log_offset").bitwiseOR(_BLOCK_MASK).alias("_block_end")
    ).distinct()
    max_offset = F.max("_block_end").alias("_reach")
    if not keys:
        return log_df.filter(
            F.col("log_offset")
            <= blocks_df.orderBy("_block_end").limit(n).agg(max_offset).scalar()
        )
    max_offsets_df = (
        top_n_per_group(blocks_df, keys, ["_block_end"], n)
        .groupBy(*keys)
        .agg(max_offset)
    )
    return (
        lookup_join(log_df, with_size_stats(max_offsets_df), keys)
        .filter("log_offset <= _reach")
        .select(*log_df.columns)
    )
