"""Skewed key detection and skew-resistant joins.

A *slice* is a quarter of the rows that a task gets from an even shuffle. A key is *skewed* if it fills more
than one slice. Skewed keys are estimated from a sample and only affect load balancing, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.frames import (
    estimated_bytes,
    is_known_empty,
    is_broadcastable,
    materialize,
    materialize_if_nonempty,
    with_size_stats,
)
from millrace.session import estimate_shuffle_partitions

SAMPLES_PER_SLICE = 32

_SLICES_PER_TASK = 4
_MAX_SLICES = 32_768


class SharedSample:
    """A sample that several operators can share as their `like`, so `df` is counted and sampled only once."""

    def __init__(self, df: DataFrame):
        self._rows = df

    @cached_property
    def sampled(self) -> DataFrame | None:
        """The materialized result of `sample_slices`, computed on first access."""
        sample_df = sample_slices(self._rows)
        return None if sample_df is None else materialize(sample_df)


SampleSource = DataFrame | SharedSample


def sample_slices(source: SampleSource) -> DataFrame | None:
    """Sample about `SAMPLES_PER_SLICE` rows per slice, or return None if `source` is too small to split."""
    if isinstance(source, SharedSample):
        return source.sampled
    spark = source.sparkSession
    if (
        is_broadcastable(source)
        and estimate_shuffle_partitions(spark, estimated_bytes(source)) == 1
    ):
        return None
    sample_size = (
        min(_SLICES_PER_TASK * estimate_shuffle_partitions(spark), _MAX_SLICES)
        * SAMPLES_PER_SLICE
    )
    return source.sample(sample_size / max(sample_size, source.count()), seed=1)


def _estimate_skewed_keys(
    source: SampleSource, keys: Sequence[str]
) -> DataFrame | None:
    """Return each skewed `_key` struct with its size in `_slices`. The result has at most one row per slice."""
    sample_df = sample_slices(source)
    if sample_df is None:
        return None
    slice_count = F.ceil(F.count("*") / SAMPLES_PER_SLICE).alias("_slices")
    return materialize_if_nonempty(
        sample_df.groupBy(F.struct(*keys).alias("_key"))
        .agg(slice_count)
        .filter("_slices > 1")
    )


def lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    like: SampleSource | None = None,
) -> DataFrame:
    """Join facts to a lookup table with few rows per key. `how` is inner, left, left_semi or left_anti.

    The lookup table is broadcast if it is within `spark.sql.autoBroadcastJoinThreshold`. Otherwise each skewed
    key is salted with one salt value per slice, and only the lookup rows of those keys are replicated.
    AQE skew handling is not sufficient because it skips joins that directly follow an aggregate.

    If the facts are expensive to compute, pass a cheaper DataFrame with the same key distribution as `like`.
    """
    on = list(on)
    if is_broadcastable(lookup_df):
        return facts_df.join(F.broadcast(lookup_df), on, how)
    skewed_keys_df = (
        None
        if facts_df.isStreaming
        else _estimate_skewed_keys(facts_df if like is None else like, on)
    )
    if skewed_keys_df is None:
        return facts_df.join(lookup_df, on, how)

    def with_slice_count(df: DataFrame) -> DataFrame:
        joined_df = df.join(
            F.broadcast(skewed_keys_df), F.struct(*on) == F.col("_key"), "left"
        )
        return joined_df.drop("_key").fillna({"_slices": 1})

    # The salt depends only on row content and source partition, so it is deterministic across task retries.
    fact_salt = F.pmod(F.xxhash64(F.spark_partition_id(), *facts_df.columns), "_slices")
    lookup_salts = F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
    salted_df = (
        with_slice_count(facts_df).withColumn("_salt", fact_salt).drop("_slices")
    )
    replicated_df = (
        with_slice_count(lookup_df).withColumn("_salt", lookup_salts).drop("_slices")
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def filter_by_batch_keys(df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Semi-join `df` to `batch_df` on all of the batch's columns, using null-safe equality.

    If the batch's distinct keys are small enough to broadcast, unmatched rows are never shuffled.
    """
    if is_known_empty(df):
        return df
    join_key = F.struct(*batch_df.columns).alias("_wanted")
    batch_keys_df = with_size_stats(batch_df.select(join_key).distinct())
    return lookup_join(
        df.select("*", join_key), batch_keys_df, ["_wanted"], "left_semi"
    ).drop("_wanted")


def find_oversized_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return the keys whose exact row count exceeds `max_rows`, or None if there are none.

    Operators that collect a key's rows into an array call this first and handle these keys separately.
    """
    return materialize_if_nonempty(
        df.groupBy(*keys).count().filter(F.col("count") > max_rows).drop("count")
    )
