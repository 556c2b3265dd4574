"""Throttling: emit one event per key, then suppress further events for a cooldown period."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.frames import materialize, materialize_if_nonempty
from millrace.functions.times import MICROS
from millrace.operators.asof import with_next_time
from millrace.operators.skew import find_oversized_keys, lookup_join


def throttle(
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    seconds: int,
    array_limit: int = 20_000,
) -> DataFrame:
    """Return one row per emitted event with its keys, `sent_at` and suppressed event count (`held_back`).

    A key's first event is emitted, then each first event at least `seconds` after the last emitted one.
    Each decision depends on the previous one, so keys with at most `array_limit` events are scanned
    sequentially as an array. Larger keys use join-based pointer doubling.
    """
    if seconds < 1:
        raise ValueError("the cooldown must last at least a second")
    keys, cooldown = list(keys), seconds * MICROS
    counts_df = events_df.groupBy(*keys, F.unix_micros(time_col).alias("moment")).agg(
        F.count("*").alias("events")
    )
    oversized_keys_df = find_oversized_keys(events_df, keys, array_limit)
    if oversized_keys_df is None:
        bursts_df = _throttle_with_arrays(counts_df, keys, cooldown)
    else:
        small_groups_df = lookup_join(counts_df, oversized_keys_df, keys, "left_anti")
        large_groups_df = materialize(
            lookup_join(counts_df, oversized_keys_df, keys, "left_semi")
        )
        bursts_df = _throttle_with_arrays(small_groups_df, keys, cooldown).unionByName(
            _throttle_with_pointer_doubling(large_groups_df, keys, cooldown)
        )
    suppressed_count = F.col("events") - 1
    return bursts_df.select(
        *keys,
        F.timestamp_micros("moment").alias("sent_at"),
        suppressed_count.alias("held_back"),
    )


def _throttle_with_arrays(
    counts_df: DataFrame, keys: list[str], cooldown: int
) -> DataFrame:
    """Return each key's bursts: an emit time and the number of events from then until its cooldown ends."""

    def find_bursts(series: pa.Array) -> pa.Array:
        times, event_counts = (field.to_numpy() for field in series.flatten().flatten())
        offsets = np.cumsum([0, *series.value_lengths().to_numpy()])
        time_list = times.tolist()
        emit_indices = []
        for index, end in pairwise(offsets.tolist()):
            while index < end:
                emit_indices.append(index)
                index = bisect_left(time_list, time_list[index] + cooldown, index, end)
        fields = [times[emit_indices], np.add.reduceat(event_counts, emit_indices)]
        bursts = pa.StructArray.from_arrays(fields, ["moment", "events"])
        return pa.ListArray.from_arrays(np.searchsorted(emit_indices, offsets), bursts)

    bursts_udf = F.arrow_udf(
        find_bursts, "array<struct<moment bigint, events bigint>>"
    ).asNondeterministic()
    sorted_series = F.sort_array(F.collect_list(F.struct("moment", "events")))
    return (
        counts_df.groupBy(*keys)
        .agg(sorted_series.alias("series"))
        .select(*keys, F.inline(bursts_udf("series")))
    )


def _find_emit_times(counts_df: DataFrame, keys: list[str], cooldown: int) -> DataFrame:
    """Find the timestamps of emitted events by pointer doubling.

    Each timestamp points to the first one past its cooldown, and the emit times are those reachable from the
    key's first timestamp. Each iteration doubles the jump length and prunes timestamps that no jump targets.
    Taking or skipping one jump of each length then visits every timestamp in the chain exactly once.
    """
    join_keys = [*keys, "moment"]
    first_times_df = materialize(
        counts_df.groupBy(*keys).agg(F.min("moment").alias("moment"))
    )
    cooldown_ends_df = counts_df.select(
        *keys, (F.col("moment") + (cooldown - 1)).alias("moment")
    )
    successors_df = with_next_time(
        cooldown_ends_df, counts_df, keys, "moment", "target"
    ).filter("target IS NOT NULL")
    jumps_df = successors_df.withColumn("moment", F.col("moment") - (cooldown - 1))
    jump_tables = []
    while (jumps_df := materialize_if_nonempty(jumps_df)) is not None:
        jump_tables.append(jumps_df)
        targets_df = (
            jumps_df.select(*keys, F.col("target").alias("moment"))
            .union(first_times_df)
            .distinct()
        )
        next_jumps_df = jumps_df.select(
            *keys, F.col("moment").alias("target"), F.col("target").alias("beyond")
        )
        doubled_df = lookup_join(
            jumps_df.join(targets_df, join_keys, "left_semi"),
            next_jumps_df,
            [*keys, "target"],
        )
        jumps_df = doubled_df.select(*join_keys, F.col("beyond").alias("target"))

    emitted_df = first_times_df
    current_and_target = F.explode(F.array_compact(F.array("moment", "target"))).alias(
        "moment"
    )
    for jumps_df in reversed(jump_tables):
        emitted_df = emitted_df.join(jumps_df, join_keys, "left").select(
            *keys, current_and_target
        )
    return materialize(emitted_df)


def _throttle_with_pointer_doubling(
    counts_df: DataFrame, keys: list[str], cooldown: int
) -> DataFrame:
    """Return the same bursts as `_throttle_with_arrays` without collecting a key's rows into an array."""
    bucket = F.call_function("div", F.col("moment"), F.lit(cooldown))
    # Time buckets are one cooldown long, so a cooldown can extend from its own bucket into the next.
    emitted_df = _find_emit_times(counts_df, keys, cooldown).select(
        *keys,
        F.col("moment").alias("sent"),
        F.explode(F.array(bucket, bucket + 1)).alias("period"),
    )
    candidates_df = lookup_join(
        counts_df.withColumn("period", bucket), emitted_df, [*keys, "period"]
    )
    in_cooldown_df = candidates_df.filter(
        (F.col("moment") - F.col("sent")).between(0, cooldown - 1)
    )
    return in_cooldown_df.groupBy(*keys, F.col("sent").alias("moment")).agg(
        F.sum("events").alias("events")
    )
