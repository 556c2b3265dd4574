"""Seeded global shuffling and sharding of a corpus, using the two-pass external shuffle (Sanders, 1998).

The first pass distributes rows uniformly across buckets that fit in memory. The second applies a Fisher-Yates
shuffle to each bucket. Concatenating the buckets then gives a uniformly random permutation of all rows.

All logic uses DataFrame functions, and the rows go through one Spark shuffle. Work is partitioned by bucket
rather than by shard, so even eight shards can keep a thousand executors busy.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.columns import (
    bind,
    unique_column_name,
    stored,
    text_or_empty,
    with_struct_fields,
)
from millrace.session import estimate_shuffle_partitions

BUCKET_BYTES = 16 << 20

_BUCKET_ROWS = 32_768
_MIN_BUCKETS = 1024
_BUCKETS_PER_SUBTOTAL = 1024


def fisher_yates(size: Column, seed: Column) -> Column:
    """Return the final positions of `size` items when step t swaps positions t and `xxhash64(seed, t) mod (t + 1)`.

    Spark arrays are immutable, so the swaps are traced rather than applied. Step t makes two moves: move 2t + 1
    puts item t at the sampled position, and move 2t puts that position's previous item at position t. An item
    moves again when a later step samples its position, and pointer doubling resolves these chains of moves.
    """
    steps = F.sequence(F.lit(0), size.cast("int") - 1)

    def build_swap_moves(step: Column) -> Column:
        swap_position = F.pmod(F.xxhash64(seed, step), step + 1).cast("int")
        pairs = ((step, 2 * step), (swap_position, 2 * step + 1))
        return F.array(
            *(
                F.struct(position.alias("position"), move_id.alias("number"))
                for position, move_id in pairs
            )
        )

    def link_moves(moves_by_position: Column) -> Column:
        def link_to_successor(move: Column, index: Column) -> Column:
            next_move = F.get(moves_by_position, index + 1)
            successor = F.when(
                next_move["position"] == move["position"], next_move["number"] - 1
            )
            move_id = move["number"].alias("number")
            position = move["position"].alias("position")
            return F.struct(
                move_id, F.coalesce(successor, move["number"]).alias("onward"), position
            )

        return F.sort_array(F.transform(moves_by_position, link_to_successor))

    def resolve_moves(moves: Column) -> Column:
        def double_pointers(successors: Column, _: Column) -> Column:
            return F.transform(successors, lambda move_id: successors[move_id])

        def get_final_positions(final_move_ids: Column) -> Column:
            return F.transform(
                steps, lambda step: moves[final_move_ids[2 * step + 1]]["position"]
            )

        return F.aggregate(
            F.sequence(F.lit(0), F.log2(size).cast("int")),
            moves["onward"],
            double_pointers,
            get_final_positions,
        )

    return bind(
        bind(F.sort_array(F.flatten(F.transform(steps, build_swap_moves))), link_moves),
        resolve_moves,
    )


def shuffle_into_shards(
    documents: DataFrame,
    shards: int,
    seed: int = 0,
    *,
    bucket_bytes: int = BUCKET_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add contiguous, zero-based `shard` and `slot` indices to every row. Shard sizes differ by at most one row.

    The order depends on the ids, texts and seed, not on file layout, partitioning or the cluster. Duplicate
    texts are distributed like any other rows. Null ids and texts are treated as ordinary values, and each
    duplicate row gets its own slot. Only if duplicate rows overflow a bucket are keys salted with the input
    position, in which case the order depends on that too.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    key_column, bucket_column, plan_column, index_column = (
        unique_column_name(documents, name)
        for name in ("key", "bucket", "plan", "item")
    )
    keyed_df = documents.withColumn(
        key_column, F.xxhash64(F.lit(seed).cast("bigint"), id_column, text_column)
    )
    row_sizes = stored(
        keyed_df.select(
            key_column, (F.octet_length(text_or_empty(text_column)) + 1).alias("size")
        )
    )
    total_rows, total_bytes = row_sizes.agg(
        F.count("*"), F.zeroifnull(F.sum("size"))
    ).first()
    num_buckets = max(
        math.ceil(total_bytes / bucket_bytes),
        math.ceil(total_rows / _BUCKET_ROWS),
        _MIN_BUCKETS,
    )
    bucket_id = F.pmod(key_column, F.lit(num_buckets))

    bucket_counts = stored(row_sizes.groupBy(bucket_id.alias("bucket")).count())
    if not bucket_counts.filter(
        F.col("count") > 2 * total_rows / num_buckets + 64
    ).isEmpty():
        keyed_df = stored(
            keyed_df.withColumn(
                key_column, F.xxhash64(key_column, F.monotonically_increasing_id())
            )
        )
        bucket_counts = stored(keyed_df.groupBy(bucket_id.alias("bucket")).count())

    num_partitions = estimate_shuffle_partitions(documents.sparkSession)
    permutation = fisher_yates(
        F.col("count"), F.xxhash64(F.lit(seed).cast("bigint"), "bucket")
    )
    plans = _with_bucket_offsets(bucket_counts).repartition(num_partitions, "bucket")
    plans = plans.select(
        F.col("bucket").alias(bucket_column),
        F.struct("start", permutation.alias("order")).alias(plan_column),
    )
    bucketed_df = keyed_df.withColumn(bucket_column, bucket_id).repartition(
        num_partitions, bucket_column
    )
    indexed_df = bucketed_df.withColumn(
        index_column,
        F.row_number().over(Window.partitionBy(bucket_column).orderBy(key_column)) - 1,
    )
    position = (
        F.col(plan_column)["start"] + F.col(plan_column)["order"][F.col(index_column)]
    )
    shuffled_df = (
        indexed_df.join(plans.hint("merge"), bucket_column)
        .withColumn(index_column, position)
        .drop(key_column, bucket_column, plan_column)
    )
    return with_struct_fields(
        shuffled_df, _place(F.col(index_column), total_rows, shards)
    ).drop(index_column)


def write_shards(
    documents: DataFrame, path: str, shards: int, seed: int = 0, **options
) -> DataFrame:
    """Write the result of `shuffle_into_shards` to new Parquet partitions `path/shard=N` and read it back.

    Each shard consists of many files, each holding contiguous ranges of slots in sorted order.
    """
    sharded_df = shuffle_into_shards(documents, shards, seed, **options)
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard", compression="zstd"
    )
    return documents.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _with_bucket_offsets(bucket_counts: DataFrame) -> DataFrame:
    """Add `start`, the row count of all preceding buckets. Only group subtotals go through a single partition."""
    grouped_df = bucket_counts.withColumn(
        "group", F.floor(F.col("bucket") / _BUCKETS_PER_SUBTOTAL)
    )
    subtotals = grouped_df.groupBy("group").agg(F.sum("count").alias("rows"))
    group_offset = F.sum("rows").over(Window.orderBy("group")) - F.col("rows")
    offset_in_group = F.sum("count").over(
        Window.partitionBy("group").orderBy("bucket")
    ) - F.col("count")
    joined_df = grouped_df.join(
        subtotals.select("group", group_offset.alias("before")), "group"
    )
    return joined_df.select(
        "bucket", "count", (F.col("before") + offset_in_group).alias("start")
    )


def _place(position: Column, total_rows: int, shards: int) -> Column:
    """Map a global position to its `shard` and `slot`. Shards fill in order, and the first ones take the remainder."""
    rows_per_shard, remainder = divmod(total_rows, shards)
    larger_shard_index = F.when(
        position < remainder * (rows_per_shard + 1), position / (rows_per_shard + 1)
    )
    shard = F.floor(
        larger_shard_index.otherwise((position - remainder) / max(rows_per_shard, 1))
    )
    slot = position - shard * rows_per_shard - F.least(shard, F.lit(remainder))
    return F.struct(shard.cast("int").alias("shard"), slot.alias("slot"))
