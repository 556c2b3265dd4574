"""Exact set membership over a known universe, using a Bloom filter cascade (Larisch et al., 2017).

Level 0 contains the member keys. Level 1 contains the non-members that are false positives at level 0,
level 2 the members that are false positives at level 1, and so on until a level has none. A key is a member
if it passes an odd number of levels. The result is exact only for keys in the universe.

The cascade uses about `1.44 * log2(universe / members) + 7` bits per member, regardless of key length.
Keys stay on the executors during the build; only the bit arrays are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.batches import map_slices, lengths_to_offsets
from millrace.llm.columns import stored, with_struct_fields

# Levels above 0 have a false positive rate of 1/8. A rate of 1/2 would save bits but need more passes.
_UPPER_LEVEL_NUM_HASHES = 3
_MAX_HASHES = 32
_MAX_LEVELS = 64

# (level index, number of hash functions, bit array as 64-bit words)
Level = tuple[int, int, np.ndarray]


def _digest(key: Column) -> Column:
    return F.struct(
        F.xxhash64(key).alias("high"), F.xxhash64(F.lit(1), key).alias("low")
    )


def _hash_keys(keys: DataFrame) -> DataFrame:
    return keys.toDF("key").select(_digest(F.col("key")).alias("digest"))


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _bit_positions(
    digests: pa.StructArray, level: int, num_hashes: int, num_words: int
) -> Iterator[np.ndarray]:
    """Yield the bit positions of all digests, one array per hash function of the level."""
    high, low = (half.to_numpy().view(np.uint64) for half in digests.flatten())
    for salt in range(level * _MAX_HASHES, level * _MAX_HASHES + num_hashes):
        yield _mix64(high ^ _mix64(low + np.uint64(salt))) % np.uint64(64 * num_words)


def _has_odd_depth(
    spark: SparkSession, levels: Sequence[Level], digests: Column
) -> Column:
    """Return whether each digest in an array passes an odd number of levels before its first miss."""
    broadcast_levels = spark.sparkContext.broadcast(list(levels))

    def probe_levels(digest_lists: pa.ListArray) -> pa.Array:
        flat_digests = digest_lists.flatten()
        is_odd = np.zeros(len(flat_digests), bool)
        active = np.arange(len(flat_digests))
        for level, num_hashes, words in broadcast_levels.value:
            bits = _bit_positions(
                flat_digests.take(active), level, num_hashes, len(words)
            )
            active = active[
                np.all(
                    [(words[bit >> 6] >> (bit & 63)) & 1 != 0 for bit in bits], axis=0
                )
            ]
            is_odd[active] ^= True
        return pa.ListArray.from_arrays(
            lengths_to_offsets(digest_lists.value_lengths().to_numpy()),
            pa.array(is_odd),
        )

    return map_slices(digests, lambda: probe_levels, "array<boolean>")


def _build_level(
    digests_df: DataFrame, num_keys: int, level: int, num_hashes: int
) -> Level:
    num_words = math.ceil(num_keys * num_hashes / math.log(2) / 64)

    def hash_to_bits(digests: pa.StructArray) -> pa.Array:
        bits = np.stack(
            list(_bit_positions(digests, level, num_hashes, num_words)), axis=1
        ).astype(np.int64)
        return pa.ListArray.from_arrays(
            np.arange(len(digests) + 1) * num_hashes, bits.ravel()
        )

    bits = F.explode(
        map_slices(F.col("digest"), lambda: hash_to_bits, "array<bigint>")
    ).alias("bit")
    word = F.expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("word")
    nonzero_words = (
        digests_df.select(bits)
        .groupBy(F.shiftright("bit", 6).alias("place"))
        .agg(word)
        .toArrow()
    )
    words = np.zeros(num_words, np.uint64)
    words[nonzero_words["place"].to_numpy()] = (
        nonzero_words["word"].to_numpy().view(np.uint64)
    )
    return level, num_hashes, words


def build_cascade(members: DataFrame, universe: DataFrame) -> list[Level]:
    """Build a cascade separating `members` from the rest of `universe`. Both are one column of non-null keys."""
    included = stored(_hash_keys(members).distinct())
    excluded = _hash_keys(universe)
    levels = []
    while num_keys := included.count():
        if len(levels) == _MAX_LEVELS:
            raise RuntimeError("the cascade does not settle")
        num_hashes = _UPPER_LEVEL_NUM_HASHES
        if not levels:
            # Size level 0 for fewer false positives than members, so no level grows with the universe.
            (universe_size,) = excluded.agg(
                F.approx_count_distinct("digest.high")
            ).first()
            num_hashes = min(
                max(math.ceil(math.log2(universe_size / num_keys + 1)), 1), _MAX_HASHES
            )
        levels.append(_build_level(included, num_keys, len(levels), num_hashes))
        hits = excluded.filter(
            _has_odd_depth(members.sparkSession, levels[-1:], F.array("digest"))[0]
        )
        excluded = included
        included = stored(
            hits.distinct().subtract(included) if len(levels) == 1 else hits
        )
    return levels


def with_membership(
    df: DataFrame, output_col: str, cascade: Sequence[Level], keys: Column
) -> DataFrame:
    """Add `output_col` with a membership flag per element of `keys`. Keys must be in the cascade's universe."""
    hashed_df = with_struct_fields(
        df, F.struct(F.transform(keys, _digest).alias(output_col))
    )
    return hashed_df.withColumn(
        output_col, _has_odd_depth(df.sparkSession, cascade, F.col(output_col))
    )
