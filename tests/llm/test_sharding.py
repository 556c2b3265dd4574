"""Tests for shuffling rows within buckets and distributing them across shards."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from millrace.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    collect_in_id_order,
    generate_long_text,
    create_text_df,
)
from tests.support import assert_same_rows, create_df, collect_rows


def assert_shards_balanced_and_contiguous(
    assignments: list[tuple[int, int]], num_shards: int
) -> None:
    rows_per_shard, remainder = divmod(len(assignments), num_shards)
    assert sorted(assignments) == [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(rows_per_shard + (shard < remainder))
    ]


def test_fisher_yates_matches_in_place_shuffle(spark):
    cases_df = create_df(
        spark,
        "size int, seed bigint",
        [(size, seed) for size in (1, 2, 3, 8, 500) for seed in range(40)],
    )
    swap_indices_col = F.expr(
        "transform(sequence(0, size - 1), step -> pmod(xxhash64(seed, step), step + 1))"
    )
    for swap_indices, positions in cases_df.select(
        swap_indices_col, fisher_yates(F.col("size"), F.col("seed"))
    ).collect():
        items = list(range(len(swap_indices)))
        for i, j in enumerate(swap_indices):
            items[i], items[j] = items[j], items[i]
        assert [items[position] for position in positions] == list(
            range(len(swap_indices))
        )


def test_permutations_are_uniformly_distributed(spark):
    permutation_counts = (
        spark.range(24_000)
        .groupBy(fisher_yates(F.lit(4), F.col("id")).alias("order"))
        .count()
        .collect()
    )
    assert len(permutation_counts) == 24 and all(
        880 < count < 1120 for _, count in permutation_counts
    )


def test_shuffle_depends_on_seed_but_not_input_partitioning(spark):
    documents_df = create_text_df(
        spark, ["a copy"] * 1000 + [str(i) for i in range(2003)]
    )
    assignments = collect_in_id_order(
        shuffle_into_shards(documents_df, 8, seed=1), "shard", "slot"
    )
    assert_shards_balanced_and_contiguous(assignments, 8)
    assert (
        abs(np.corrcoef(np.arange(3003), np.array(assignments).T)[0, 1:]).max() < 0.06
    )
    assert min(Counter(shard for shard, _ in assignments[:1000]).values()) > 90
    assert (
        collect_in_id_order(
            shuffle_into_shards(documents_df.repartition(5), 8, seed=1), "shard", "slot"
        )
        == assignments
    )
    assert (
        collect_in_id_order(
            shuffle_into_shards(documents_df, 8, seed=2), "shard", "slot"
        )
        != assignments
    )


def test_heavily_duplicated_rows_are_spread_across_shards(spark):
    documents_df = create_df(
        spark,
        TEXT_SCHEMA,
        [(None, None)] * 600 + [(doc_id, "x") for doc_id in range(600)],
    )
    sharded_rows = collect_rows(shuffle_into_shards(documents_df, 3))
    assert_shards_balanced_and_contiguous([row[2:] for row in sharded_rows], 3)
    assert all(
        160 < count < 240
        for count in Counter(row[2] for row in sharded_rows if row[0] is None).values()
    )


@pytest.mark.parametrize("shards", [1, 5, 40])
def test_write_shards_preserves_rows_and_rejects_existing_path(spark, work, shards):
    texts = [*EDGE_CASE_TEXTS, generate_long_text()]
    written_df = write_shards(create_text_df(spark, texts), work / "shards", shards)
    assert_same_rows(written_df.select("doc_id", "text"), enumerate(texts))
    assert_shards_balanced_and_contiguous(
        collect_rows(written_df.select("shard", "slot")), shards
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_shards(create_text_df(spark, []), work / "shards", shards)
