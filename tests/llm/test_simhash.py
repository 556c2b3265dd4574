"""Tests for SimHash fingerprints, near-neighbor search and near-duplicate grouping."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from millrace.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from millrace.llm.vantage_tree import (
    build_tree,
    find_close_pairs,
    hamming_distances,
    iter_candidate_leaves,
    find_spanning_edges,
)
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    collect_in_id_order,
    generate_long_text,
    create_text_df,
    generate_sentence,
)
from tests.support import assert_same_rows, create_df, collect_rows


def _to_sorted_int64(values) -> np.ndarray:
    return np.array(sorted(values), np.uint64).view(np.int64)


def _generate_clustered_fingerprints(rng: random.Random) -> np.ndarray:
    """Generate isolated points, sparse clusters and a dense cluster within Hamming distance 2 of zero."""
    points = {rng.getrandbits(64) for _ in range(1500)}
    for centre in list(points)[:60]:
        points |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))
            for num_flips in (1, 1, 2, 3, 4)
        }
    return _to_sorted_int64(
        points | {0} | {1 << a | 1 << b for a in range(40, 64) for b in range(40, 64)}
    )


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_match_reference_implementation(spark, width):
    texts = [*EDGE_CASE_TEXTS, "a b c d", generate_long_text(150_000)]
    actual = collect_in_id_order(
        create_text_df(spark, texts).withColumn("value", fingerprint("text", width)),
        "value",
    )
    assert [value % 2**64 for value in actual] == [
        plain.simhash(text, width) for text in texts
    ]


@pytest.mark.parametrize(("reach", "shard_size"), [(2, 100_000), (2, 64), (4, 200)])
def test_finds_each_close_pair_exactly_once(spark, reach, shard_size):
    points = _generate_clustered_fingerprints(random.Random(reach))
    a, b = np.nonzero(
        (hamming_distances(points[:, None], points) <= reach)
        & (points[:, None] < points)
    )
    pairs_df = find_close_pairs(
        create_df(spark, "value bigint", zip(points.tolist())), reach, shard_size
    )
    assert sorted(collect_rows(pairs_df)) == sorted(
        zip(points[a].tolist(), points[b].tolist())
    )


def test_dense_cluster_has_far_fewer_spanning_edges_than_pairs(spark):
    hamming_ball = _to_sorted_int64(
        {0, *(1 << a | 1 << b for a in range(64) for b in range(64))}
    )
    points_df = create_df(spark, "value bigint", zip(hamming_ball.tolist()))
    assert (
        len(hamming_ball) - 1
        <= find_spanning_edges(points_df, 2).count()
        < find_close_pairs(points_df, 2).count() / 8
    )


def test_triangle_inequality_prunes_most_leaves():
    points, splits = build_tree(
        np.random.default_rng(1).integers(-(2**63), 2**63, 20_000), leaf_size=32
    )
    candidate_leaves = iter_candidate_leaves(
        splits, len(points), points[::100], 2, np.zeros(200, int)
    )
    assert sum(
        (stop - start) * len(queries) for start, stop, queries in candidate_leaves
    ) < 0.1 * 200 * len(points)


def test_near_duplicate_groups_match_connected_components(spark_at_scale):
    rng, texts = random.Random(3), list(EDGE_CASE_TEXTS)
    for _ in range(12):
        words = generate_sentence(rng, 400).split()
        for _ in range(15):
            words[rng.randrange(400)] = "changed"
            texts.append(" ".join(words))
    texts += [texts[-1]] * 100
    rng.shuffle(texts)
    fingerprints = dict(enumerate(map(plain.simhash, texts)))
    expected = plain.find_connected_components(fingerprints, 2)
    connected_ids = (
        a for a, b in combinations(expected, 2) if expected[a] == expected[b]
    )
    assert any(
        (fingerprints[a] ^ fingerprints[expected[a]]).bit_count() > 2
        for a in connected_ids
    )

    documents_df = create_text_df(spark_at_scale, texts)
    assert_same_rows(
        near_duplicate_groups(documents_df, shard_size=16).drop("fingerprint"),
        expected.items(),
    )
    assert_same_rows(
        drop_near_duplicates(documents_df),
        [(doc_id, texts[doc_id]) for doc_id in set(expected.values())],
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = [
        (None, "a b c"),
        (7, "A b  c"),
        (7, "A b  c"),
        (7, "other words here"),
        (None, "all alone"),
        (9, None),
    ]
    documents_df = create_df(spark, TEXT_SCHEMA, [*rows, (8, "")])
    groups_df = near_duplicate_groups(documents_df).drop("fingerprint")
    assert_same_rows(
        groups_df, [(None, 7), (7, 7), (7, 7), (7, 7), (None, None), (9, 8), (8, 8)]
    )
    assert_same_rows(
        drop_near_duplicates(documents_df), [rows[1], rows[3], rows[4], (8, "")]
    )
