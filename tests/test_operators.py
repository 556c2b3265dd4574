"""Test operators against brute-force results, using inputs that exercise the code paths for very large groups."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import functions as F

from millrace.operators import ordered
from millrace.operators.clipping import clip_outliers
from millrace.operators.clustering import cluster
from millrace.operators.components import label_components
from millrace.operators.lateness import flag_late
from millrace.operators.proximity import (
    EARTH_RADIUS_METRES,
    count_neighbours,
    cluster_by_distance,
)
from millrace.operators.resampling import resample
from millrace.operators.sessions import merge_spans
from millrace.operators.skew import SharedSample, lookup_join
from millrace.operators.smoothing import smooth_exponentially
from millrace.operators.throttle import throttle
from tests.brute_force import sigma_clip
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    get_physical_plan,
    collect_rows,
)


@pytest.fixture
def chance():
    return random.Random(5)


def _generate_skewed_keys(chance, size):
    return [
        chance.choice(("busy", "busy", f"k{chance.randrange(40)}", ""))
        for _ in range(size)
    ]


def _series_by_key(rows):
    """Group rows by their first column and return (key, sorted rows without the key) pairs."""
    series = defaultdict(list)
    for key, *values in sorted(rows):
        series[key].append(values)
    return series.items()


def _group_by_label(member_labels):
    groups = defaultdict(set)
    for member, label in member_labels:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def _find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        old_label, new_label = labels[src], labels[dst]
        if old_label != new_label:
            labels = {
                node: new_label if label == old_label else label
                for node, label in labels.items()
            }
    return _group_by_label(labels.items())


@pytest.mark.parametrize("copies", [2, 500])
def test_scan_spans_hot_key_segments_and_deduplicates(spark_at_scale, chance, copies):
    # A long run of nulls forces values to propagate across entire segments.
    values = [
        None if 200 < step < 700 else chance.choice((None, -5, 1, step))
        for step in range(1000)
    ]
    rows = list(zip(_generate_skewed_keys(chance, 1000), range(-500, 500), values))
    rows_with_duplicates = rows + rows[::7] + rows[100:101] * copies
    df = create_df(
        spark_at_scale, "key string, step int, value int", rows_with_duplicates
    )
    value_col = F.col("value")
    scanned_df = ordered.SegmentedWindow(df, ["key"], ["step"]).scan(
        df,
        number=ordered.row_number(),
        so_far=ordered.running_sum(value_col),
        highest=ordered.max_before(value_col),
        before=ordered.previous(value_col),
        after=ordered.next_non_null(value_col),
    )

    expected = []
    for key, series in _series_by_key(rows):
        for index, (step, current) in enumerate(series):
            preceding = [value for _, value in series[:index] if value is not None]
            following = [value for _, value in series[index + 1 :] if value is not None]
            running_sum = sum(preceding) + (current or 0)
            max_before = max(preceding, default=None)
            expected.append(
                (
                    key,
                    step,
                    current,
                    index + 1,
                    running_sum,
                    max_before,
                    [None, *preceding][-1],
                    [*following, None][0],
                )
            )
    result = scanned_df.toArrow()
    assert_same_rows(result.drop(ordered.SEGMENT_COLUMN), expected)
    assert (
        max(
            Counter(
                collect_rows(result.select(["key", ordered.SEGMENT_COLUMN]))
            ).values()
        )
        < len(rows) / 16
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark_at_scale, chance, how):
    keys = [chance.choice((1, 1, None, 99, chance.randrange(30))) for _ in range(600)]
    facts_df = create_df(
        spark_at_scale,
        "key int, fact int",
        [(key, chance.randrange(50)) for key in keys],
    )
    lookup_df = create_df(
        spark_at_scale,
        "key bigint, found int",
        [(key, key) for key in (None, 1, *range(20))],
    )
    joined_df = lookup_join(facts_df, lookup_df, ["key"], how)
    assert "_salt" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, collect_rows(facts_df.join(lookup_df, "key", how)))


def test_shared_sample_reads_input_for_first_operator_only(spark_at_scale, chance):
    rows = list(zip(_generate_skewed_keys(chance, 1000), range(1000)))
    facts_df = create_df(spark_at_scale, "key string, step int", rows)
    rows_read = spark_at_scale.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    sample = SharedSample(facts_df.mapInArrow(count_reads, facts_df.schema))
    lookup_df = create_df(spark_at_scale, "key string, found int", [("busy", 1)])
    joined_df = lookup_join(facts_df, lookup_df, ["key"], like=sample)
    rows_read_after_join = rows_read.value
    numbered_df = ordered.SegmentedWindow(sample, ["key"], ["step"]).scan(
        joined_df, number=ordered.row_number()
    )
    steps = (step for key, step in rows if key == "busy")
    assert_same_rows(numbered_df.select("number", "step"), enumerate(steps, 1))
    assert (
        "_salt" in get_physical_plan(joined_df)
        and numbered_df.select(ordered.SEGMENT_COLUMN).distinct().count() > 1
    )
    assert rows_read.value == rows_read_after_join > 0


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    # With one edge per batch, a task sees only a small part of the graph at a time.
    spark = spark.newSession()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    edges = [
        *pairwise(range(400)),
        *((-1, leaf) for leaf in range(500, 700)),
        (800, 800),
        (901, 900),
        (900, 901),
    ]
    nodes = sorted({2**62, *(node for edge in edges for node in edge)})
    edges_df = create_df(spark, "a bigint, b bigint", [*edges, (2**62, None)])
    labelled_df = label_components(
        create_df(spark, "node bigint", zip(nodes)), "node", edges_df, task_edges=50
    )
    assert _group_by_label(collect_rows(labelled_df)) == _find_connected_components(
        nodes, edges
    )


@pytest.fixture
def places(chance):
    """Generate point clusters in a town, across the antimeridian and around a pole, plus co-located devices."""
    clusters = [(40.4, -3.7, 0.015), (-16.5, 180.0, 0.02), (89.985, 0.0, 180.0)] * 60
    points = [
        (
            latitude + chance.uniform(-0.015, 0.015),
            (longitude + chance.uniform(-lon_spread, lon_spread) + 180) % 360 - 180,
        )
        for latitude, longitude, lon_spread in clusters
    ]
    return [
        (device_id, *point)
        for device_id, point in enumerate(points + [(40.4, -3.7)] * 30)
    ]


def _find_pairs_within_distance(points, metres):
    for (id_a, *coords_a), (id_b, *coords_b) in combinations(points, 2):
        (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, coords_a), map(
            math.radians, coords_b
        )
        lon_term = (
            math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
        )
        haversine = math.sin((lat_b - lat_a) / 2) ** 2 + lon_term
        if 2 * EARTH_RADIUS_METRES * math.asin(math.sqrt(haversine)) <= metres:
            yield id_a, id_b


def test_count_neighbours_in_dense_grid_cells(spark, places):
    df = create_df(spark, "id int, latitude double, longitude double", places)
    expected_counts = Counter(
        device for pair in _find_pairs_within_distance(places, 1000) for device in pair
    )
    counts_df = count_neighbours(df, 1000, box_points=2).select("id", "neighbours")
    assert_same_rows(
        counts_df, [(device, expected_counts[device]) for device, *_ in places]
    )


def test_cluster_by_distance_in_dense_grid_cells(spark, places):
    df = create_df(spark, "id int, latitude double, longitude double", places)
    clusters_df = cluster_by_distance(df, 450, box_points=1).select("id", "component")
    assert _group_by_label(collect_rows(clusters_df)) == _find_connected_components(
        range(len(places)), _find_pairs_within_distance(places, 450)
    )


@pytest.mark.parametrize("metres", [0, 5, 30_000_000])
def test_distances_outside_grid_range_are_rejected(spark, metres):
    with pytest.raises(ValueError, match="distance"):
        count_neighbours(
            create_df(spark, "latitude double, longitude double", []), metres
        )


@pytest.mark.parametrize("array_limit", [0, 50, 1000])
def test_clipping_matches_on_array_and_distributed_paths(spark, chance, array_limit):
    series = {
        "spiky": [chance.gauss(20, 1) for _ in range(200)] + [30.0, -40.0, 900.0, 1e30],
        "stuck": [0.1] * 60 + [55.5],
        "pair": [1.0, 2.0],
        "single": [7.0],
    }
    rows = [
        (key, index, value)
        for key, values in series.items()
        for index, value in enumerate(values)
    ]
    df = create_df(spark, "key string, number int, value double", rows + rows[:9])
    clipped_df = clip_outliers(df, "key", "value", array_limit=array_limit)
    assert_same_rows(
        clipped_df, [(key, *sigma_clip(values)) for key, values in series.items()]
    )


@pytest.mark.parametrize("array_limit", [20, 1000])
def test_throttling_matches_on_array_and_distributed_paths(spark, chance, array_limit):
    events = [
        (key, 10 * chance.randrange(150)) for key in _generate_skewed_keys(chance, 400)
    ]
    expected = []
    for key, series in _series_by_key(events):
        emit_times = accumulate(
            (time for (time,) in series),
            lambda last_emit, time: time if time >= last_emit + 60 else last_emit,
        )
        expected += [
            (key, at(time), count - 1) for time, count in Counter(emit_times).items()
        ]
    df = create_df(
        spark, "key string, time timestamp", [(key, at(time)) for key, time in events]
    )
    assert_same_rows(throttle(df, ["key"], "time", 60, array_limit), expected)


@pytest.mark.parametrize("weight", [0.2, 0.9])
def test_exponential_smoothing_matches_recurrence_across_blocks(
    spark_at_scale, chance, weight
):
    values = [
        3e38 if step % 1500 == 1400 else chance.uniform(0, 100) for step in range(4000)
    ]
    df = create_df(
        spark_at_scale,
        "key int, step int, value double",
        [(1, *row) for row in enumerate(values)],
    )
    smoothed_df = smooth_exponentially(
        df, ["key"], ["step"], "value", weight, "smoothed"
    )
    expected = accumulate(
        values, lambda acc, value: weight * value + (1 - weight) * acc
    )
    assert_same_rows(smoothed_df.select("step", "smoothed"), enumerate(expected))


def test_late_flags_match_sequential_processing(spark, chance):
    log = [
        (offset, offset % 2, 5 * offset - chance.choice((0, 0, 5, 60, 70, 200)))
        for offset in range(300)
    ]
    grace_periods = {"none": 0, "short": 10, "long": 130}

    def is_late(offset, partition, seconds, grace):
        close_time = seconds // 60 * 60 + 60 + grace
        return any(
            row[0] < offset and row[1] == partition and row[2] >= close_time
            for row in log
        )

    schema = "log_offset bigint, log_partition int, log_time timestamp"
    flagged_df = flag_late(
        create_df(spark, schema, [(*row[:2], at(row[2])) for row in log]),
        60,
        **grace_periods,
    )
    expected = [
        (row[0], *(is_late(*row, grace) for grace in grace_periods.values()))
        for row in log
    ]
    assert_same_rows(flagged_df.select("log_offset", *grace_periods), expected)


def test_spans_merge_when_overlapping_or_exactly_at_gap_limit(spark):
    spans = [(0, 1000), (100, 100), (1300, 1300), (1600.001, 1600.001)]
    schema = "key int, first_time timestamp, last_time timestamp, events int"
    df = create_df(spark, schema, [(1, at(start), at(end), 1) for start, end in spans])
    expected = [(1, at(0), at(1300), 3), (1, at(1600.001), at(1600.001), 1)]
    assert_same_rows(merge_spans(df, "key", 300, events=F.sum), expected)


def test_resampling_interpolates_short_gaps_only(spark):
    readings = [
        (0, 99.0),
        (0, 1.0),
        (5, 0.0),
        (35, 30.0),
        (66, 0.0),
        (69, 9.0),
        (100, 4.0),
    ]
    rows = [
        (offset, 0, "s", at(seconds), value)
        for offset, (seconds, value) in enumerate(readings)
    ]
    df = create_df(
        spark,
        "log_offset bigint, log_partition int, key string, time timestamp, value double",
        rows,
    )
    expected = [
        (0, 1.0, False),
        (10, 5.0, True),
        (20, 15.0, True),
        (30, 25.0, True),
        (100, 4.0, False),
    ]
    resampled_df = resample(df, "key", "time", "value", seconds=10, longest_gap=30)
    assert_same_rows(
        resampled_df, [("s", at(seconds), *rest) for seconds, *rest in expected]
    )


@pytest.mark.parametrize(
    "values, used", [([0.0, 1e-9, 2e-9, 50.0], 4), ([1.0, 1.0, 2.0], 2), ([3.0], 1)]
)
def test_cluster_count_is_capped_by_distinct_points(spark, values, used):
    df = create_df(
        spark, "x double, constant double", [(value, 7.0) for value in values]
    )
    assert {
        zone for *_, zone in collect_rows(cluster(df, df.columns, 4, "zone"))
    } == set(range(used))
