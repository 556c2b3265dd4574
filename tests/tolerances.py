"""Tolerance checks that compare approximate queries and models with exact results and baselines.

Each check is named after its query. It takes the query's result and a DuckDB connection that has the
datasets as views.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from duckdb import DuckDBPyConnection as Duck

from tests.support import assert_same_rows, collect_rows

Check = Callable[[pa.Table, Duck], None]
CHECKS: dict[str, Check] = {}

_PLAUSIBLE_READINGS_SQL = """
    WITH readings AS (
        SELECT DISTINCT *, log_time::DATE = max(log_time::DATE) OVER () AS is_test
        FROM temperature_telemetry
        WHERE id IS NOT NULL AND temperature BETWEEN -60 AND 100
    )"""


def _check(function: Check) -> Check:
    CHECKS[function.__name__] = function
    return function


def _join_with_expected(
    result: pa.Table, expected: pd.DataFrame, *join_keys: str
) -> pd.DataFrame:
    joined = result.to_pandas().merge(
        expected, on=list(join_keys), validate="one_to_one"
    )
    assert len(joined) == len(result) == len(expected)
    return joined


@_check
def approx_active_devices(result: pa.Table, duck: Duck) -> None:
    exact_counts = duck.sql("""
        WITH readings AS (FROM temperature_telemetry WHERE id IS NOT NULL)
        SELECT 'hour', date_trunc('hour', log_time), count(DISTINCT id) FROM readings GROUP BY ALL
        UNION ALL SELECT 'day', date_trunc('day', log_time), count(DISTINCT id) FROM readings GROUP BY ALL
        UNION ALL SELECT 'all', NULL, count(DISTINCT id) FROM readings""").fetchall()
    estimates = {
        (grain, start): estimate for grain, start, estimate in collect_rows(result)
    }
    assert len(result) == len(exact_counts)
    for grain, start, count in exact_counts:
        assert abs(estimates[grain, start] - count) <= max(2, 0.05 * count)


@_check
def approx_hot_keys(result: pa.Table, duck: Duck) -> None:
    exact_counts = duck.sql(
        """
        SELECT topic, record_key, count(*), sum(count(*)) OVER (PARTITION BY topic)
        FROM wire_messages WHERE record_key IS NOT NULL GROUP BY topic, record_key"""
    ).fetchall()
    reported = {(topic, key): stats for topic, key, *stats in collect_rows(result)}
    assert len(reported) == len(result)
    for topic, key, count, total in exact_counts:
        if (topic, key) in reported:
            estimate, topic_rows = reported.pop((topic, key))
            assert (
                topic_rows == total
                and count >= 0.01 * total
                and abs(estimate - count) <= 0.005 * total
            )
        else:
            assert count <= 0.02 * total
    assert not reported


@_check
def approx_sensor_quantiles(result: pa.Table, duck: Duck) -> None:
    daily_values = duck.sql("""
        SELECT log_time::DATE, name, list(value::DOUBLE ORDER BY value)
        FROM (UNPIVOT sensor_telemetry ON temperature, humidity, soil_fertility)
        WHERE isfinite(value) GROUP BY ALL""").fetchall()
    reported = defaultdict(list)
    for day, measure, *quantile in sorted(collect_rows(result)):
        reported[day, measure].append(quantile)
    assert len(reported) == len(daily_values)
    for day, measure, values in daily_values:
        percentiles, counts, estimates = map(np.array, zip(*reported[day, measure]))
        assert percentiles.tolist() == [1, 5, 50, 95, 99] and set(counts) == {
            len(values)
        }
        min_rank = np.searchsorted(values, estimates) + 1
        max_rank = np.searchsorted(values, estimates, "right")
        target_rank = counts * percentiles / 100
        tolerance = 0.005 * counts + 1
        assert all(
            (min_rank <= max_rank)
            & (min_rank <= target_rank + tolerance)
            & (max_rank >= target_rank - tolerance)
        )
        assert all(np.diff(estimates) >= 0)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@_check
def overheat_risk_model(result: pa.Table, duck: Duck) -> None:
    expected = duck.sql(f"""{_PLAUSIBLE_READINGS_SQL}
        SELECT id, max(temperature) FILTER (is_test) > 35 AS did,
            avg(temperature) FILTER (NOT is_test) AS mean
        FROM readings GROUP BY id HAVING did IS NOT NULL AND mean IS NOT NULL""").df()
    devices = _join_with_expected(result, expected, "id")
    assert (devices.overheated == devices.did).all() and devices.risk.between(
        0, 1
    ).all()
    if min(devices.did.sum(), (~devices.did).sum()) >= 200:
        baseline_auc = area_under_curve(devices["mean"], devices.did)
        assert area_under_curve(devices.risk, devices.did) >= baseline_auc - 0.02


@_check
def humidity_imputation_model(result: pa.Table, duck: Duck) -> None:
    readings = duck.sql(f"""{_PLAUSIBLE_READINGS_SQL}
        SELECT log_partition, log_offset, id, temperature, is_test,
            IF(humidity BETWEEN 0 AND 100, humidity::DOUBLE, NULL) AS known
        FROM readings""").df()
    train_mask = readings.known.notna() & ~readings.is_test
    predictions = _join_with_expected(
        result, readings[~train_mask], "log_partition", "log_offset", "id"
    )
    assert (
        predictions.known_humidity.fillna(-1).tolist()
        == predictions.known.fillna(-1).tolist()
    )
    assert predictions.predicted_humidity.between(0, 100).all()
    test_df = predictions[predictions.known.notna()]
    if min(len(test_df), train_mask.sum()) >= 1000:
        linear_fit = np.polyfit(
            readings.temperature[train_mask], readings.known[train_mask], 1
        )
        baseline_mae = (
            (np.polyval(linear_fit, test_df.temperature) - test_df.known).abs().mean()
        )
        assert (
            test_df.predicted_humidity - test_df.known
        ).abs().mean() <= 1.05 * baseline_mae


def best_kmeans_cost(
    points: np.ndarray, num_clusters: int, num_restarts: int = 60
) -> float:
    """Return the lowest within-cluster sum of squares across random restarts of k-means."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_restarts):
        centroids = rng.choice(points, num_clusters, replace=False)
        for _ in range(30):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


@_check
def sensor_climate_clusters(result: pa.Table, duck: Duck) -> None:
    expected_means = duck.sql("""
        SELECT sensor_id, avg(temperature), avg(humidity), avg(soil_fertility)
        FROM (SELECT DISTINCT * FROM sensor_telemetry)
        WHERE sensor_id IS NOT NULL
            AND isfinite(temperature) AND isfinite(humidity) AND isfinite(soil_fertility)
        GROUP BY sensor_id""").fetchall()
    assert_same_rows(result.drop("zone"), expected_means)
    points, zones = (
        np.array([row[1:4] for row in collect_rows(result)]),
        result["zone"].to_numpy(),
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(zones) == {0, 1, 2, 3}
    centroids = np.array([points[zones == zone].mean(axis=0) for zone in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), zones]
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.99
    assert assigned_distances.sum() <= 1.1 * best_kmeans_cost(points, 4)


@_check
def sales_hourly_forecast(result: pa.Table, duck: Duck) -> None:
    expected = duck.sql("""
        WITH week AS (SELECT date_trunc('day', max(inserted_at)) - INTERVAL 6 DAY FROM sales_transactions),
        training AS (FROM sales_transactions WHERE inserted_at < (FROM week)),
        hourly AS (
            SELECT category, date_trunc('hour', inserted_at) AS hour_start, sum(price) AS revenue
            FROM sales_transactions GROUP BY ALL
        ),
        wanted AS (
            SELECT category, (FROM week) + to_hours(unnest(range(168))) AS hour_start
            FROM (SELECT DISTINCT category FROM training)
        )
        SELECT wanted.*, coalesce(now.revenue, 0) AS actual, coalesce(before.revenue, 0) AS week_before,
            (SELECT count(*) >= 10000 AND count(DISTINCT inserted_at::DATE) >= 21 FROM training) AS is_ample
        FROM wanted
        LEFT JOIN hourly now USING (category, hour_start)
        LEFT JOIN hourly before
            ON before.category = wanted.category AND before.hour_start = wanted.hour_start - to_hours(168)
        """).fetchall()
    assert_same_rows(result.drop("forecast_revenue"), [row[:3] for row in expected])
    forecast = result["forecast_revenue"].to_numpy()
    actual = np.array(result["actual_revenue"], float)
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    if expected and expected[0][-1]:
        seasonal_naive_error = float(
            sum(abs(current - prior_week) for _, _, current, prior_week, _ in expected)
        )
        assert np.abs(forecast - actual).sum() <= 1.05 * seasonal_naive_error
