"""Check that estimates stay within tolerance and that models beat their baselines without data leakage."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from millrace.functions.times import utc_date
from millrace.plans.catalog import all_queries
from millrace.plans.sales.forecast import forecast_last_week
from millrace.plans.sensors.models import score_latest_day
from millrace.plans.telemetry.models import (
    impute_humidity,
    predict_overheat_risk,
    filter_valid_readings,
)
from millrace.sources.datasets import SALES_TABLE, SENSOR_READINGS, TELEMETRY
from tests.support import (
    assert_same_rows,
    connect_to_datasets,
    create_df,
    make_log_row,
    collect_rows,
)
from tests.tolerances import CHECKS

QUERIES = all_queries()


@pytest.fixture(scope="module")
def ample_dir():
    """Return the sf0.1 data directory; accuracy checks are not meaningful on smaller datasets."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="module")
def ample_results(start_cases, spark, ample_dir):
    return start_cases(
        test_on_ample_data, lambda name: QUERIES[name](spark, ample_dir).toArrow()
    )


@pytest.mark.parametrize("name", CHECKS)
def test_on_ample_data(ample_results, ample_dir, name):
    CHECKS[name](ample_results[name].result(), connect_to_datasets(ample_dir))


@pytest.fixture(scope="module")
def awkward_results(start_cases, spark_at_scale, awkward_dir):
    return start_cases(
        test_on_odd_rows,
        lambda name: QUERIES[name](spark_at_scale, awkward_dir).toArrow(),
    )


@pytest.mark.parametrize("name", CHECKS)
def test_on_odd_rows(awkward_results, awkward_dir, name):
    CHECKS[name](awkward_results[name].result(), connect_to_datasets(awkward_dir))


def _override_on_latest_day(readings, column, value):
    is_latest_day = F.col("day") == readings.agg(F.max("day")).first()[0]
    return readings.withColumn(
        column, F.when(is_latest_day, value).otherwise(F.col(column))
    )


def test_overheat_risk_ignores_held_out_temperatures(spark, data_dir):
    readings = filter_valid_readings(TELEMETRY.load(spark, data_dir))
    perturbed = predict_overheat_risk(
        _override_on_latest_day(readings, "temperature", 99)
    ).toArrow()
    assert all(perturbed["overheated"].to_pylist())
    assert_same_rows(
        perturbed.drop("overheated"),
        collect_rows(predict_overheat_risk(readings).drop("overheated")),
    )


def test_imputation_ignores_held_out_humidity(spark, data_dir):
    readings = filter_valid_readings(TELEMETRY.load(spark, data_dir))
    perturbed = impute_humidity(_override_on_latest_day(readings, "humidity", 0))
    assert_same_rows(
        perturbed.drop("known_humidity"),
        collect_rows(impute_humidity(readings).drop("known_humidity")),
    )


def test_forecast_ignores_held_out_prices(spark, data_dir):
    sales = SALES_TABLE.load(spark, data_dir)
    week_start = sales.agg(F.date_sub(F.max(utc_date("inserted_at")), 6)).first()[0]
    factor = F.when(utc_date("inserted_at") >= week_start, 9).otherwise(1)
    perturbed = forecast_last_week(
        sales.withColumn("price", F.col("price") * factor)
    ).drop("actual_revenue")
    assert_same_rows(
        perturbed, collect_rows(forecast_last_week(sales).drop("actual_revenue"))
    )


def test_anomaly_score_is_null_for_collinear_features(spark):
    training_rows = [
        make_log_row(n, -86_400, temperature=n, humidity=2 * n, soil_fertility=n * n)
        for n in range(9)
    ]
    latest_row = make_log_row(
        9, 0, sensor_id="s", temperature=1, humidity=1, soil_fertility=1
    )
    scored = score_latest_day(
        create_df(spark, SENSOR_READINGS.schema, [*training_rows, latest_row])
    )
    assert collect_rows(scored) == [(0, 9, "s", None, None)]
