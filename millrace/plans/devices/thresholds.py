"""Threshold evaluation: alert rates under current thresholds and backtests of candidate thresholds."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import null_unless, total
from millrace.operators.changelog import records
from millrace.plans.catalog import query
from millrace.plans.devices.alerts import alert_level
from millrace.plans.devices.master import get_current_devices
from millrace.sources.datasets import DEVICE_UPDATES, TELEMETRY

CANDIDATE_THRESHOLDS = range(35, 41)


def _count_by_key_and_temperature(telemetry: DataFrame) -> DataFrame:
    """Count records per key and temperature. Pre-aggregating the readings avoids join key skew."""
    readings = telemetry.filter("record_key IS NOT NULL AND temperature IS NOT NULL")
    deduplicated = records(readings, "record_key", "temperature")
    return deduplicated.groupBy("record_key", "temperature").agg(
        F.count("*").alias("records")
    )


def _alert_count_exprs(threshold_column: str) -> list[Column]:
    return [
        total(null_unless("records", alert_level(threshold_column) == "WARNING")).alias(
            "warnings"
        ),
        total(null_unless("records", alert_level(threshold_column) == "HIGH")).alias(
            "high_alerts"
        ),
    ]


def _sum_exprs(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def compute_alert_rates(telemetry: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute reading counts, alert counts and `alert_rate` for active devices, by model and firmware."""
    devices = get_current_devices(updates, "model", "firmware", "temperature_threshold")
    per_device = (
        devices.join(_count_by_key_and_temperature(telemetry), "record_key", "left")
        .groupBy("record_key", "model", "firmware")
        .agg(
            total("records").alias("readings"),
            *_alert_count_exprs("temperature_threshold"),
        )
    )
    per_model = per_device.groupBy("model", "firmware").agg(
        F.count("*").alias("devices"),
        *_sum_exprs("readings", "warnings", "high_alerts"),
    )
    alert_count = F.col("warnings") + F.col("high_alerts")
    return per_model.withColumn("alert_rate", F.try_divide(alert_count, "readings"))


@query
def alert_rates_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of readings from active devices that raise an alert, by model and firmware."""
    return compute_alert_rates(
        TELEMETRY.load(spark, data_dir), DEVICE_UPDATES.load(spark, data_dir)
    )


def backtest_thresholds(
    telemetry: DataFrame,
    updates: DataFrame,
    candidates: Iterable[int] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Count alerts and alerting devices per model, applying each `candidate` threshold to all devices."""
    per_device = (
        _count_by_key_and_temperature(telemetry)
        .join(get_current_devices(updates, "model"), "record_key")
        .withColumn("candidate", F.explode(F.lit(list(candidates))))
        .groupBy("record_key", "model", "candidate")
        .agg(*_alert_count_exprs("candidate"))
    )
    devices_alerted = F.count_if(F.col("warnings") + F.col("high_alerts") > 0).alias(
        "devices_alerted"
    )
    return per_device.groupBy("model", "candidate").agg(
        *_sum_exprs("warnings", "high_alerts"), devices_alerted
    )


@query
def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts and alerting devices per model for each fleet-wide threshold from 35 to 40."""
    return backtest_thresholds(
        TELEMETRY.load(spark, data_dir), DEVICE_UPDATES.load(spark, data_dir)
    )
