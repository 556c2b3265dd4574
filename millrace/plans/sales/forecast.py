"""Forecast one week of hourly revenue from historical sales."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.frames import materialize
from millrace.functions.times import HOUR, period_index
from millrace.plans.catalog import query
from millrace.sources.datasets import SALES_TABLE

WEEK_HOURS = 7 * 24
# Half-life of the exponential decay applied to past sales, which lets the forecast follow a slow trend.
HALF_LIFE_HOURS = 2 * WEEK_HOURS


def _compute_weekly_seasonality(
    training: DataFrame, training_hours: int
) -> list[float]:
    """Return the expected revenue for each hour of the next week as a share of total weighted training revenue.

    Seasonality is a day-of-week factor times an hour-of-day factor, pooled across categories. This needs
    31 parameters instead of 168 per category, so a few weeks of data are enough to estimate it.
    """
    revenue = np.zeros(WEEK_HOURS)
    for hour_of_week, amount in (
        training.groupBy(F.pmod("ahead", WEEK_HOURS)).sum("weighted").collect()
    ):
        revenue[hour_of_week] = max(amount, 0)
    ages = np.arange(1, training_hours + 1)
    exposure = np.bincount(
        -ages % WEEK_HOURS, 0.5 ** (ages / HALF_LIFE_HOURS), WEEK_HOURS
    ).reshape(7, 24)
    revenue = revenue.reshape(7, 24) if revenue.any() else exposure
    if not revenue.any():
        return [0.0] * WEEK_HOURS

    def compute_marginal_rate(axis: int) -> np.ndarray:
        marginal_exposure = exposure.sum(axis)
        overall_rate = np.full(marginal_exposure.shape, revenue.sum() / exposure.sum())
        return np.divide(
            revenue.sum(axis),
            marginal_exposure,
            out=overall_rate,
            where=marginal_exposure > 0,
        )

    seasonality = np.outer(compute_marginal_rate(1), compute_marginal_rate(0))
    return (seasonality / (seasonality * exposure).sum()).ravel().tolist()


def forecast_last_week(sales: DataFrame) -> DataFrame:
    """Return forecast and actual revenue per category and hour for the last seven UTC days.

    The model is trained on earlier days. Each forecast is the category's level (its total weighted training
    revenue) times the hour's seasonal share.
    """
    grouped = sales.groupBy("category", period_index("inserted_at", HOUR).alias("hour"))
    hourly = materialize(grouped.agg(F.sum("price").alias("revenue")))
    first_day, last_day = (
        (hour or 0) // 24 for hour in hourly.agg(F.min("hour"), F.max("hour")).first()
    )
    week_start = (last_day - 6) * 24
    hours_ahead = F.col("ahead")
    series = hourly.select(
        "category", "revenue", (F.col("hour") - week_start).alias("ahead")
    )

    weighted_revenue = F.col("revenue") * F.pow(2, hours_ahead / HALF_LIFE_HOURS)
    training = series.filter(hours_ahead < 0).withColumn("weighted", weighted_revenue)
    shares = _compute_weekly_seasonality(training, week_start - first_day * 24)
    levels = training.groupBy("category").agg(
        F.greatest(F.sum("weighted"), F.lit(0.0)).alias("level")
    )
    forecasts = levels.select("*", F.posexplode(F.lit(shares)).alias("ahead", "share"))
    return forecasts.join(
        series.filter(hours_ahead >= 0), ["category", "ahead"], "left"
    ).select(
        "category",
        F.timestamp_seconds((hours_ahead.cast("bigint") + week_start) * HOUR).alias(
            "hour_start"
        ),
        F.zeroifnull("revenue").cast("decimal(20,2)").alias("actual_revenue"),
        (F.col("level") * F.col("share")).alias("forecast_revenue"),
    )


@query
def sales_hourly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual revenue per category and hour for the sales table's last week."""
    return forecast_last_week(SALES_TABLE.load(spark, data_dir))
