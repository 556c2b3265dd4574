"""Sensor time series analytics: daily aggregates, smoothing, resampling, baselines, trends and quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.frames import with_size_stats
from millrace.functions.numbers import finite_or_null, is_finite
from millrace.functions.times import DAY, HOUR, MICROS, MINUTE, utc_date
from millrace.operators.changelog import records
from millrace.operators.clipping import clip_outliers
from millrace.operators.resampling import resample
from millrace.operators.skew import lookup_join
from millrace.operators.smoothing import smooth_exponentially
from millrace.plans.catalog import query
from millrace.plans.sensors.alerts import DROUGHT, HEAT, alert_type
from millrace.sources.datasets import POSITION_COLUMNS, SENSOR_READINGS, TIME_ORDER

MEASURES = ("temperature", "humidity", "soil_fertility")

SMOOTHING_WEIGHT = 0.2
GRID_STEP = 15 * MINUTE
MAX_INTERPOLATION_GAP = HOUR
PERCENTILES = (1, 5, 50, 95, 99)
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def select_finite_readings(
    readings: DataFrame, measure: str, *columns: str
) -> DataFrame:
    """Select log position, sensor ID, `columns` and `measure` from rows with a sensor ID and a finite measure."""
    valid_readings = readings.filter("sensor_id IS NOT NULL").filter(is_finite(measure))
    return valid_readings.select(*POSITION_COLUMNS, "sensor_id", *columns, measure)


def compute_daily_conditions(readings: DataFrame) -> DataFrame:
    """Aggregate temperature range, mean humidity and fertility, and alert counts by sensor and UTC event date."""
    valid_readings = readings.filter(
        "sensor_id IS NOT NULL AND measured_at IS NOT NULL"
    )
    dated_readings = records(
        valid_readings,
        "sensor_id",
        utc_date("measured_at").alias("measured_date"),
        *MEASURES,
    )
    return dated_readings.groupBy("sensor_id", "measured_date").agg(
        F.count("*").alias("readings"),
        F.min(finite_or_null("temperature")).alias("min_temperature"),
        F.max(finite_or_null("temperature")).alias("max_temperature"),
        F.avg(finite_or_null("humidity")).alias("mean_humidity"),
        F.avg(finite_or_null("soil_fertility")).alias("mean_fertility"),
        F.count_if(alert_type() == HEAT).alias("heat_alerts"),
        F.count_if(alert_type() == DROUGHT).alias("dry_alerts"),
    )


@query
def sensor_daily_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's daily temperature range, mean humidity and fertility, and alert counts by type."""
    return compute_daily_conditions(SENSOR_READINGS.load(spark, data_dir))


@query
def sensor_smoothed_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exponential moving average (alpha = 0.2) of each sensor's finite humidity readings."""
    series = select_finite_readings(
        SENSOR_READINGS.load(spark, data_dir), "humidity", "log_time"
    )
    smoothed = smooth_exponentially(
        series,
        ["sensor_id"],
        TIME_ORDER,
        "humidity",
        SMOOTHING_WEIGHT,
        name="smoothed_humidity",
    )
    return smoothed.drop("humidity")


@query
def sensor_grid_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample humidity to a 15-minute grid, interpolating between readings at most an hour apart."""
    series = select_finite_readings(
        SENSOR_READINGS.load(spark, data_dir), "humidity", "measured_at"
    )
    return resample(
        series, "sensor_id", "measured_at", "humidity", GRID_STEP, MAX_INTERPOLATION_GAP
    )


@query
def sensor_clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's temperature mean and standard deviation after iterative 3-sigma clipping."""
    series = select_finite_readings(
        SENSOR_READINGS.load(spark, data_dir), "temperature"
    )
    return clip_outliers(series, "sensor_id", "temperature").withColumnsRenamed(
        {
            "passes": "rounds",
            "mean": "mean_temperature",
            "deviation": "stddev_temperature",
        }
    )


def fit_linear_trends(readings: DataFrame, measure: str) -> DataFrame:
    """Return each sensor's least-squares slope of `measure` per day and the fitted value at its latest reading."""
    series = select_finite_readings(readings, measure, "log_time")
    last_times = with_size_stats(
        series.groupBy("sensor_id").agg(F.max("log_time").alias("last_time"))
    )
    # Using the latest reading as the time origin preserves precision and makes the intercept its fitted value.
    relative_days = (F.unix_micros("log_time") - F.unix_micros("last_time")) / (
        DAY * MICROS
    )
    points = lookup_join(series, last_times, ["sensor_id"]).withColumn(
        "days", relative_days
    )
    slope = F.regr_slope(measure, "days")
    is_constant = (F.min(measure) == F.max(measure)) & slope.isNotNull()
    return (
        records(points, "sensor_id", "days", measure)
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("readings"),
            F.when(is_constant, 0.0).otherwise(slope).alias("slope_per_day"),
            F.regr_intercept(measure, "days").alias("fitted_last"),
        )
    )


@query
def soil_fertility_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's linear soil fertility trend and latest fitted value."""
    return fit_linear_trends(SENSOR_READINGS.load(spark, data_dir), "soil_fertility")


def estimate_daily_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles per UTC day and measure using a bounded-size sketch."""
    dated_readings = readings.select(utc_date("log_time").alias("log_date"), *MEASURES)
    values = dated_readings.unpivot(
        "log_date", list(MEASURES), "measure_name", "value"
    ).filter(is_finite("value"))
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = values.groupBy("log_date", "measure_name").agg(
        F.count("*").alias("n_values"),
        F.lit(list(percentiles)).alias("percent"),
        F.percentile_approx(
            F.col("value").cast("double"), fractions, QUANTILE_ACCURACY
        ).alias("estimate"),
    )
    exploded = summaries.withColumn(
        "pair", F.explode(F.arrays_zip("percent", "estimate"))
    )
    return exploded.select(
        "log_date", "measure_name", "pair.percent", "n_values", "pair.estimate"
    )


@query
def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate tail quantiles and medians per measure and UTC day, for tuning thresholds."""
    return estimate_daily_quantiles(SENSOR_READINGS.load(spark, data_dir))
