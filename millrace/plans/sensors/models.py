"""Multivariate models of the three sensor measures: growing zone clustering and anomaly detection."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.frames import materialize
from millrace.functions.numbers import is_finite
from millrace.functions.times import DAY, floor_time
from millrace.operators.changelog import records
from millrace.operators.clustering import cluster
from millrace.plans.catalog import query
from millrace.plans.sensors.series import MEASURES
from millrace.sources.datasets import POSITION_COLUMNS, SENSOR_READINGS

NUM_ZONES = 4
CLIMATE_FEATURES = {
    "mean_temperature": "temperature",
    "mean_humidity": "humidity",
    "mean_fertility": "soil_fertility",
}
# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
ANOMALY_THRESHOLD = 16.27
# A correlation matrix with an eigenvalue below this is numerically singular.
SINGULARITY_TOLERANCE = 1e-12


def cluster_growing_zones(readings: DataFrame, num_zones: int = NUM_ZONES) -> DataFrame:
    """Cluster sensors by their mean measures and return each sensor's means and `zone` label."""
    valid_readings = readings.filter("sensor_id IS NOT NULL").filter(
        is_finite(*MEASURES)
    )
    by_sensor = records(valid_readings, "sensor_id", *MEASURES).groupBy("sensor_id")
    features = materialize(
        by_sensor.agg(
            *(F.avg(measure).alias(name) for name, measure in CLIMATE_FEATURES.items())
        )
    )
    return cluster(features, list(CLIMATE_FEATURES), num_zones, "zone")


@query
def sensor_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's mean temperature, humidity and fertility, and which of four growing zones it is in."""
    return cluster_growing_zones(SENSOR_READINGS.load(spark, data_dir))


def _is_invertible(covariance: np.ndarray) -> bool:
    stddevs = np.sqrt(covariance.diagonal())
    if not stddevs.all():
        return False
    return (
        np.linalg.eigvalsh(covariance / np.outer(stddevs, stddevs))[0]
        >= SINGULARITY_TOLERANCE
    )


def mahalanobis_score(training_df: DataFrame, measures: Sequence[str]) -> Column:
    """Return the squared Mahalanobis distance from the training mean, or null if the covariance is singular."""
    count, means, covariance = training_df.agg(
        F.count("*"),
        F.array(*map(F.avg, measures)),
        F.array(*(F.array(*(F.covar_samp(x, y) for y in measures)) for x in measures)),
    ).first()
    if count <= len(measures) or not _is_invertible(np.array(covariance)):
        return F.lit(None).cast("double")

    # Whitening with the inverse Cholesky factor reduces the distance to a sum of squares.
    whitening = np.linalg.inv(np.linalg.cholesky(covariance)).tolist()
    centred = [F.col(measure) - mean for measure, mean in zip(measures, means)]
    return sum(
        sum(weight * value for weight, value in zip(row, centred)) ** 2
        for row in whitening
    )


def score_latest_day(
    readings: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score the latest UTC day's records against all earlier days and flag scores above `threshold` as `anomalous`."""
    valid_readings = readings.filter(is_finite(*MEASURES))
    day_start = valid_readings.agg(floor_time(F.max("log_time"), DAY)).scalar()
    training_df = records(
        valid_readings.filter(F.col("log_time") < day_start), *MEASURES
    )
    latest_df = records(
        valid_readings.filter(F.col("log_time") >= day_start), "sensor_id", *MEASURES
    )
    scored = latest_df.select(
        *POSITION_COLUMNS,
        "sensor_id",
        mahalanobis_score(training_df, MEASURES).alias("score"),
    )
    return scored.withColumn("anomalous", F.col("score") > threshold)


@query
def sensor_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomaly scores for the latest UTC day's readings, based on the mean and covariance of earlier days."""
    return score_latest_day(SENSOR_READINGS.load(spark, data_dir))
