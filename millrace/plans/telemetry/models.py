"""Telemetry models. Each holds out the latest UTC day for testing and trains only on earlier days."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.frames import materialize
from millrace.functions.numbers import null_unless
from millrace.functions.times import utc_date
from millrace.operators.changelog import records
from millrace.operators.skew import lookup_join
from millrace.plans.catalog import query
from millrace.sources.datasets import POSITION_COLUMNS, TELEMETRY

OVERHEAT_THRESHOLD = 35
RISK_FEATURES = ("mean_temperature", "mean_peak", "activity")
# When no model can be fitted, the log odds rise by 1 per this many degrees of mean temperature.
FALLBACK_DEGREES = 5
# Shrinks per-device humidity offsets toward zero; an offset gets half its weight at this many readings.
OFFSET_SHRINKAGE = 3
FALLBACK_HUMIDITY = 50.0


def filter_valid_readings(telemetry: DataFrame) -> DataFrame:
    """Keep readings with a device ID and an in-range temperature (no fault codes), and add the UTC `day`."""
    readings = telemetry.filter("id IS NOT NULL AND temperature BETWEEN -60 AND 100")
    return readings.withColumn("day", utc_date("log_time"))


def build_daily_device_features(readings: DataFrame, limit: int) -> DataFrame:
    """Build the `overheated` label per device and day, with risk features computed from prior days only."""
    daily_stats = (
        records(readings, "id", "day", "temperature")
        .groupBy("id", "day")
        .agg(
            F.count("*").alias("readings"),
            F.sum("temperature").alias("degrees"),
            F.max("temperature").alias("peak"),
        )
    )
    history_window = (
        Window.partitionBy("id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return daily_stats.select(
        "id",
        "day",
        (F.col("peak") > limit).alias("overheated"),
        (
            F.sum("degrees").over(history_window)
            / F.sum("readings").over(history_window)
        ).alias("mean_temperature"),
        F.avg("peak").over(history_window).alias("mean_peak"),
        F.ln(F.avg("readings").over(history_window)).alias("activity"),
    )


def _fit_log_odds(training_data: DataFrame, limit: int) -> Column:
    """Fit the overheating model and return its log odds as a column, which scores faster than the model itself."""
    examples = training_data.select(
        array_to_vector(F.array(*RISK_FEATURES)).alias("features"),
        F.col("overheated").cast("double").alias("label"),
    )
    if not examples.agg(F.min("label") < F.max("label")).first()[0]:
        # Fitting requires both classes, so fall back to ranking devices by mean temperature.
        return (F.col("mean_temperature") - limit) / FALLBACK_DEGREES
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(examples)
    weights = model.coefficients.toArray().tolist()
    return model.intercept + sum(
        weight * F.col(name) for weight, name in zip(weights, RISK_FEATURES)
    )


def predict_overheat_risk(
    telemetry: DataFrame, limit: int = OVERHEAT_THRESHOLD
) -> DataFrame:
    """Predict each device's `risk` of exceeding `limit` on the latest day, alongside its `overheated` label.

    A logistic regression is trained on all earlier days to predict a day's outcome from the device's history.
    """
    daily_features = materialize(
        build_daily_device_features(filter_valid_readings(telemetry), limit)
    )
    is_test = F.col("day") == F.lit(daily_features.agg(F.max("day")).first()[0])
    with_history = daily_features.filter("mean_temperature IS NOT NULL")
    risk = 1 / (1 + F.exp(-_fit_log_odds(with_history.filter(~is_test), limit)))
    return with_history.filter(is_test).select("id", "overheated", risk.alias("risk"))


@query
def overheat_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's predicted risk of exceeding 35 degrees on the latest day, with the actual outcome."""
    return predict_overheat_risk(TELEMETRY.load(spark, data_dir))


def fit_humidity(training_data: DataFrame) -> tuple[Column, DataFrame]:
    """Regress humidity on temperature and return the least-squares prediction and each device's `offset`.

    Both are derived from the same exact per-device sums, so the input is scanned only once.
    """
    x, y = F.col("temperature"), F.col("humidity")
    terms = {"n": F.lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y}
    device_sums = materialize(
        training_data.groupBy("id").agg(
            *(F.sum(terms[name]).alias(name) for name in terms)
        )
    )
    sums = device_sums.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in terms)
    ).first()

    denominator = sums.n * sums.xx - sums.x**2
    slope = (sums.n * sums.xy - sums.x * sums.y) / denominator if denominator else 0.0
    intercept = (sums.y - slope * sums.x) / sums.n if sums.n else FALLBACK_HUMIDITY
    residual_sum = F.col("y") - intercept * F.col("n") - slope * F.col("x")
    offsets = device_sums.select(
        "id", (residual_sum / (F.col("n") + OFFSET_SHRINKAGE)).alias("offset")
    )
    return intercept + slope * x, offsets


def impute_humidity(telemetry: DataFrame) -> DataFrame:
    """Compute `predicted_humidity` for records with missing or invalid humidity and for the held-out latest day.

    The prediction is a linear function of temperature plus a per-device offset, which is zero for unseen devices.
    """
    valid_humidity = null_unless("humidity", F.col("humidity").between(0, 100))
    readings = filter_valid_readings(telemetry).withColumn("humidity", valid_humidity)
    is_train = F.isnotnull("humidity") & (
        F.col("day") < F.lit(readings.agg(F.max("day")).first()[0])
    )
    base_prediction, offsets = fit_humidity(
        records(readings.filter(is_train), "id", "temperature", "humidity")
    )

    scoring_data = records(
        readings.filter(~is_train),
        "id",
        "temperature",
        F.col("humidity").alias("known_humidity"),
    )
    prediction = F.least(
        F.greatest(base_prediction + F.zeroifnull("offset"), F.lit(0.0)), F.lit(100.0)
    )
    with_offsets = lookup_join(
        scoring_data, offsets, ["id"], "left", like=readings.filter(~is_train)
    )
    return with_offsets.select(
        *POSITION_COLUMNS,
        "id",
        "known_humidity",
        prediction.alias("predicted_humidity"),
    )


@query
def humidity_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted humidity for readings without a valid value and for the held-out latest day."""
    return impute_humidity(TELEMETRY.load(spark, data_dir))
