"""Record transforms that re-key, route and cast rows. All support batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import instant_from_millis

TOPIC_PLACEHOLDER = "${topic}"


def fields_to_key(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Set the record key to a struct of the given fields."""
    return rows.withColumn("record_key", F.struct(*fields))


def extract_key(rows: DataFrame, field: str) -> DataFrame:
    """Replace a struct key with one of its fields."""
    return rows.withColumn("record_key", F.col("record_key")[field])


def routed_topic(topic: str, pattern: str, replacement: str) -> Column:
    """Rewrite the `topic` column where the whole name matches `pattern`; `$1` is the first capture group."""
    return F.regexp_replace(topic, rf"\A(?:{pattern})\z", replacement)


def route_topic(rows: DataFrame, pattern: str, replacement: str) -> DataFrame:
    """Set each record's topic to its `routed_topic`."""
    return rows.withColumn("topic", routed_topic("topic", pattern, replacement))


def millis_to_timestamp(rows: DataFrame, field: str) -> DataFrame:
    """Convert a field from epoch milliseconds to a timestamp, or null outside the years 1000 to 9999."""
    return rows.withColumn(field, instant_from_millis(field))


def decimals_to_double(rows: DataFrame) -> DataFrame:
    """Cast every decimal column to double, for consumers that have no decimal type."""
    decimal_cols = (name for name, dtype in rows.dtypes if dtype.startswith("decimal"))
    return rows.withColumns({name: F.col(name).cast("double") for name in decimal_cols})


TRANSFORMS = {
    transform.__name__: transform
    for transform in (
        fields_to_key,
        extract_key,
        route_topic,
        millis_to_timestamp,
        decimals_to_double,
    )
}


def apply_transforms(rows: DataFrame, steps: Sequence[Mapping[str, Any]]) -> DataFrame:
    """Apply the configured steps in order, e.g. `{"type": "extract_key", "field": "category"}`."""
    for step in steps:
        settings = dict(step)
        transform_type = settings.pop("type", None)
        if transform_type not in TRANSFORMS:
            raise ValueError(
                f"unknown transform {transform_type!r}; choose from {', '.join(TRANSFORMS)}"
            )
        rows = rows.transform(TRANSFORMS[transform_type], **settings)
    return rows


def resolve_routed_topic(
    spark: SparkSession, topic: str, steps: Sequence[Mapping[str, Any]]
) -> str:
    """Return the destination topic after applying the configured routing steps to `topic`."""
    routes = [step for step in steps if step.get("type") == route_topic.__name__]
    return (
        apply_transforms(spark.sql("VALUES (?) AS source(topic)", [topic]), routes)
        .first()
        .topic
    )


def table_name(template: str, topic: str) -> str:
    """Render a topic's table name from a template such as `${topic}_v2`."""
    return template.replace(TOPIC_PLACEHOLDER, topic)


def table_name_column(template: str, topic: str) -> Column:
    """Return a column expression that computes `table_name` for each value of the `topic` column."""
    return F.replace(F.lit(template), F.lit(TOPIC_PLACEHOLDER), topic)
