"""Relationships between devices, based on geographic proximity or shared hardware."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.frames import materialize
from millrace.functions.times import HOUR, period_index
from millrace.operators.components import label_components
from millrace.operators.proximity import (
    count_neighbours,
    has_valid_coordinates,
    cluster_by_distance,
)
from millrace.operators.skew import lookup_join
from millrace.plans.catalog import query
from millrace.plans.devices.master import get_current_devices
from millrace.sources.datasets import DEVICE_UPDATES, TELEMETRY

NEIGHBOUR_METRES = 1000
SITE_LINK_METRES = 500

# Sentinel hour index for rows that hold a device's location, whether or not it is alerting. This lets a
# single neighbour search count both total and alerting neighbours.
_ANY_HOUR = -(2**62)


def correlate_neighbour_alerts(
    telemetry: DataFrame, updates: DataFrame, radius_metres: float = NEIGHBOUR_METRES
) -> DataFrame:
    """Count total and alerting neighbours within `radius_metres`, per device and UTC hour with an alert.

    Only devices with valid coordinates are included. Many alerting neighbours suggest heat at the site,
    while none suggests a device fault.
    """
    devices = get_current_devices(
        updates, "temperature_threshold", "latitude", "longitude"
    ).filter(has_valid_coordinates())
    peaks = telemetry.groupBy(
        "record_key", period_index("log_time", HOUR).alias("hour")
    ).agg(F.max("temperature").alias("peak"))
    alerting = (
        peaks.join(devices, "record_key")
        .filter("peak > temperature_threshold")
        .drop("peak")
    )
    points = alerting.unionByName(devices.withColumn("hour", F.lit(_ANY_HOUR)))
    counts = count_neighbours(
        points.drop("temperature_threshold"), radius_metres, by=["hour"]
    )

    total_counts = counts.filter(F.col("hour") == _ANY_HOUR).select(
        "record_key", "neighbours"
    )
    alerting_counts = counts.filter(F.col("hour") != _ANY_HOUR).withColumnRenamed(
        "neighbours", "alerting_neighbours"
    )
    hour_start = F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start")
    joined = alerting_counts.join(total_counts, "record_key")
    return joined.select("record_key", hour_start, "neighbours", "alerting_neighbours")


@query
def neighbour_confirmed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and alerting neighbours within one kilometre, per device and UTC hour with an alert."""
    return correlate_neighbour_alerts(
        TELEMETRY.load(spark, data_dir), DEVICE_UPDATES.load(spark, data_dir)
    )


def cluster_device_sites(
    updates: DataFrame, max_link_metres: float = SITE_LINK_METRES
) -> DataFrame:
    """Return each geolocated device with its site's minimum key and size.

    A site is a connected component in which devices at most `max_link_metres` apart are linked.
    """
    devices = get_current_devices(updates, "latitude", "longitude").filter(
        has_valid_coordinates()
    )
    labelled = materialize(
        cluster_by_distance(devices, max_link_metres).select("record_key", "component")
    )
    sites = labelled.groupBy("component").agg(
        F.min("record_key").alias("site_key"), F.count("*").alias("site_size")
    )
    return lookup_join(labelled, sites, ["component"]).select(
        "record_key", "site_key", "site_size"
    )


@query
def device_site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster geolocated devices into sites by transitively linking those at most 500 metres apart."""
    return cluster_device_sites(DEVICE_UPDATES.load(spark, data_dir))


def build_lineage_groups(updates: DataFrame) -> DataFrame:
    """Group ids connected by shared boards and return each with its group's minimum id, size and board count."""
    device_serials = updates.filter("id IS NOT NULL").select(
        "id", F.nullif("serial", F.lit("")).alias("serial")
    )
    # Linking each device to the minimum id that used the same board connects them without pairwise edges.
    anchors = (
        device_serials.filter("serial IS NOT NULL")
        .groupBy("serial")
        .agg(F.min("id").alias("anchor"))
    )
    edges = materialize(
        lookup_join(device_serials, anchors, ["serial"], "left")
        .distinct()
        .drop("serial")
    )
    labelled = materialize(
        label_components(edges, "id", edges.selectExpr("id AS a", "anchor AS b"))
        .groupBy("id", "component")
        .agg(F.count_if(F.col("id") == F.col("anchor")).alias("anchored_serials"))
    )
    groups = labelled.groupBy("component").agg(
        F.min("id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("anchored_serials").alias("serial_count"),
    )
    joined = lookup_join(labelled, groups, ["component"])
    return joined.select("id", "group_id", "group_size", "serial_count")


@query
def hardware_lineage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices connected by any board they ever shared, identifying each group by its minimum id."""
    return build_lineage_groups(DEVICE_UPDATES.load(spark, data_dir))
