"""Test physical plan properties that matter at scale but are not visible in results on small datasets."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from millrace.operators.changelog import latest_per_key
from millrace.operators.ordered import SegmentedWindow, previous
from millrace.operators.skew import lookup_join
from millrace.plans.sales.reports import top_products_per_category
from millrace.plans.telemetry.patterns import hottest_devices_daily
from millrace.plans.telemetry.windows import select_keyed_readings
from millrace.plans.users.reports import newest_users
from millrace.session import estimate_shuffle_partitions
from millrace.sources.datasets import DEVICE_UPDATES, SALES_TABLE, TELEMETRY, TIME_ORDER
from millrace.sources.scans import scan_table
from millrace.streaming.settings import stream_settings
from tests.support import get_physical_plan


def _shuffle_keys(df):
    keys = re.findall(r"hashpartitioning\((.*), \d+\)", get_physical_plan(df))
    return sorted(re.sub(r"#\w+", "", key) for key in keys)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_physical_plan(hottest_devices_daily(spark, data_dir))
    assert "GreaterThanOrEqual(temperature,30)" in plan
    assert (
        "ReadSchema: struct<log_time:timestamp,record_key:string,temperature:int>"
        in plan
    )


def test_incremental_scan_pushes_down_both_bounds(spark, data_dir):
    plan = get_physical_plan(
        scan_table(spark, SALES_TABLE.path(data_dir), SALES_TABLE, "inserted_at", 0, 1)
    )
    assert "GreaterThanOrEqual(inserted_at" in plan and "LessThan(inserted_at" in plan


def test_top_n_limit_is_applied_before_shuffle(spark, data_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(newest_users(spark, data_dir))
    assert "row_number(), 5, Partial" in get_physical_plan(
        top_products_per_category(spark, data_dir)
    )


def test_latest_per_key_uses_partial_aggregation(spark, data_dir):
    assert "partial_max_by" in get_physical_plan(
        latest_per_key(TELEMETRY.load(spark, data_dir), ["record_key"])
    )


def test_lookup_is_broadcast_only_when_small(spark, spark_at_scale, data_dir):
    def build_join(session):
        models_df = DEVICE_UPDATES.load(session, data_dir).select("record_key", "model")
        return lookup_join(TELEMETRY.load(session, data_dir), models_df, ["record_key"])

    assert _shuffle_keys(build_join(spark)) == []
    assert _shuffle_keys(build_join(spark_at_scale)) == ["record_key, _salt"] * 2


def test_ordered_scan_shuffles_rows_once_by_key_and_segment(spark_at_scale, data_dir):
    readings_df = select_keyed_readings(TELEMETRY.load(spark_at_scale, data_dir))
    window = SegmentedWindow(readings_df, ["record_key"], TIME_ORDER)
    scanned_df = window.scan(readings_df, before=previous(F.col("temperature")))
    row_shuffles = ["record_key, _segment"]
    summary_shuffles = ["record_key", "record_key, _segment"]
    assert _shuffle_keys(scanned_df) == summary_shuffles + row_shuffles


def test_state_store_uses_rocksdb(spark, work):
    assert (
        "RocksDB"
        in stream_settings(spark, work)["spark.sql.streaming.stateStore.providerClass"]
    )


def test_small_inputs_keep_all_shuffle_partitions_when_coalescing_is_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "2kb")
    assert estimate_shuffle_partitions(session, 5000) == 3
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert estimate_shuffle_partitions(session, 5000) == estimate_shuffle_partitions(
        session
    )
