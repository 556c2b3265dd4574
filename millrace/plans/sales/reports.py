"""Sales reports. Revenue is the sum of prices; gross value is price times quantity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import null_unless, total
from millrace.functions.times import (
    HOUR,
    floor_time,
    instant_from_millis,
    utc_date,
    utc_week_start,
)
from millrace.operators.changelog import records
from millrace.operators.ranking import top_n_per_group
from millrace.plans.catalog import query
from millrace.sources.datasets import SALES_TABLE, SALES_TOPIC

# Aggregation levels of a cube over day and category, indexed by grouping id.
GRAINS = ("day_category", "day", "category", "all")


def compute_totals_by_grain(sales: DataFrame) -> DataFrame:
    """Compute exact totals at each `grain`. Day or category is null where that dimension is rolled up."""
    # A cube replicates its input once per grouping set, so pre-aggregate to the finest grain first.
    base_totals = sales.groupBy(
        utc_date("inserted_at").alias("sale_date"), "category"
    ).agg(
        F.count("*").alias("sales"),
        F.sum("quantity").alias("units"),
        F.sum("price").alias("revenue"),
        F.sum(F.col("price") * F.col("quantity")).alias("gross"),
    )
    cube_totals = base_totals.cube("sale_date", "category").agg(
        F.get(F.lit(list(GRAINS)), F.grouping_id().cast("int")).alias("grain"),
        F.sum("sales").alias("row_count"),
        F.sum("units").alias("total_quantity"),
        F.sum("revenue").cast("decimal(20,2)").alias("total_revenue"),
        F.sum("gross").cast("decimal(31,2)").alias("gross_value"),
    )
    return cube_totals.select("grain", *cube_totals.drop("grain").columns)


@query
def sales_rollup_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact totals by UTC day and category, by day, by category, and overall."""
    return compute_totals_by_grain(SALES_TABLE.load(spark, data_dir))


def get_top_products(sales: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` products by revenue per UTC week and category, breaking ties by lowest product id."""
    product_totals = sales.groupBy(
        utc_week_start("inserted_at").alias("week_start"), "category", "product_id"
    ).agg(
        F.sum("price").alias("total_revenue"), F.sum("quantity").alias("total_quantity")
    )
    group_keys = ["week_start", "category"]
    ranked = top_n_per_group(
        product_totals, group_keys, [F.desc("total_revenue"), "product_id"], n
    )
    return ranked.select(
        *group_keys, "place", "product_id", "total_revenue", "total_quantity"
    )


@query
def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue per UTC week and category."""
    return get_top_products(SALES_TABLE.load(spark, data_dir))


def compare_revenue_by_log_and_event_time(sales: DataFrame) -> DataFrame:
    """Compute record counts and revenue per category and UTC hour, by both log time and event time.

    A sale with a missing or invalid event time falls back to its log time.
    """
    log_hour = floor_time("log_time", HOUR).alias("log")
    event_hour = floor_time(
        F.coalesce(instant_from_millis("sold_ms"), "log_time"), HOUR
    ).alias("sale")
    deduplicated = records(
        sales.filter("category IS NOT NULL"), "category", "price", log_hour, event_hour
    )
    unpivoted = deduplicated.unpivot(
        ["category", "price"], ["log", "sale"], "clock", "hour_start"
    )
    is_log_time = F.col("clock") == "log"
    return unpivoted.groupBy("category", "hour_start").agg(
        F.count_if(is_log_time).alias("records_by_log"),
        total(null_unless("price", is_log_time)).alias("revenue_by_log"),
        F.count_if(~is_log_time).alias("records_by_sale"),
        total(null_unless("price", ~is_log_time)).alias("revenue_by_sale"),
    )


@query
def sales_event_time_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales counts and revenue per category and UTC hour, by both log time and event time."""
    return compare_revenue_by_log_and_event_time(SALES_TOPIC.load(spark, data_dir))
